"""Phrase scores against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from dealstar.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase int, n string, shard int, list int"


def brute_force(rows, support, per_lang):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {}
    for _, lang, text, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(low)):
            found = tuple(re.findall(r"[^ \t]+", piece))
            own.update(found[i : i + k] for k in (1, 2, 3) for i in range(len(found) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:per_lang])]
    return sorted(out)


def test_scores_of_odd_texts(spark, monkeypatch):
    """Made-up texts of few words; shards so small that the support is lowered to 3 and then to 1."""
    rng = random.Random(4)
    some = ["New", "york", "São", "the", "of", "a\xa0b", "x"]
    rows = [(i, rng.choice(["en", "pt", None]), "".join(rng.choice(some) + rng.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(60))) for i in range(40)]
    rows += [(1, None, None), (None, "en", ""), (None, "en", " . "), (3, "en", "new york city " * 3000), (3, "en", "new york city " * 3000), (4, "xx", "once")]
    rows = [(*r, 1, "n", 2, 3) for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    for size, per_lang in ((1 << 24, 2000), (30_000, 2000), (4000, 5)):
        monkeypatch.setattr(collocations, "SHARD_BYTES", size)
        got = collocations.collocations(docs, support=10, per_lang=per_lang)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, per_lang)
    assert collocations.collocations(docs.limit(0)).count() == 0

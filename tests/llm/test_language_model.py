"""Text likelihoods: exact counts, chances that add up to one, and what the network learns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dealstar.llm import language_model as lm
from dealstar.llm import words

SCHEMA = "doc_id long, text string, score string, word int, row_no int, kept string, `a b` int"


def counted(texts, learned):
    """Tokens, known tokens and the base score of every text, word by word."""
    low = str.maketrans(lm.CAPITALS, lm.SMALL)
    read = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)), None] for t in texts]
    c = Counter(w for i in learned for w in read[i])
    divisor = c.total() + 0.5 * (len(c) + 1)
    return [(len(t), sum(c[w] > 0 for w in t), c.total(), sum(math.log10((c[w] + 0.5) / divisor) for w in t)) for t in read]


@pytest.mark.parametrize("table", [1 << 18, 40])
def test_counts_of_odd_texts(spark, monkeypatch, table):
    """Made-up words; with a small table, most counts come by the join."""
    monkeypatch.setattr(lm, "TABLE_WORDS", table)
    rng = random.Random(2)
    texts = [" ".join(rng.choice("AB bé cd\t ef\n").strip() + str(int(rng.expovariate(0.02))) for _ in range(80)) for _ in range(60)]
    texts += [None, "", " \n ", "unseen Wörter", "long " * 50_000, texts[0]]
    ids = [*range(len(texts) - 2), None, 0]
    docs = spark.createDataFrame([(i, t, "x", 1, 2, "k", 3) for i, t in zip(ids, texts)], SCHEMA).repartition(4)
    for learned in (range(40), range(0)):
        part = spark.createDataFrame([(texts[i],) for i in learned], "text string")
        got = lm.score_texts(docs, part)
        assert got.columns == ["doc_id", "word", "row_no", "kept", "a b", *lm.RESULTS]
        rows = sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got.collect())
        for a, b in zip(rows, sorted(counted(texts, learned)), strict=True):
            assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-6 * a[0])
        assert all(math.isfinite(r.score) and r.score <= 1e-9 for r in got.collect())
    assert lm.score_texts(docs.limit(0), part).count() == 0


def test_network_learns_from_every_text(spark, monkeypatch):
    learned, average = [], lm._averaged

    def noted(batches):
        for batch in average(batches):
            learned.append(batch.column(0)[0].as_py())
            yield batch

    monkeypatch.setattr(lm, "_averaged", noted)
    docs = spark.createDataFrame([(f"word{i} " * (i % 7),) for i in range(200)], "text string")
    tokens = lm.score_texts(docs, docs).first().train_tokens
    assert sum(learned) == tokens


def test_words_in_turn_are_learned():
    """Made-up text in which each word decides the next."""
    seen = np.zeros(lm.CLASSES * lm.CLASS_SIZE)
    seen[:101] = 50
    network = lm.Network(100, seen)
    stream = np.tile(np.append(np.arange(20), 100), 3000).astype(np.int32)
    before = network.score(stream[:21], np.array([0, 21]))[0]
    for _ in range(3):
        network.learn(stream)
    assert network.score(stream[:21], np.array([0, 21]))[0] > before / 3
    # side by side or alone, a text scores the same
    apart = [network.score(t, np.array([0, len(t)]))[0] for t in (stream[:21], stream[5:21], stream[20:21])]
    together = np.concatenate([stream[:21], stream[5:21], stream[20:21]])
    assert network.score(together, np.array([0, 21, 37, 38])) == pytest.approx(apart, abs=1e-4)
    h = np.random.default_rng(1).normal(0, 1, (1, lm.STATE)).astype(np.float32)
    every = np.arange(lm.CLASSES * lm.CLASS_SIZE)
    assert (10 ** network.chances(np.repeat(h, len(every), 0), every)).sum() == pytest.approx(1, abs=1e-3)


def test_gradient_matches_small_changes():
    rng = np.random.default_rng(5)
    network = lm.Network(0, rng.integers(1, 50, lm.CLASSES * lm.CLASS_SIZE).astype(float))
    h, wanted = rng.normal(0, 1, (6, lm.STATE)), rng.integers(0, lm.CLASSES * lm.CLASS_SIZE, 6)
    network.weights = {k: w.astype(float) + rng.normal(0, 0.1, w.shape) for k, w in network.weights.items()}
    back, _ = network.errors(h, wanted, np.ones(6))
    for i, j in ((0, 0), (3, 7), (5, 15)):
        moved = h.copy()
        moved[i, j] += 1e-5
        change = (network.chances(h, wanted) - network.chances(moved, wanted)).sum() * math.log(10) / 1e-5
        assert back[i, j] == pytest.approx(change, abs=1e-3)


def test_words_that_share_a_place_are_told_apart(monkeypatch):
    monkeypatch.setattr(lm, "SLOTS", 4)
    table = pd.DataFrame({"word": [f"w{i}" for i in range(50)], "c": range(50, 0, -1)})
    endings = table.assign(ending=[ord(w[-1]) % lm.ENDINGS for w in table["word"]])
    endings = endings.groupby("ending")["c"].agg(c="sum", kinds="size").reset_index()
    vocabulary = lm.Vocabulary(table, endings, 1)
    data, offsets = words.byte_rows(pa.array([*table["word"], "unknown"], pa.large_string()))
    _, rows, _ = vocabulary.find(data, offsets[1:], words.hash_words(data, offsets[:-1], offsets[1:]))
    assert vocabulary.counts[rows[:-1]].tolist() == table["c"].tolist()
    assert rows[-1] == -1

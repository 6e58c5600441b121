"""Near duplicates and repeated bytes against brute force on small made-up rows."""

import hashlib
import random
from pathlib import Path

import numpy as np

from dealstar.llm import near_documents, near_vectors, repeated_bytes
from dealstar.session import ensure_checkpoint_dir


def components(ids, linked):
    """Least id reachable from each id, by comparing all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_near_documents_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(80)]
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "long " * 30_000}
    for i in range(6, 66):
        own = list(base) if i % 2 else [f"x{rng.randrange(400)}" for _ in range(60)]
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = f"edit{i}"
        texts[i] = " ".join(own)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = components(
        list(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    )
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "one two", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = near_documents.near_duplicates(docs, 3, 85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert near_documents.near_duplicates(docs.limit(0)).count() == 0


def test_exact_walk_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "CHUNK_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(40)]
    got = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in got.collect()} == {0}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 8))
    made = [(i, (centers[i % 6] + rng.normal(0, 0.25, 8)).tolist(), i % 3) for i in range(150)]
    made += [(200, made[0][1], 0), (201, made[0][1], 0), (202, made[0][1], None), (203, None, 0), (204, [0.0] * 8, 0)]
    made += [(205, [None] + [1.0] * 7, 0), (206, [float("nan")] * 8, 0), (207, [1.0, 2.0], 0), (208, [], 0)]
    good = {i: (np.array(v), l) for i, v, l in made if l is not None and v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        if a == b or a not in good or b not in good:
            return False
        (x, k), (y, m) = good[a], good[b]
        return k == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93

    ids = [r[0] for r in made]
    want = components(ids, linked)
    rows = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors.near_vectors(rows).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(i, j) for j in ids) for i in ids}
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0


def test_near_vectors_move_little_and_chunks_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 64))
    points[1500:] = points[:1500] + rng.normal(0, 0.3, (1500, 64))
    rows = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<float>, label int")
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    size = lambda: sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))
    before = size()
    want = sorted(map(tuple, near_vectors.near_vectors(rows).collect()))
    assert size() - before < 4 * points.size * 4
    assert sum(r[1] for r in want) > 1000
    monkeypatch.setattr(near_vectors, "CHUNK_ROWS", 700)
    assert sorted(map(tuple, near_vectors.near_vectors(rows).collect())) == want


def test_repeated_bytes_match_every_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD_STRETCHES", 2)
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = some(500)
    texts = [None, "", "short", "a" * 1000, shared, some(90) + shared + some(70), shared + some(300), some(700)]
    texts += [some(50 + i) + shared[: 380 + 10 * i] + some(60) for i in range(6)] + [texts[-1]]
    seen = {}
    for text in texts:
        data = (text or "").encode()
        for k in range(len(data) - 399):
            seen[data[k : k + 400]] = seen.get(data[k : k + 400], 0) + 1
    want = []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 399):
            if seen[data[k : k + 400]] > 1:
                gone[k : k + 400] = [True] * 400
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        want.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r)[:5] for r in repeated_bytes.remove_repeated_bytes(docs).collect()) == want
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_suffixes_and_common_prefixes():
    rng = np.random.default_rng(2)
    for n, letters in ((1, 1), (40, 1), (200, 2), (300, 4)):
        data = rng.integers(97, 97 + letters, n).astype(np.uint8)
        text = data.tobytes()
        order = repeated_bytes.sort_suffixes(data)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        for shared, a, b in zip(repeated_bytes.common_prefixes(data, order)[1:], order, order[1:]):
            assert text[a : a + shared] == text[b : b + shared]
            assert text[a + shared : a + shared + 1] != text[b + shared : b + shared + 1]

"""What the text classifiers share: bounded labelled samples, hashed n-gram
counts and logistic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lists that the first rows of a group are drawn from before they are ranked together.
LISTS = 64
#: Tasks that average the copies of a network before the last average.
AVERAGES = 32


def first_rows(rows: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group; no task ranks more than a list's share of
    them, and then at most ``n`` of each list."""
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(LISTS))
    lists = Window.partitionBy(*group, "list_no").orderBy(*order)
    best = rows.withColumn("list_no", spread).withColumn("rank", F.row_number().over(lists)).where(F.col("rank") <= n)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return best.where(F.col("rank") <= n).drop("list_no", "rank")


def labelled_sample(
    texts: DataFrame, labels: DataFrame, label: str, per_label: int, key: str = "doc_id"
) -> DataFrame:
    """``texts`` of at most ``per_label`` ids of each non-null label, chosen by a hash of ``key``.

    ``labels`` has ``key`` and ``label``. Ids are ranked first, and texts are fetched for the chosen ids
    alone. These are at most ``per_label`` for each label, so they are broadcast
    and no text is shuffled. Texts that carry ``label`` themselves are matched on it too.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    chosen = first_rows(known, [label], [F.xxhash64(key), F.col(key)], per_label)
    on = [c for c in (key, label) if c in texts.columns]
    return texts.join(F.broadcast(chosen.select(key, label).distinct()), on)


def held_out(key: str = "doc_id"):
    """True for the third of ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def ngram_counts(data: np.ndarray, offsets: np.ndarray, dims: int, sizes: tuple[int, ...]) -> np.ndarray:
    """Counts of hashed byte n-grams, one row per text; n-grams stay within a text."""
    n = len(offsets) - 1
    out = np.zeros(n * dims, np.float32)
    if not len(data):
        return out.reshape(n, dims)
    rows = np.repeat(np.arange(n) * dims, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    code = np.zeros(len(data), np.uint32)
    for k in range(max(sizes)):
        code = code[: len(data) - k] * np.uint32(257) + data[k:] + np.uint32(1)
        if k + 1 in sizes:
            slot = (code * np.uint32(2654435761)) >> np.uint32(16)
            slot = (slot % np.uint32(dims)).astype(np.int64) + rows[: len(code)]
            out += np.bincount(slot[left[: len(code)] > k], minlength=n * dims).astype(np.float32)
    return out.reshape(n, dims)


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = None, 0.0
    for batch in batches:
        for size, packed in zip(*(c.to_pylist() for c in batch.columns)):
            own = np.frombuffer(packed, np.float32) * size
            total, n = own if total is None else total + own, n + size
    if n:
        yield pa.RecordBatch.from_pydict({"n": pa.array([n]), "weights": pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())})


def average_copies(copies: DataFrame) -> np.ndarray | None:
    """The mean of a network's trained copies (``n double, weights binary``), each
    weighed by what it learned from; None without copies."""
    found = copies.repartition(AVERAGES).mapInArrow(_averaged, "n double, weights binary").toArrow().sort_by("weights")
    for batch in _averaged(iter(found.combine_chunks().to_batches())):
        return np.frombuffer(batch.column(1)[0].as_py(), np.float32)
    return None


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30, times: np.ndarray | float = 1.0
) -> np.ndarray:
    """Weights, the last one the intercept, by penalised Newton steps; row i counts ``times[i]`` times."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, times = np.zeros(x.shape[1]), np.broadcast_to(times, len(x))
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (times * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def best_threshold(scores: np.ndarray, y: np.ndarray, times: np.ndarray | int = 1) -> float:
    """The score that parts the labels with the highest F1, midway to the next below;
    row i counts ``times[i]`` times."""
    order, times = np.argsort(-scores), np.broadcast_to(times, len(y))
    hits = np.cumsum((times * y)[order])
    f1 = 2 * hits / (np.cumsum(times[order]) + max(1, hits[-1]))
    last = np.append(scores[order][1:] != scores[order][:-1], True)
    k = int(np.argmax(np.where(last, f1, -1)))
    above = scores[order][k]
    return float((above + scores[order][k + 1]) / 2) if k + 1 < len(y) else float(above) - 1e-6


def every_nth(y: np.ndarray, n: int) -> np.ndarray:
    """True for every ``n``-th row of each label, so that both parts hold all labels."""
    out = np.zeros(len(y), dtype=bool)
    for label in np.unique(y):
        out[np.flatnonzero(y == label)[::n]] = True
    return out

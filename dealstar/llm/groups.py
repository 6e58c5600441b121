"""Groups of rows that belong together: streaming whole groups through a task,
and the connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.sources.staging import materialize


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``key`` so that no group is split between tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        last = keys[len(keys) - 1]
        same = pc.not_equal(keys, last).fill_null(True).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(same)
        cut = int(changes[-1]) + 1 if len(changes) else 0
        first_held = held[0].column(held[0].schema.get_field_index(key))[0] if held else None
        if held and (cut or first_held != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last."""
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; the component is
    the smallest id that links reach.

    Each round moves every id to the least of its neighbours and itself and
    keeps the links between the ids that remain. Rounds order ids by value and
    by a hash in turn: by value a star closes at once, by hash a long chain
    shrinks by a constant share. Only tables in the checkpoint folder grow
    with the links; the driver sees counts.
    """
    pairs = links.where("a <> b").select("a", "b")
    pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    pairs = materialize(pairs, "links")
    labels = pairs.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct()
    rounds = 0
    while not pairs.isEmpty():
        order = (lambda c: c) if rounds % 2 == 0 else (lambda c: F.xxhash64(c, F.lit(rounds)))
        step = pairs.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b"))).alias("m"))
        step = step.select(
            "a", F.least("m", F.struct(order(F.col("a")).alias("o"), F.col("a").alias("b")))["b"].alias("up")
        )
        step = materialize(step, "steps")
        above = step.select(F.col("a").alias("up"), F.col("up").alias("top"))
        step = materialize(step.join(above, "up").select("a", "top"), "steps")
        labels = labels.join(step.withColumnRenamed("a", "label"), "label", "left").select(
            "id", F.coalesce("top", "label").alias("label")
        )
        labels = materialize(labels, "labels")
        pairs = (
            pairs.join(step, "a")
            .select(F.col("top").alias("x"), F.col("b").alias("a"))
            .join(step, "a")
            .select(F.col("x").alias("a"), F.col("top").alias("b"))
            .where("a <> b")
            .distinct()
        )
        pairs = materialize(pairs, "links")
        rounds += 1
    least = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(least, "label").select("id", "component")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position of each of ``n`` positions linked by ``a[i]-b[i]``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], least)
        np.minimum.at(label, before[b], least)
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label

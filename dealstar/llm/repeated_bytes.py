"""Removal of byte strings that occur more than once, by sorted suffixes.

Every byte covered by a ``length``-byte string that also starts anywhere else
is removed: in another document, or elsewhere in the same one. Strings are
judged on the input, overlaps count, and matches never cross documents.

1. Each ``length``-byte window has an anchor: its least hashed ``GRAM``-byte
   substring. Windows in a row that share an anchor form a stretch. Equal
   windows have equal anchors, so only stretches whose anchor occurs again can
   hold a repeat, and stretches that occur again as a whole are repeats.
2. What remains is one copy of every stretch that shares its anchor but not
   all of its bytes. These bytes are dealt into shards by anchor. A shard sorts
   its suffixes by Larsson-Sadakane refinement and finds common prefixes by
   Kasai's rule; suffixes that share ``length`` bytes are repeats.
3. An anchor with more than ``SHARD_STRETCHES`` different stretches is spread
   over several shards. Those send their sorted window fingerprints, cut into
   ranges by binary search, to merging tasks that look each shard's windows up
   in the others'.

Rows: a null text is empty. Repeated rows are different places, so a text of
``length`` bytes or more that occurs in two rows is removed from both. Rows
may lack an id. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.llm.groups import group_bounds, whole_groups
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

GRAM = 64
SHARD_STRETCHES = 2000
#: Bytes whose suffixes are sorted at once.
SORTED_BYTES = 1_500_000


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Row, first window, windows, anchor hash and content hash of every stretch."""
    size = len(data)
    if size < length:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    at = np.arange(size - GRAM + 1)
    grams = words.hash_words(data, at, at + GRAM)
    packed = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchors = (_window_minima(packed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchors))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    whole = starts + length <= offsets[rows + 1]
    starts, rows, anchors = starts[whole], rows[whole], anchors[whole]
    if not len(starts):
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    heads = np.flatnonzero(
        np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])
    )
    counts = np.diff(np.append(heads, len(starts)))
    first = starts[heads]
    content = words.hash_words(data, first, first + counts - 1 + length) + counts.astype(np.uint64)
    # the anchor's place in the stretch is part of its content, and its full hash names it
    return rows[heads], first - offsets[rows[heads]], counts, grams[anchors[heads]], content


def _find_stretches(length: int):
    names = ["doc_id", "row_hash", "start", "windows", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                rows, start, counts, anchor, content = stretches(data, offsets, length)
                keys = piece.select(["doc_id", "row_hash"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        *keys.columns,
                        pa.array(start),
                        pa.array(counts),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names=names,
                )

    return run


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """Suffix array by Larsson-Sadakane: only groups of equal prefixes are sorted
    again, by the rank of what follows, doubling the compared length."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for j in range(7):
        key |= padded[j : j + n].astype(np.uint64) << np.uint64(56 - 8 * j)
    # the lowest byte tells an end of the text from zero bytes
    key |= np.minimum(np.arange(n, 0, -1), 7).astype(np.uint64)
    order = np.argsort(key)
    held = key[order]
    heads = np.concatenate([[True], held[1:] != held[:-1]])
    group = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    step = 7
    slots = np.flatnonzero(~(heads & np.append(heads[1:], True)))
    while len(slots):
        members = order[slots]
        follow = rank[np.minimum(members + step, n)] + 1
        key = (rank[members].astype(np.uint64) << np.uint64(32)) | follow.astype(np.uint64)
        by = np.argsort(key)
        members, key = members[by], key[by]
        order[slots] = members
        heads = np.concatenate([[True], key[1:] != key[:-1]])
        rank[members] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(slots)), 0))]
        slots = slots[~(heads & np.append(heads[1:], True))]
        step *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length shared by every suffix with the one before it in ``order``.

    By Kasai's rule the length drops by one from a text position to the next
    where the preceding bytes of both suffixes agree, so only the others are
    compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = data[at[follows] - 1] == data[before[follows] - 1]
    follows &= before >= 0
    at = np.flatnonzero(~follows & (before >= 0))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.zeros(n, np.int64)
    left, other, done = at, before[at], np.zeros(len(at), np.int64)
    while len(left):
        x, y = left + done, other + done
        same = eight[np.minimum(x, n)] == eight[np.minimum(y, n)]
        equal = np.where(same.all(1), 8, np.argmin(same, axis=1))
        done = done + np.minimum(equal, n - np.maximum(x, y))
        more = (equal == 8) & (np.maximum(left, other) + done < n)
        shared[left[~more]] = done[~more]
        left, other, done = left[more], other[more], done[more]
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    shared = np.where(follows, shared[source] - (np.arange(n) - source), shared)
    return shared[order]


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Positions whose ``length`` bytes lie in their own string and start again elsewhere."""
    order = sort_suffixes(data)
    shared = common_prefixes(data, order)
    whole = order + length <= ends[order]
    groups = np.cumsum(shared < length)
    counts = np.bincount(groups, weights=whole)
    return np.sort(order[whole & (counts[groups] > 1)])


def _runs(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last slot of every run of consecutive values of one owner."""
    breaks = (values[1:] != values[:-1] + 1) | (owners[1:] != owners[:-1])
    heads = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    return heads, np.append(heads[1:], len(values)) - 1


_KEYS = ["doc_id", "row_hash", "start"]


def _search_shards(length: int):
    """Repeated windows of each shard; of split anchors also the window fingerprints."""
    names = [*_KEYS, "first", "last", "anchor", "part", "windows", "places"]

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = words.byte_rows(table.column("bytes").combine_chunks())
        found = repeated_starts(data, np.repeat(offsets[1:], np.diff(offsets)), length)
        keys = table.select([*_KEYS, "anchor"]).combine_chunks()
        none = pa.nulls
        if len(found):
            rows = np.searchsorted(offsets, found, side="right") - 1
            heads, tails = _runs(found, rows)
            own = keys.take(pa.array(rows[heads]))
            columns = [own.column(c).combine_chunks() for c in _KEYS]
            n = len(heads)
            first, last = found[heads] - offsets[rows[heads]], found[tails] - offsets[rows[heads]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(first), pa.array(last), none(n, pa.int64()), none(n, pa.int64()),
                 none(n, pa.binary()), none(n, pa.binary())],
                names=names,
            )
        shards = table.column("shards").to_numpy()
        anchors = table.column("anchor").to_numpy()
        for anchor in np.unique(anchors[shards > 1]):
            rows = np.flatnonzero(anchors == anchor)
            parts = int(shards[rows[0]])
            at = np.concatenate([np.arange(offsets[r], offsets[r + 1] - length + 1) for r in rows])
            prints = words.hash_words(data, at, at + length)
            by = np.argsort(prints)
            at, prints = at[by], prints[by]
            limits = np.array([k * ((1 << 64) // parts) for k in range(1, parts)], dtype=np.uint64)
            cuts = np.searchsorted(prints, limits)
            owner = np.searchsorted(offsets, at, side="right") - 1
            for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(at)])):
                for i in range(a, b, 1 << 16):
                    j = min(b, i + (1 << 16))
                    own = keys.take(pa.array(owner[i:j]))
                    sink = pa.BufferOutputStream()
                    held = pa.table(
                        [*(own.column(c) for c in _KEYS), pa.array(at[i:j] - offsets[owner[i:j]])], names=[*_KEYS, "first"]
                    )
                    with pa.ipc.new_stream(sink, held.schema) as writer:
                        writer.write_table(held)
                    yield pa.RecordBatch.from_arrays(
                        [none(1, pa.int64())] * 5
                        + [pa.array([int(anchor)]), pa.array([part]),
                           pa.array([prints[i:j].tobytes()]), pa.array([sink.getvalue().to_pybytes()])],
                        names=names,
                    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            bounds = group_bounds(table.column("shard").to_numpy())
            sizes = np.concatenate([[0], np.cumsum(table.column("size").to_numpy())])
            first = 0
            for i in range(1, len(bounds)):
                last = i == len(bounds) - 1
                if last or sizes[bounds[i + 1]] - sizes[bounds[first]] > SORTED_BYTES:
                    yield from search(table.slice(bounds[first], bounds[i] - bounds[first]))
                    first = i

    return run


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of a fingerprint range that more than one place holds."""
    for table in whole_groups(batches, "range"):
        keys = table.column("range").to_numpy()
        bounds = group_bounds(keys)
        for a, b in zip(bounds[:-1], bounds[1:]):
            slices = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("windows")[a:b]]
            values, counts = np.unique(np.concatenate(slices), return_counts=True)
            repeated = values[counts > 1]
            if not len(repeated):
                continue
            for held, places in zip(slices, table.column("places")[a:b]):
                at = np.searchsorted(repeated, held)
                hit = repeated[np.minimum(at, len(repeated) - 1)] == held
                if hit.any():
                    found = pa.ipc.open_stream(places.as_py()).read_all().filter(pa.array(hit)).combine_chunks()
                    yield from found.append_column("last", found.column("first")).to_batches()


def _lengths(spans: pa.Array) -> np.ndarray:
    return spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _cut(length: int):
    """Each row's bytes without the removed windows, as counts and a digest."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                marks = np.zeros(len(data) + 1, np.int32)
                spans = piece.column(piece.schema.get_field_index("spans"))
                owner = np.repeat(np.arange(piece.num_rows), _lengths(spans))
                held = spans.flatten()
                if len(held):
                    np.add.at(marks, held.field("first").to_numpy(zero_copy_only=False) + offsets[owner], 1)
                    np.add.at(marks, held.field("last").to_numpy(zero_copy_only=False) + length + offsets[owner], -1)
                gone = np.cumsum(marks[:-1]) > 0
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                full = offsets[:-1][offsets[:-1] < offsets[1:]]
                heads[full] = gone[full]
                removed = np.concatenate([[0], np.cumsum(gone)])
                count = np.concatenate([[0], np.cumsum(heads)])
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(piece.schema.get_field_index("doc_id")),
                        pa.array(np.diff(offsets)),
                        pa.array(removed[offsets[1:]] - removed[offsets[:-1]]),
                        pa.array(count[offsets[1:]] - count[offsets[:-1]]),
                        pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                        pa.array(kept, pa.binary()),
                    ],
                    names=names,
                )

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of
    ``docs(doc_id, text)``; ``kept`` holds the remaining bytes."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    found = materialize(
        texts.where(F.octet_length("text") >= length).mapInArrow(
            _find_stretches(length),
            "doc_id long, row_hash long, start long, windows long, anchor long, content long",
        ),
        "stretches",
    )
    row = ["doc_id", "row_hash"]
    same = ["anchor", "content"]
    kinds = found.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min(F.struct(*row, "start", "windows")).alias("one")
    )
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places"))
    kinds = materialize(kinds.join(anchors.where("places > 1"), "anchor"), "kinds")
    whole = found.join(kinds.where("copies > 1").select(*same), same).select(
        *row, F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")
    )
    # one copy of every stretch that shares its anchor but differs elsewhere
    shards = F.ceil(F.col("kinds") / SHARD_STRETCHES).cast("long")
    wanted = kinds.where("kinds > 1").select(
        "one.*", "anchor", shards.alias("shards"),
        F.xxhash64("anchor", F.pmod(F.xxhash64("content"), shards)).alias("shard"),
    )
    lists = wanted.groupBy(*row).agg(F.collect_list(F.struct("start", "windows", "anchor", "shards", "shard")).alias("w"))
    at_row = lambda x: (F.col("t.row_hash") == F.col(f"{x}.row_hash")) & F.col("t.doc_id").eqNullSafe(F.col(f"{x}.doc_id"))
    data = F.col("text").cast("binary")
    size = F.col("w.windows") - 1 + length
    pieces = texts.alias("t").join(lists.alias("l"), at_row("l")).select(
        "t.doc_id", "t.row_hash", "text", F.explode("w").alias("w")
    )
    pieces = pieces.select(
        *row, "w.start", "w.anchor", "w.shards", "w.shard", size.alias("size"),
        F.substring(data, (F.col("w.start") + 1).cast("int"), size.cast("int")).alias("bytes"),
    )
    searched = materialize(
        pieces.repartition("shard").sortWithinPartitions("shard").mapInArrow(
            _search_shards(length),
            "doc_id long, row_hash long, start long, first long, last long, "
            "anchor long, part long, windows binary, places binary",
        ),
        "searched",
    )
    merged = (
        searched.where("windows is not null")
        .select(F.xxhash64("anchor", "part").alias("range"), "windows", "places")
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(_merge_shards, "doc_id long, row_hash long, start long, first long, last long")
    )
    parts = searched.where("windows is null").select(*_KEYS, "first", "last").union(merged)
    spans = whole.union(parts.select(*row, F.col("start") + F.col("first"), F.col("start") + F.col("last")))
    spans = spans.groupBy(*row).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return (
        texts.alias("t")
        .join(spans.alias("s"), at_row("s"), "left")
        .select("t.doc_id", "text", "spans")
        .mapInArrow(
            _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
        )
    )

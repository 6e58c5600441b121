"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. Documents are linked when
their sets overlap by at least ``percent`` of the union, and everything that
links reach is one component.

1. One pass over the texts gives each document its set size, a digest of the
   set, 32 minwise tokens and a 64-bit sketch of one-bit minwise hashes.
   Documents with equal sets collapse to one representative.
2. Independent trees branch the representatives by selected minwise tokens.
   Nodes of up to ``NODE_ROWS`` compare all their members by size and sketch;
   larger ones branch again by two more tokens. What is still large after
   ``LEVELS`` levels holds near copies in bulk and is passed on whole.
3. The candidate groups go back to the full texts: within a group, a
   breadth-first walk compares exact shingle sets until all links that join
   something new are found. Groups over ``CHUNK_SHINGLES`` are cut into chunks
   and every pair of chunks is walked, so no task holds an unbounded group.

A pair at the threshold shares a given token with probability 0.85, so eight
trees miss it with probability below 1e-6 at the first level and below 1e-3 in
nodes that branch to the end; the sketch passes it with probability 1 - 1e-5.

Rows: a null, empty or wordless text has an empty set and is linked with
nothing. Rows with equal ids are one document. Rows without an id get a null
component and are kept. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.llm.groups import components, group_bounds, whole_groups
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

TREES = 8
LEVELS = 3
TOKENS = 32
SKETCH_BITS = 64
#: A pair with similarity 0.8 differs in 6.4 of 64 sketch bits on average.
SKETCH_APART = 19
NODE_ROWS = 32
CHUNK_SHINGLES = 1_000_000

_MINWISE = words.odd_numbers(SKETCH_BITS, 3)


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row of a piece."""
    low = words.LOWER[data]
    starts, ends, rows = words.find_words(low, offsets, words.SPACED)
    hashes = words.hash_words(low, starts, ends)
    grams = words.chain(hashes, size)
    for i in range(len(offsets) - 1):
        first, last = rows[i], rows[i + 1]
        if last - first >= size:
            yield np.unique(grams[first : last - size + 1])
        else:
            yield words.chain(hashes[first:last], int(last - first)) if last > first else hashes[:0]


def _profiles(size: int):
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_shingles", pa.int64()),
            ("digest_a", pa.int64()),
            ("digest_b", pa.int64()),
            ("sketch", pa.int64()),
            ("tokens", pa.list_(pa.int64())),
        ]
    )
    weights = np.uint64(1) << np.arange(SKETCH_BITS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                n = piece.num_rows
                counts = np.zeros(n, np.int64)
                digests = np.zeros((2, n), np.uint64)
                minima = np.zeros((n, SKETCH_BITS), np.uint64)
                for i, held in enumerate(shingle_sets(data, offsets, size)):
                    counts[i] = len(held)
                    if not len(held):
                        continue
                    digests[0, i] = held.sum(dtype=np.uint64)
                    digests[1, i] = words.mix(held).sum(dtype=np.uint64)
                    for part in range(0, len(held), 4096):
                        least = (held[part : part + 4096, None] * _MINWISE).min(axis=0)
                        minima[i] = np.minimum(minima[i], least) if part else least
                mixed = words.mix(minima)
                sketch = ((mixed & np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, n * TOKENS + 1, TOKENS, dtype=np.int32)),
                    pa.array(mixed[:, :TOKENS].ravel().view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0).cast(pa.int64()),
                        pa.array(counts),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.array(sketch.view(np.int64)),
                        tokens,
                    ],
                    schema=schema,
                )

    return run


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect every group of sets that may be similar."""
    tokens = sets.select("rep", "tokens")
    rows = sets.select(
        "rep",
        "n_shingles",
        "sketch",
        F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"),
    ).withColumn("node", F.xxhash64("tree", "token"))
    rows = rows.drop("token")
    links = []
    for level in range(LEVELS):
        rows = materialize(rows, "nodes")
        sizes = rows.groupBy("node").agg(
            F.count("*").alias("size"), F.min("rep").alias("least")
        ).where("size > 1")
        rows = materialize(rows.join(sizes, "node"), "nodes")
        small = rows.where(F.col("size") <= NODE_ROWS).select("node", "rep", "n_shingles", "sketch")
        a, b = small.alias("a"), small.alias("b")
        links.append(
            a.join(
                b,
                (F.col("a.node") == F.col("b.node"))
                & (F.col("a.rep") < F.col("b.rep"))
                & (F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * percent)
                & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= SKETCH_APART),
            ).select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b"))
        )
        large = rows.where(F.col("size") > NODE_ROWS)
        if level == LEVELS - 1:
            links.append(large.select(F.col("least").alias("a"), F.col("rep").alias("b")))
        elif large.isEmpty():
            break
        else:
            # positions along one path never repeat: 7 and 12 keep them apart modulo 24
            at = F.lit(TREES + 1) + (F.col("tree") * 3 + 7 * level + F.col("branch") * 12) % (TOKENS - TREES)
            rows = (
                large.select("node", "tree", "rep", "n_shingles", "sketch", F.explode(F.array(F.lit(0), F.lit(1))).alias("branch"))
                .join(tokens, "rep")
                .select(
                    "rep", "n_shingles", "sketch", "tree",
                    F.xxhash64("node", "branch", F.element_at("tokens", at.cast("int"))).alias("node"),
                )
            )
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out.distinct()


def walk(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The first member that exact links reach, for every set ``values[bounds[i]:bounds[i+1]]``."""
    n = len(bounds) - 1
    distinct, ids = np.unique(values, return_inverse=True)
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(n), sizes)
    marked = np.zeros(len(distinct), dtype=bool)
    found = np.full(n, -1)
    left_ids, left_owners, stale = ids, owners, 0
    for seed in range(n):
        if found[seed] >= 0:
            continue
        found[seed] = seed
        stale += 1
        queue = [seed]
        while queue and stale < n:
            at = queue.pop()
            own = ids[bounds[at] : bounds[at + 1]]
            marked[own] = True
            common = np.bincount(left_owners[marked[left_ids]], minlength=n)
            marked[own] = False
            union = sizes + sizes[at] - common
            new = np.flatnonzero((common * 100 >= union * percent) & (common > 0) & (found < 0))
            if len(new):
                found[new] = seed
                stale += len(new)
                queue.extend(new.tolist())
                keep = found[left_owners] < 0
                left_ids, left_owners = left_ids[keep], left_owners[keep]
    return found


def _exact_links(size: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            batch = table.combine_chunks().to_batches()[0]
            held, ids, blocks = [], [], []
            for piece, data, offsets in words.pieces(batch):
                held.extend(shingle_sets(data, offsets, size))
                ids.append(np.asarray(piece.column(0)))
                blocks.append(np.asarray(piece.column(1)))
            ids, blocks = np.concatenate(ids), np.concatenate(blocks)
            out = []
            bounds = group_bounds(blocks)
            for first, last in zip(bounds[:-1], bounds[1:]):
                if last - first < 2:
                    continue
                members = held[first:last]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in members])])
                roots = walk(np.concatenate(members), ends, percent)
                joined = np.flatnonzero(roots != np.arange(last - first))
                out.append((ids[first:last][roots[joined]], ids[first:last][joined]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[k] for x in out])) for k in (0, 1)], schema=schema
                )

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = texts.mapInArrow(
        _profiles(shingle),
        "doc_id long, n_shingles long, digest_a long, digest_b long, sketch long, tokens array<long>",
    )
    profiles = materialize(profiles, "profiles")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    filled = profiles.where("doc_id is not null and n_shingles > 0")
    sets = filled.groupBy(*same_set).agg(
        F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"), F.first("tokens").alias("tokens")
    )
    sets = materialize(sets, "sets")
    groups = components(_candidates(sets, percent))
    groups = groups.join(sets.select(F.col("rep").alias("id"), "n_shingles"), "id")
    totals = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("long").alias("chunks")
    )
    # every two chunks of a group meet in one block; a group of one chunk is one block
    own = F.pmod(F.xxhash64("id"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    blocks = groups.join(totals, "component").select("id", "component", own.alias("own"), other.alias("other"))
    blocks = materialize(
        blocks.select(
            F.col("id").alias("doc_id"),
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
        ),
        "blocks",
    )
    exact = (
        texts.join(blocks.hint("merge"), "doc_id")
        .select("doc_id", "block", "text")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(_exact_links(shingle, percent), "a long, b long")
    )
    same = filled.join(sets.select(*same_set, "rep"), same_set).select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    found = components(exact.union(same.where("a <> b")))
    return profiles.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )

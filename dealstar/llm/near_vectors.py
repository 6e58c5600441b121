"""Near-duplicate embeddings through an inverted, product-quantised index.

Coarse centroids deal the vectors into inverted lists; residuals are stored as
one code per subspace. A query probes every list that a vector within the
distance limit could lie in, reads distances from its own lookup tables, and
the exact cosine in double precision decides over what the tables leave.

Vectors of one label are dealt into chunks, and each two chunks meet once, in
one task. A vector is moved once for each chunk of its label, not for each list
that it probes.

The index is fitted on at most ``SAMPLE`` vectors and holds every vector. The
probes follow from the cells' bisecting planes, and table distances are
widened by each vector's own quantisation error, so neither step loses a link.

Rows: vectors are compared only under equal, non-null labels and equal
lengths. A vector that is null, empty, zero or holds a null or non-finite
component links with nothing. Equal vectors are compared once and counted as
often as they occur. Rows that repeat an id, label and vector count once. Rows
without an id keep null results. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm.groups import components, group_bounds, local_components, whole_groups
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

SAMPLE = 20_000
CELLS = 64
SUBSPACES = 16
CODES = 64
#: Vectors of one label in a chunk, about.
CHUNK_ROWS = 16384
#: Queries and listed vectors whose distances are looked up at a time.
TILE_ROWS = 1024


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The nearest centre of every point; the lowest number wins ties."""
    return np.argmin((centers**2).sum(1) - 2 * points @ centers.T, axis=1)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of Lloyd's k-means from evenly spread starting points."""
    centers = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centers)
        counts = np.bincount(own, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        filled = counts > 0
        centers[filled] = sums[filled] / counts[filled, None]
    return centers


class Index:
    """Coarse centres and residual codebooks for unit vectors of up to ``width`` values."""

    def __init__(self, sample: np.ndarray, width: int):
        self.width = -(-max(width, 1) // SUBSPACES) * SUBSPACES
        if not len(sample):
            sample = np.zeros((1, self.width))
        self.centers = cluster(sample, CELLS)
        left = self.parts(sample - self.centers[nearest(sample, self.centers)])
        self.books = np.zeros((SUBSPACES, CODES, self.width // SUBSPACES))
        for m in range(SUBSPACES):
            book = cluster(left[:, m], CODES)
            self.books[m, : len(book)] = book
        gaps = self.centers[:, None] - self.centers[None]
        self.gaps = np.sqrt((gaps**2).sum(2))

    def parts(self, points: np.ndarray) -> np.ndarray:
        return points.reshape(len(points), SUBSPACES, -1)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, codes and quantisation error of each point."""
        cells = nearest(points, self.centers)
        left = self.parts(points - self.centers[cells])
        codes = np.stack([nearest(left[:, m], self.books[m]) for m in range(SUBSPACES)], axis=1)
        held = self.books[np.arange(SUBSPACES), codes]
        return cells, codes, np.sqrt(((left - held) ** 2).sum((1, 2)))

    def probes(self, points: np.ndarray, radius: float) -> np.ndarray:
        """Which cells can hold a vector within ``radius`` of each point."""
        far = (self.centers**2).sum(1) - 2 * points @ self.centers.T
        own = np.argmin(far, axis=1)
        return far - far[np.arange(len(points)), own][:, None] <= 2 * self.gaps[own] * radius + 1e-9

    def table_cosines(self, queries: np.ndarray, cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Approximate cosines of all queries with coded vectors, by table lookup."""
        parts = self.parts(queries)
        out = (self.centers @ queries.T)[cells]
        for m in range(SUBSPACES):
            out += (self.books[m] @ parts[:, m].T)[codes[:, m]]
        return out.T


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as unit rows in double precision, padded with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width)[None] < lengths[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def _near_pairs(index: Index, points: np.ndarray, asked: np.ndarray, held: np.ndarray, least: float):
    """Positions ``(q, x)`` of near vectors, tile by tile; each pair once if
    ``asked`` and ``held`` are the same."""
    cells, codes, errors = index.encode(points[held])
    order = np.argsort(cells, kind="stable")
    alone = asked is held
    held, cells, codes, errors = held[order], cells[order], codes[order], errors[order]
    asked = held if alone else asked
    radius = float(np.sqrt(max(0.0, 2 - 2 * least)))
    for top in range(0, len(asked), TILE_ROWS):
        own = asked[top : top + TILE_ROWS]
        probes = index.probes(points[own], radius)
        for left in range(top if alone else 0, len(held), TILE_ROWS):
            tile = slice(left, left + TILE_ROWS)
            near = index.table_cosines(points[own], cells[tile], codes[tile]) + errors[tile] >= least - 1e-9
            q, x = np.nonzero(near)
            listed = probes[q, cells[tile][x]]
            if alone:
                listed &= top + q < left + x
            q, x = own[q[listed]], held[tile][x[listed]]
            exact = [
                np.einsum("ij,ij->i", points[q[i : i + 65536]], points[x[i : i + 65536]]) >= least
                for i in range(0, len(q), 65536)
            ]
            if exact:
                exact = np.concatenate(exact)
                yield q[exact], x[exact]


def _compare(index, least: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def block(ids, copies, roles, points):
        asked, held = np.flatnonzero(roles != 2), np.flatnonzero(roles == 2)
        if not roles.any():
            held = asked
        if not len(held) or not len(asked):
            return None
        names, same = np.unique(ids, return_inverse=True)
        roots, counts = np.arange(len(names)), np.zeros(len(ids), np.int64)
        for q, x in _near_pairs(index.value, points, asked, held, least):
            other = same[q] != same[x]
            q, x = q[other], x[other]
            np.add.at(counts, q, copies[x])
            np.add.at(counts, x, copies[q])
            apart = roots[same[q]] != roots[same[x]]
            if apart.any():
                links = np.arange(len(names)), same[q[apart]]
                roots = local_components(len(names), np.concatenate(links), np.concatenate([roots, same[x[apart]]]))
        linked = np.flatnonzero(counts)
        return ids[linked], names[roots[same[linked]]], counts[linked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            columns = {name: table.column(name).combine_chunks() for name in table.column_names}
            blocks, ids, copies, roles = (columns[c].to_numpy() for c in ("block", "rep", "copies", "role"))
            bounds = group_bounds(blocks)
            for first, last in zip(bounds[:-1], bounds[1:]):
                points = unit_rows(columns["embedding"].slice(first, last - first), index.value.width)
                found = block(ids[first:last], copies[first:last], roles[first:last], points)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], schema=schema)

    return run


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``."""
    spark = vectors.sparkSession
    ship_package(spark)
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = F.col("embedding") if single else F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding, "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).distinct()
    usable = materialize(usable, "vectors")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = distinct.orderBy(F.xxhash64("rep", "label"), "rep").limit(SAMPLE).select("embedding").toArrow()
    padded = -(-width // SUBSPACES) * SUBSPACES
    chunks = [unit_rows(c, padded) for c in sample.column(0).chunks if len(c)]
    index = spark.sparkContext.broadcast(Index(np.concatenate(chunks) if chunks else np.zeros((0, padded)), width))
    listed = distinct.select("rep", "copies", F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding")
    chunks = listed.groupBy("kind").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
    own, other = F.col("own"), F.col("other")
    met = listed.join(chunks, "kind").select(
        "kind", "rep", "copies", "embedding",
        F.pmod(F.xxhash64("rep", "embedding"), "chunks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"),
    )
    met = met.select(
        F.xxhash64("kind", F.least(own, other), F.greatest(own, other)).alias("block"),
        "rep", "copies", F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("role"), "embedding",
    )
    # blocks are small but take long to compare, so their number of tasks doesn't follow their size
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = materialize(
        met.repartition(tasks, "block").sortWithinPartitions("block", "rep").mapInArrow(
            _compare(index, min_cosine), "a long, b long, n long"
        ),
        "found",
    )
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    same = usable.join(distinct, ["label", "embedding"]).select("vec_id", "rep", "copies")
    links = same.select(F.col("rep").alias("a"), F.col("vec_id").alias("b")).union(found.select("a", "b"))
    groups = components(links).withColumnRenamed("id", "vec_id")
    linked = same.join(counts, "rep", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(linked, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )

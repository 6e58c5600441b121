"""Document quality by co-training on two views of each document.

One classifier sees the text, as hashed byte n-grams. The other sees only
metadata: source, language, length and line layout. In each of ``ROUNDS`` rounds
both score all unlabelled texts, and each labels the ``PASSED`` that it is surest
of for the other, in the classes' own proportions. A calibration part of the
labelled rows then weighs both views into one probability that scores every document.

Both are fitted on at most ``PER_LABEL`` labelled texts of each class and those
passed on, and read whole texts.

Rows: a null text is scored as an empty one and null metadata as a value of
its own. Without both classes in the labelled rows every score is 0.5. Rows
keep their number; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.llm.learning import every_nth, first_rows, fit_logistic, labelled_sample, ngram_counts, sigmoid
from dealstar.llm.rows import carries_columns
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

PER_LABEL = 2000
ROUNDS = 4
#: Unlabelled texts that each view passes on in a round, the surest of all.
PASSED = 400
TEXT_DIMS = 256
NAME_DIMS = 16


def metadata(docs: DataFrame) -> Column:
    """The metadata view: hashed source and language, length and line layout."""

    def named(column: str) -> list[Column]:
        if column not in docs.columns:
            return []
        slot = F.pmod(F.xxhash64(F.lit(column), F.col(column)), F.lit(NAME_DIMS))
        return [(slot == k).cast("double") for k in range(NAME_DIMS)]

    text = F.coalesce("text", F.lit(""))
    size = F.length(text).cast("double")
    lines = size - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return F.array(*named("source"), *named("lang"), F.log1p(size) / 10, F.log1p(lines) / 5, F.log1p(size / lines) / 10)


def _text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.sqrt(ngram_counts(data, offsets, TEXT_DIMS, (1, 2)))
    return counts / np.maximum(np.sqrt((counts**2).sum(1, keepdims=True)), 1e-12)


def _metadata_view(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class CoTrained:
    """Both views' classifiers, each with the rows it has learned from."""

    def __init__(self, views: list[np.ndarray], y: np.ndarray):
        held = every_nth(y, 4)
        if len(set(y[~held].tolist())) < 2:
            held[:] = False
        self.good = y[~held].mean()
        self.check = ([v[held] if held.any() else v for v in views], y[held] if held.any() else y)
        self.known = [[(v[~held], y[~held])] for v in views]
        #: rows that each view has passed on
        self.passed: list[set[int]] = [set(), set()]
        self.fit()

    def fit(self) -> None:
        self.weights = [fit_logistic(*map(np.concatenate, zip(*rows))) for rows in self.known]
        views, y = self.check
        both = np.column_stack([self.margin(i, v) for i, v in enumerate(views)])
        self.joint = fit_logistic(both, y, penalty=0.1)

    def learn(self, view: int, x: np.ndarray, y: np.ndarray) -> None:
        self.known[view].append((x, y))

    def margin(self, view: int, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[view][:-1] + self.weights[view][-1]

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        both = np.column_stack([self.margin(i, v) for i, v in enumerate(views)])
        return sigmoid(both @ self.joint[:-1] + self.joint[-1])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, data, offsets in words.pieces(batch):
            held = pa.array([x.tobytes() for x in _text_view(data, offsets).astype(np.float32)], pa.binary())
            kept = piece.select([c for c in piece.schema.names if c != "text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, held], names=[*kept.schema.names, "content"])


def _views(rows: pa.Table) -> list[np.ndarray]:
    content = [np.frombuffer(x.as_py(), np.float32) for x in rows.column("content")]
    return [np.stack(content), _metadata_view(rows.column("metadata").combine_chunks())]


def _margins(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                views = [_text_view(data, offsets), _metadata_view(piece.column(2))]
                margins = [pa.array(model.value.margin(i, v).astype(np.float64)) for i, v in enumerate(views)]
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), *margins], names=["doc_id", "row", "m0", "m1"])

    return run


def pass_on(model: CoTrained, texts: DataFrame, labelled: DataFrame) -> None:
    """One round: each view labels the texts it is surest of for the other.

    ``texts`` has ``doc_id, row, metadata, text``, where ``row`` names a row;
    those with an id in ``labelled`` are left out, as are those passed on before.
    """
    spark = texts.sparkSession
    margins = texts.mapInArrow(_margins(spark.sparkContext.broadcast(model)), "doc_id long, row long, m0 double, m1 double")
    free = materialize(margins.join(labelled, "doc_id", "left_anti").select("row", "m0", "m1").distinct(), "margins")
    picks = []
    for view in (0, 1):
        used = spark.createDataFrame([(r,) for r in sorted(model.passed[view])], "row long")
        left = free.join(F.broadcast(used), "row", "left_anti")
        n_good = round(PASSED * model.good)
        for label, n, sure in ((1, n_good, F.desc(f"m{view}")), (0, PASSED - n_good, F.asc(f"m{view}"))):
            own = left.where(f"m{view} > 0" if label else f"m{view} <= 0").withColumn("quality", F.lit(label))
            picks.append(first_rows(own.withColumn("to", F.lit(1 - view)), ["quality"], [sure, F.asc("row")], n))
    chosen = picks[0].union(picks[1]).union(picks[2]).union(picks[3]).select("row", "to", "quality")
    # at most PASSED rows for each view
    rows = texts.drop("doc_id").join(F.broadcast(chosen), "row").dropDuplicates(["row", "to"])
    found = rows.select("row", "to", "quality", "metadata", "text").mapInArrow(
        _sampled, "row long, to int, quality int, metadata array<double>, content binary"
    ).toArrow().sort_by([("row", "ascending"), ("to", "ascending")])
    if not found.num_rows:
        return
    views, to = _views(found), found.column("to").to_numpy()
    y, row = found.column("quality").to_numpy().astype(int), found.column("row").to_numpy()
    for view in (0, 1):
        at = to == view
        if at.any():
            model.learn(view, views[view][at], y[at])
            model.passed[1 - view] |= set(row[at].tolist())
    model.fit()


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                at = piece.schema.get_field_index("view_metadata")
                score = np.full(piece.num_rows, 0.5)
                if model.value is not None:
                    score = model.value.score([_text_view(data, offsets), _metadata_view(piece.column(at))])
                kept = [c for c in piece.schema.names if c != "view_metadata"]
                yield pa.RecordBatch.from_arrays(
                    [*piece.select(kept).columns, pa.array(score.astype(np.float64))], names=[*kept, "quality_score"]
                )

    return run


@carries_columns("text", "source", "lang")
def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is good.

    ``docs`` needs ``text`` and may have ``source`` and ``lang``; ``learn_from``
    needs the same and ``doc_id``. ``labels`` has ``doc_id`` and ``quality`` (0
    or 1); documents of ``learn_from`` without one there count as unlabelled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = [c for c in ("source", "lang") if c in docs.columns]
    texts = learn_from.select("doc_id", "text", *names)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = labelled_sample(texts, known.join(texts.select("doc_id"), "doc_id", "left_semi"), "quality", PER_LABEL)
    held = sample.select("doc_id", "quality", metadata(sample).alias("metadata"), "text").mapInArrow(
        _sampled, "doc_id long, quality int, metadata array<double>, content binary"
    ).toArrow().sort_by([("doc_id", "ascending"), ("content", "ascending")])
    y = held.column("quality").to_numpy().astype(int)
    model = None
    if len(set(y.tolist())) == 2:
        model = CoTrained(_views(held), y)
        rows = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), metadata(texts).alias("metadata"), "text")
        for _ in range(ROUNDS):
            pass_on(model, rows, known.select("doc_id"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("view_metadata", metadata(docs)).mapInArrow(
        _scored(spark.sparkContext.broadcast(model)), f"{kept}, quality_score double"
    )

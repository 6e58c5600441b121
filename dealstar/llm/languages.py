"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed letter n-grams. Each language
has a few spherical k-means centroids; the closest by cosine names the
language, and texts further from it than any learned text of about their
length are rejected. Where few learned texts have that length, the ``NEAREST``
in length count. Shorter texts lie further off, so beginnings of learned texts
stand in for lengths below the shortest one.

The classifier is fitted on at most ``PER_LANGUAGE`` labelled texts of each
language and scores whole texts.

Rows: a null text or one without a letter is ``und`` with score 0 and counts
as rejected. Without labelled rows every text is. Rows keep their number; other
columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.llm.learning import labelled_sample, ngram_counts
from dealstar.llm.rows import carries_columns
from dealstar.session import ship_package

UNKNOWN = "und"
PER_LANGUAGE = 600
DIMS = 2048
CENTROIDS = 4
#: Cosine that a text may fall below the farthest learned one of its length.
SLACK = 0.1
#: Learned texts that such a limit rests on at least.
NEAREST = 20

#: Letters keep their bytes; everything else in ASCII becomes a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _first in (65, 97):
    _LETTERS[_first : _first + 26] = np.arange(97, 123)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = _LETTERS[data]
    # accented Latin capitals: the second byte after 0xC3 is 32 below the small letter's
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    letters[1:][capital] += 32
    return np.sqrt(ngram_counts(letters, offsets, DIMS, (1, 2, 3)))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x**2).sum(1, keepdims=True)), 1e-12)


def _length_class(offsets: np.ndarray) -> np.ndarray:
    return np.log2(np.diff(offsets) + 1).astype(int)


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes of about every fourth text, 2 to 128 as its length has it; the others are empty."""
    sizes = np.diff(offsets)
    taken = np.minimum(sizes, np.where(sizes % 4 == 0, 2 << (sizes // 4 % 7), 0))
    at = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    return data[at < np.repeat(taken, sizes)], np.append(0, np.cumsum(taken))


class Centroids:
    def __init__(self, languages: np.ndarray, counts: np.ndarray, lengths: np.ndarray, whole: np.ndarray):
        """Rows that aren't ``whole`` are beginnings; they only set limits for short texts."""
        short = ~whole & (lengths < lengths[whole].min())
        beginnings, sizes = counts[short], np.concatenate([lengths[whole], lengths[short]])
        languages, counts = languages[whole], counts[whole]
        self.names = sorted(set(languages.tolist()))
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
        points = _unit(counts * self.weights)
        self.centers, self.owners = [], []
        for k, name in enumerate(self.names):
            own = points[languages == name]
            centers = own[np.linspace(0, len(own) - 1, min(CENTROIDS, len(own))).astype(int)]
            for _ in range(10):
                near = np.argmax(own @ centers.T, axis=1)
                centers = _unit(
                    np.stack([own[near == c].sum(0) if (near == c).any() else centers[c] for c in range(len(centers))])
                )
            self.centers.append(centers)
            self.owners += [k] * len(centers)
        self.centers = np.concatenate(self.centers)
        points = np.concatenate([points, _unit(beginnings * self.weights)])
        best = (points @ self.centers.T).max(1)
        self.floor = np.zeros(64)
        for size in range(64):
            apart = np.abs(sizes - size)
            reach = max(1, np.sort(apart)[:NEAREST][-1])
            self.floor[size] = max(0.0, best[apart <= reach].min() - SLACK)

    def predict(self, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine and whether it is too far, for each text."""
        near = _unit(counts * self.weights) @ self.centers.T
        best = near.argmax(1)
        score = np.clip(near[np.arange(len(near)), best], 0, 1).astype(np.float64)
        return np.array(self.owners)[best], score, score < self.floor[lengths]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, data, offsets in words.pieces(batch):
            names = piece.column(piece.schema.get_field_index("lang"))
            for whole, (part, ends) in ((True, (data, offsets)), (False, _beginnings(data, offsets))):
                held = _features(part, ends).astype(np.float16)
                rows = pa.RecordBatch.from_arrays(
                    [
                        names,
                        pa.array([x.tobytes() for x in held], pa.binary()),
                        pa.array(_length_class(ends)),
                        pa.array(np.full(len(held), whole)),
                    ],
                    names=["lang", "counts", "size", "whole"],
                )
                yield rows if whole else rows.filter(pa.array(np.diff(ends) > 0))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                empty = ~piece.column(piece.schema.get_field_index("has_letter")).to_numpy(zero_copy_only=False)
                if model.value is None:
                    names, score, far = [UNKNOWN] * piece.num_rows, np.zeros(piece.num_rows), np.ones(piece.num_rows, bool)
                else:
                    owner, score, far = model.value.predict(_features(data, offsets), _length_class(offsets))
                    names = [UNKNOWN if e else model.value.names[k] for e, k in zip(empty, owner)]
                    score, far = np.where(empty, 0.0, score), far | empty
                kept = [c for c in piece.schema.names if c != "has_letter"]
                yield pa.RecordBatch.from_arrays(
                    [*piece.select(kept).columns, pa.array(names), pa.array(score), pa.array(far)],
                    names=[*kept, "predicted_lang", "lang_score", "lang_rejected"],
                )

    return run


@carries_columns("text")
def identify_languages(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """``docs`` with ``predicted_lang``, ``lang_score`` and ``lang_rejected``.

    ``docs`` needs ``text``; ``learn_from`` needs ``doc_id``, ``text`` and ``lang``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    labelled = learn_from.where(lettered).select("doc_id", "text", "lang")
    sample = labelled_sample(labelled, labelled, "lang", PER_LANGUAGE).mapInArrow(
        _sampled, "lang string, counts binary, size long, whole boolean"
    )
    held = sample.toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    model = None
    if held.num_rows:
        counts = np.stack([np.frombuffer(x.as_py(), np.float16) for x in held.column("counts")]).astype(np.float32)
        model = Centroids(
            np.array(held.column("lang").to_pylist()), counts, held.column("size").to_numpy(),
            held.column("whole").to_numpy(),
        )
    rows = docs.withColumn("has_letter", lettered)
    added = "predicted_lang string, lang_score double, lang_rejected boolean"
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return rows.mapInArrow(_predict(spark.sparkContext.broadcast(model)), f"{kept}, {added}")

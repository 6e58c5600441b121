"""Toxicity scores from a small convolutional text classifier.

The ``MAX_WORDS`` words that most labelled texts hold, ``MIN_TEXTS`` at least,
have an embedding each, all others share one. Filters over one, two and three
words run along the whole text, each filter keeps its maximum and a logistic
layer gives the score, from the words alone.

Every labelled text counts. A fifth is kept from training; the others are dealt
over tasks, each of which trains a copy of the network in numpy, and the copies
are averaged after each of ``ROUNDS`` rounds. The fifth fixes the calibration, which
puts the best common threshold at ``THRESHOLD``, and one threshold for each
language with enough labelled texts, so that no language is flagged more
readily because its words are rarer.

Rows: a null, empty or wordless text gets the score of a text without any
signal. Without both classes in the labelled rows every score is 0. Rows keep
their number; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.llm.learning import average_copies, best_threshold, fit_logistic, sigmoid
from dealstar.llm.rows import carries_columns
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

#: Texts, and bytes of their hashed words, that one task trains on.
TASK_TEXTS = 4000
TASK_BYTES = 32 << 20
#: Bits that tell which ids can have a label.
MARKS = 1 << 25
MAX_WORDS = 1 << 15
MIN_TEXTS = 3
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
ROUNDS = 2
EPOCHS = 3  # in each round
#: Margins are counted in steps of one over this.
STEPS = 1000
THRESHOLD = 0.7
#: Labelled texts of each class that a language needs for a threshold of its own.
PER_LANGUAGE = 20


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every word, and each text's first word."""
    low = words.LOWER[data]
    starts, ends, rows = words.find_words(low, offsets, words.ALPHANUMERIC)
    return words.hash_words(low, starts, ends).astype(np.uint32), rows


class Network:
    """Embeddings, filters per width and output weights, with Adam state while training."""

    def __init__(self, known: np.ndarray, seen: np.ndarray, texts: np.ndarray):
        """``known`` has the word hashes in order, ``seen`` how many texts of each
        class hold them and ``texts`` how many there are."""
        rng = np.random.default_rng(5)
        self.known = known
        # the first embedding dimension starts as the word's log odds between the classes
        odds = np.log((seen[1] + 0.5) / (texts[1] + 1)) - np.log((seen[0] + 0.5) / (texts[0] + 1))
        self.words = rng.normal(0, 0.1, (len(known) + 1, EMBEDDING)).astype(np.float32)
        self.words[:-1, 0] = odds * (seen.sum(0) / (seen.sum(0) + 3))
        self.words[-1] = 0
        self.filters = [rng.normal(0, 0.2, (k, EMBEDDING, FILTERS)).astype(np.float32) for k in WIDTHS]
        for held in self.filters:
            held[:, 0] = np.abs(held[:, 0]) + 0.3 / len(held)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(-1.0)

    def packed(self) -> bytes:
        parts = [self.words, *self.filters, self.out, self.bias]
        return np.concatenate([np.ravel(x) for x in parts]).astype(np.float32).tobytes()

    def unpack(self, packed: np.ndarray) -> None:
        sizes = [self.words.size, *[x.size for x in self.filters], self.out.size]
        words, *filters, out, bias = np.split(packed.copy(), np.cumsum(sizes))
        self.words = words.reshape(self.words.shape)
        self.filters = [x.reshape(old.shape) for x, old in zip(filters, self.filters)]
        self.out, self.bias = out, bias[0]

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The embedding row of each word hash; unknown words share the last."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def pooled(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over each text, zero at least, and where it lies (or -1)."""
        n = len(rows) - 1
        best = np.zeros((n, len(self.out)), np.float32)
        place = np.full((n, len(self.out)), -1)
        for w, (k, held) in enumerate(zip(WIDTHS, self.filters)):
            full = np.flatnonzero(np.diff(rows) >= k)
            if not len(full):
                continue
            size = len(ids) - k + 1
            total = (self.words @ held[0])[ids[:size]]
            for j in range(1, k):
                total += (self.words @ held[j])[ids[j : j + size]]
            cut = np.stack([rows[full], np.minimum(rows[full + 1] - k + 1, size)], axis=1).ravel()
            closed = np.concatenate([total, np.zeros((1, FILTERS), np.float32)])
            most = np.maximum.reduceat(closed, cut)[::2]
            own = slice(w * FILTERS, (w + 1) * FILTERS)
            best[full, own] = np.maximum(most, 0)
            if self.training:
                for i, (a, b) in zip(full, cut.reshape(-1, 2)):
                    at = total[a:b].argmax(0)
                    place[i, own] = np.where(best[i, own] > 0, a + at, -1)
        return best, place

    training = False

    def margin(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.pooled(self.rows(hashes), rows)[0] @ self.out + self.bias

    def fit(self, texts: list[np.ndarray], y: np.ndarray, seed: int) -> None:
        """Train on texts given as embedding rows."""
        self.training = True
        rng = np.random.default_rng(seed)
        rate = 0.02
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), 64):
                batch = order[start : start + 64]
                rows = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
                ids = np.concatenate([texts[i] for i in batch])
                best, place = self.pooled(ids, rows)
                wrong = (sigmoid(best @ self.out + self.bias) - y[batch]) / len(batch)
                back = wrong[:, None] * self.out
                self.out -= (rate * 5 * (wrong @ best + 1e-4 * self.out)).astype(np.float32)
                self.bias -= np.float32(rate * 5 * wrong.sum())
                i, f = np.nonzero(place >= 0)
                for w, (k, held) in enumerate(zip(WIDTHS, self.filters)):
                    own = (f // FILTERS) == w
                    at, slot, push = place[i[own], f[own]], f[own] % FILTERS, back[i[own], f[own]]
                    for j in range(k):
                        seen = ids[at + j]
                        change = np.zeros((FILTERS, EMBEDDING), np.float32)
                        np.add.at(change, slot, push[:, None] * self.words[seen])
                        np.add.at(self.words, seen, (-rate * push[:, None] * held[j][:, slot].T).astype(np.float32))
                        held[j] -= rate * 5 * change.T
        self.training = False


class Calibrated:
    """A trained network, its calibration and the languages' thresholds."""

    def __init__(self, net: Network, margins: pd.DataFrame):
        """``margins`` counts the texts kept from training: ``lang, toxic, step, n``."""
        self.net = net
        z, y, n = margins["step"].to_numpy() / STEPS, margins["toxic"].to_numpy(), margins["n"].to_numpy()
        self.slope = max(0.05, fit_logistic(z[:, None], y, times=n)[0])
        self.shift = np.log(THRESHOLD / (1 - THRESHOLD)) - self.slope * best_threshold(z, y, n)
        score = sigmoid(self.slope * z + self.shift)
        self.thresholds = {}
        own = margins["lang"].fillna("").to_numpy()
        for name in sorted(set(own.tolist()) - {""}):
            at = own == name
            if min((n * y)[at].sum(), (n * (1 - y))[at].sum()) >= PER_LANGUAGE:
                self.thresholds[name] = best_threshold(score[at], y[at], n[at])

    def score(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.net.margin(hashes, rows).astype(np.float64) + self.shift)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, data, offsets in words.pieces(batch):
            ids, rows = word_hashes(data, offsets)
            held = [ids[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(1), piece.column(2), pa.array(held, pa.binary())],
                names=["doc_id", "toxic", "lang", "words"],
            )


def _texts(column: pa.ChunkedArray | pa.Array, kind: type = np.uint32) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def _held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class in a batch hold each word."""
    for batch in batches:
        toxic = batch.column(0).to_numpy()
        held = [np.unique(text) for text in _texts(batch.column(1))]
        if held:
            found, at = np.unique(np.concatenate(held), return_inverse=True)
            label = np.repeat(toxic, [len(x) for x in held])
            counts = [np.bincount(at[label == k], minlength=len(found)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.astype(np.int64), *counts)], names=["word", "clean", "toxic"])


def _as_rows(shared):
    """Words as their embedding rows, which take two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [shared.value.rows(text).astype(np.uint16).tobytes() for text in _texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(held, pa.binary()), batch.column(3)], names=batch.schema.names)

    return run


def _trained(shared, seed: int):
    def run(texts: pa.Table) -> pa.Table:
        net, packed = shared.value
        if packed is not None:
            net.unpack(packed)
        texts = texts.sort_by([("doc_id", "ascending"), ("words", "ascending")])
        net.fit(_texts(texts.column("words"), np.uint16), texts.column("toxic").to_numpy().astype(int), seed)
        return pa.table({"n": pa.array([float(len(texts))]), "weights": pa.array([net.packed()], pa.binary())})

    return run


def _margins(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column(2))
            if texts:
                z = shared.value.margin(np.concatenate(texts), np.concatenate([[0], np.cumsum([len(x) for x in texts])]))
                steps = pa.array(np.round(z.astype(np.float64) * STEPS).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), steps], names=["lang", "toxic", "step"])

    return run


def learn(labelled: DataFrame) -> Calibrated | None:
    """The model of all rows of ``labelled`` (``doc_id, toxic, lang, words``), or None
    unless both classes occur."""
    spark = labelled.sparkSession
    order = F.xxhash64("doc_id")
    firsts = [r[0] for r in labelled.groupBy("toxic").agg(F.min(order)).collect()]
    if len(firsts) < 2:
        return None
    kept = (F.pmod(order, F.lit(5)) == 0) | order.isin(firsts)  # some of both classes
    train = labelled.where(~kept)
    sizes = {r.toxic: r for r in train.groupBy("toxic").agg(F.count("toxic").alias("n"), F.sum(F.length("words")).alias("bytes")).collect()}
    if len(sizes) < 2:
        train = labelled
        sizes = {r.toxic: r for r in train.groupBy("toxic").agg(F.count("toxic").alias("n"), F.sum(F.length("words")).alias("bytes")).collect()}
    held = train.select("toxic", "words").mapInArrow(_held_words, "word long, clean long, toxic long")
    held = held.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    often = F.col("clean") + F.col("toxic")
    held = held.where(often >= MIN_TEXTS).orderBy(often.desc(), "word").limit(MAX_WORDS).toPandas()
    known = held["word"].to_numpy().astype(np.uint32)
    at = np.argsort(known)
    net = Network(known[at], held[["clean", "toxic"]].to_numpy(float)[at].T, np.array([sizes[0].n, sizes[1].n]))

    tasks = max(-(-sum(r.n for r in sizes.values()) // TASK_TEXTS), -(-sum(r.bytes for r in sizes.values()) // TASK_BYTES))
    dealt = train.select("doc_id", "toxic", "words", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(tasks)).alias("task"))
    dealt = dealt.mapInArrow(_as_rows(spark.sparkContext.broadcast(net)), dealt.schema)
    packed = None
    for k in range(ROUNDS):
        shared = spark.sparkContext.broadcast((net, packed))
        packed = average_copies(dealt.repartition(tasks, "task").groupBy("task").applyInArrow(_trained(shared, 7 + k), "n double, weights binary"))
    net.unpack(packed)
    margins = labelled.where(kept).select("lang", "toxic", "words").mapInArrow(
        _margins(spark.sparkContext.broadcast(net)), "lang string, toxic int, step long"
    )
    margins = margins.groupBy("lang", "toxic", "step").agg(F.count("step").alias("n"))
    return Calibrated(net, margins.toPandas())


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in words.pieces(batch):
                score = np.zeros(piece.num_rows)
                if model.value is not None:
                    score = model.value.score(*word_hashes(data, offsets))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score)], names=[*piece.schema.names, "toxicity"])

    return run


def _marked(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` without most of those that ``labels`` lacks, so that few are shuffled to join it.

    Every labelled id sets one of ``MARKS`` bits; these are broadcast, 64 to a row."""
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    place, bit = F.floor(spot / 64).alias("place"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) % 64 as int))")
    marks = labels.groupBy(place).agg(F.bit_or(bit).alias("bits"))
    found = texts.withColumn("place", place).join(F.broadcast(marks), "place")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).drop("place", "bits")


@carries_columns("text", "lang")
def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` and ``toxic_flag``, the score held against the
    threshold of the row's language.

    ``docs`` needs ``text`` and may have ``lang``; ``learn_from`` needs
    ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    texts = _marked(learn_from.select("doc_id", "lang", "text"), known)
    texts = texts.join(known.hint("merge"), "doc_id").select("doc_id", "toxic", "lang", "text")
    labelled = texts.mapInArrow(_hashed, "doc_id long, toxic int, lang string, words binary")
    model = learn(materialize(labelled, "labelled"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scored = docs.mapInArrow(_scored(spark.sparkContext.broadcast(model)), f"{kept}, toxicity double")
    limit = F.lit(THRESHOLD)
    if "lang" in docs.columns and model:
        for name, own in model.thresholds.items():
            limit = F.when(F.col("lang") == name, own).otherwise(limit)
    return scored.withColumn("toxic_flag", F.col("toxicity") >= limit)

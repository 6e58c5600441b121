"""Phrases whose words belong together, per language, by partitioned mining.

The corpus is cut into shards that fit a task. Each shard is mined whole for
phrases at a support lowered in proportion to its share: a phrase that is
frequent overall must reach that somewhere. The shards' finds are united as
hashes, with the shards' counts as a bound on the total, and every shard then
counts the candidates it holds by their texts. These counts are exact, and all
scores come from them in decimal arithmetic.

With more shards than the support asks for, the lowered support is one. The
union's bound is then the count itself, so still only frequent phrases are
counted as texts. A shard gets back just the candidates that occur in it.

Rows: a null text is empty, a null language is ``und``. Repeated rows count
each time. Equal scores go by count, then by the phrase's bytes. Without
frequent phrases the result is empty. Further columns are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

#: Bytes of text in a shard, about; its phrases fit a task's memory.
SHARD_BYTES = 16 << 20

#: Bytes of text whose phrases meet in one group when the shards' finds are united.
UNITED_BYTES = 8 << 20

#: Words of the longest phrase.
LONGEST = 3

#: Lists that a language's best phrases are drawn from before the final one.
LISTS = 64

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~BREAKS
INSIDE[[0x20, 0x09]] = False


class _Piece:
    """The words of some texts, with a hash for every phrase of theirs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.data = words.LOWER[data]
        self.starts, self.ends, rows = words.find_words(self.data, offsets, INSIDE)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
        self.hashes = words.hash_words(self.data, self.starts, self.ends)
        # words of one stretch have the same number of breaks and texts before them
        self.stretch = np.concatenate([[0], np.cumsum(BREAKS[self.data])])[self.starts] + self.row
        self.lang = langs[self.row]

    def phrases(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``k`` words."""
        n = max(0, len(self.hashes) - k + 1)
        first = np.flatnonzero(self.stretch[:n] == self.stretch[k - 1 :][:n])
        return first, words.mix(words.chain(self.hashes, k)[first] + self.lang[first])

    def second_hash(self, first: np.ndarray, k: int) -> np.ndarray:
        total = np.full(len(first), k, dtype=np.uint64)
        for j in range(k):
            total = words.mix(total ^ self.hashes[first + j])
        return total

    def text(self, first: int, k: int) -> str:
        spans = zip(self.starts[first : first + k], self.ends[first : first + k])
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode()


def _pieces(texts: pa.Table) -> Iterator[tuple[_Piece, list[str]]]:
    for batch in texts.to_batches():
        for piece, data, offsets in words.pieces(batch):
            names = piece.column(piece.schema.get_field_index("lang")).to_pylist()
            known = {name: words.odd_numbers(1, int.from_bytes(name.encode()[:3]) + len(name))[0] for name in set(names)}
            yield _Piece(data, offsets, np.array([known[name] for name in names], dtype=np.uint64)), names


def _mine(support: int, bits: int):
    """Every phrase of a shard with ``support`` places, as hashes and counts by hash range."""

    def run(key: tuple, texts: pa.Table) -> pa.Table:
        found = [piece.phrases(k)[1] for piece, _ in _pieces(texts) for k in range(1, LONGEST + 1)]
        hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        hashes, counts = hashes[counts >= support], counts[counts >= support].astype(np.uint32)
        edges = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        edges = np.append(edges, len(hashes))
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        return pa.table({
            "hash_range": pa.array([i for i, _, _ in rows], pa.int64()),
            "shard": pa.array([key[0].as_py()] * len(rows), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary()),
        })

    return run


def _unite(support: int, local: int, shards: int):
    """The phrases of a hash range that may have ``support`` places in all, for each
    shard that reported them, or for every shard if one may hold them unreported."""

    def run(found: pa.Table) -> pa.Table:
        held = [np.frombuffer(x.as_py(), np.uint64) for x in found.column("hashes")]
        hashes = np.concatenate(held)
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in found.column("counts")]).astype(np.int64)
        alike, at, among = np.unique(hashes, return_inverse=True, return_counts=True)
        total = np.zeros(len(among), np.int64)
        np.add.at(total, at, counts)
        # a shard that didn't report a phrase has fewer places than its support
        often = total + (shards - among) * (local - 1) >= support
        if local > 1:
            rows = [(s, alike[often].tobytes()) for s in range(shards)]
        else:
            edges = np.cumsum([0, *map(len, held)])
            kept = [h[often[at[a:b]]].tobytes() for h, a, b in zip(held, edges[:-1], edges[1:])]
            rows = [(s, h) for s, h in zip(found.column("shard").to_pylist(), kept) if h]
        return pa.table({"shard": pa.array([s for s, _ in rows], pa.int64()), "hashes": pa.array([h for _, h in rows], pa.binary())})

    return run


def _count(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Places of every candidate in a shard, and its number of words per language."""
    held = [np.frombuffer(x.as_py(), np.uint64) for x in found.column("hashes")]
    candidates = np.sort(np.concatenate(held or [np.zeros(0, np.uint64)]))
    places = np.zeros(len(candidates) + 1, np.int64)
    second = np.zeros(len(candidates), np.uint64)
    names: list = [None] * len(candidates)
    known = np.zeros(len(candidates), bool)
    rest: Counter = Counter()
    for piece, langs in _pieces(texts):
        for row, n in zip(*np.unique(piece.row, return_counts=True)):
            rest[langs[row], None, 0] += int(n)
        for k in range(1, LONGEST + 1 if len(candidates) else 0):
            first, hashes = piece.phrases(k)
            at = np.minimum(np.searchsorted(candidates, hashes), len(candidates) - 1)
            hit = candidates[at] == hashes
            at, first = at[hit], first[hit]
            check = piece.second_hash(first, k)
            new = np.flatnonzero(~known[at])
            ids, where = np.unique(at[new], return_index=True)
            for i, j in zip(ids, new[where]):
                names[i] = (langs[piece.row[first[j]]], piece.text(first[j], k), k)
            second[ids], known[ids] = check[new[where]], True
            same = second[at] == check
            places[:-1] += np.bincount(at[same], minlength=len(candidates))
            for j in np.flatnonzero(~same):  # another phrase with the hash of a candidate
                rest[langs[piece.row[first[j]]], piece.text(first[j], k), k] += 1
    rows = [(*name, int(n)) for name, n in zip(names, places) if name] + [(*name, n) for name, n in rest.items()]
    lang, phrase, size, n = zip(*rows) if rows else ((), (), (), ())
    return pa.table({
        "lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()),
        "words": pa.array(size, pa.int32()), "n": pa.array(n, pa.int64()),
    })


def frequent_phrases(docs: DataFrame, support: int = 10) -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of up to ``LONGEST`` words with
    ``support`` places or more in its language, words joined by a space. The row
    of each language with ``words`` 0 and no phrase counts all its words.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    local = -(-support // shards)
    bits = max(1, (size // UNITED_BYTES).bit_length())
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    by_shard = texts.groupBy("shard")
    mined = by_shard.applyInArrow(_mine(local, bits), "hash_range long, shard long, hashes binary, counts binary")
    united = mined.groupBy("hash_range").applyInArrow(_unite(support, local, shards), "shard long, hashes binary")
    united = materialize(united, "candidates")
    counted = by_shard.cogroup(united.groupBy("shard")).applyInArrow(_count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("words") == 0))


def collocations(docs: DataFrame, support: int = 10, covered: int = 50, per_lang: int = 2000) -> DataFrame:
    """The ``per_lang`` best phrases of two words and more of each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's number of places. Cut in two, its parts have ``l`` and
    ``r``; the score is a million times a² / (l r), rounded down, for the cut
    where that is least. Phrases that occur inside one longer frequent phrase
    at ``covered`` percent of their places or more are left out.
    """
    found = materialize(frequent_phrases(docs, support), "phrases")
    parts = F.split("phrase", " ")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), parts.alias("parts"))

    def some(start, length):
        return F.concat_ws(" ", F.slice("parts", start, length))

    shorter = [(i, k) for k in range(2, LONGEST) for i in range(1, LONGEST - k + 2)]
    inner = F.array(*[F.when(F.col("words") >= F.lit(max(i + k - 1, k + 1)), some(i, k)) for i, k in shorter])
    around = phrases.select("lang", "a", F.explode(inner).alias("phrase")).where("phrase is not null")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")

    cuts = alone.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", some(F.lit(1), F.col("cut")).alias("left"), some(F.col("cut") + 1, F.size("parts")).alias("right"))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn(
        "score",
        F.expr("(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"),
    )
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    worst = worst.select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    lists = Window.partitionBy("lang", "list").orderBy(*order)
    best = worst.withColumn("list", F.pmod(F.xxhash64("phrase"), F.lit(LISTS))).withColumn("rank", F.row_number().over(lists))
    best = best.where(F.col("rank") <= per_lang).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = found.where("words = 0").select("lang", "n")
    return best.where(F.col("rank") <= per_lang).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )

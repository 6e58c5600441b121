"""Benchmark items inside documents, by SimHash fingerprints of item-sized windows.

Words are lower-case runs of letters and digits, shingles are ``SHINGLE``
words. A window can only resemble an item if they share a shingle, so windows
are laid where a document's shingle meets an item's, as long as the item and
starting where it would start. Each window's SimHash is looked up among those
of the items of its length: 64 bits fall into ``BLOCKS`` blocks, and by the
pigeonhole principle fingerprints within ``RADIUS`` bits differ in at most
``RADIUS // BLOCKS`` bits of some block, so the items are filed under every
such value. Shingle multisets then decide: a match has at least
``min_similarity`` of the weighted union in common.

Windows that similar lie 10 bits apart on average; ``RADIUS`` leaves out one
in some thousands.

Items of fewer than ``SHINGLE`` words have no shingle. They are found where their
words stand exactly, but since common phrases do too, they remove no document.

Rows: null texts hold no item and items without words are in no document. Rows equal in id and text
are one document. Other columns are not read.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar.llm.rows import ROW_HASH, carries_columns, same_row, with_row_hash
from dealstar.sources.staging import materialize

SHINGLE = 5
MIN_SIMILARITY = 0.8
RADIUS = 21
BLOCKS = 8


def _words(text: str) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE)])


def _shingles(words: Column) -> Column:
    """The hashes of all shingles of a short word list, repeats included."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: _shingle(words, i))


def _numbered(shingles: Column) -> Column:
    """Shingles told apart by how often they came before, so that set overlap counts repeats."""
    return F.transform(
        shingles, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(shingles, 1, i), lambda y: y == x)))
    )


def simhash(shingles: Column) -> Column:
    """64 bits, each set where most shingles have it set."""
    def bit(k: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda x: F.getbit(x, k) == 1))
        return F.when(ones * 2 > F.size(shingles), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda held, k: F.shiftleft(held, 1).bitwiseOR(bit(k))
    )


def _blocks(fingerprint: Column, flips: int) -> Column:
    """Each block's number and value, and every value up to ``flips`` bits away."""
    width = 64 // BLOCKS
    masks = [sum(1 << b for b in held) for n in range(flips + 1) for held in combinations(range(width), n)]

    def values(k: int) -> Column:
        own = F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(F.lit((1 << width) - 1))
        return F.transform(F.array(*map(F.lit, masks)), lambda mask: own.bitwiseXOR(mask) + (k << width))

    return F.flatten(F.array(*[values(k) for k in range(BLOCKS)]))


def find_items(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, the row's hash, ``item_id``, ``first_word``, ``n_words`` and
    ``similarity`` of the best place of every item that a document holds.

    ``docs`` needs ``doc_id``, ``text`` and the row hash, ``items`` needs
    ``item_id`` and ``text``.
    """
    listed = items.select("item_id", F.array_remove(_words("text"), "").alias("words"))
    listed = listed.where(F.size("words") >= SHINGLE).select(
        "item_id", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("shingles")
    )
    listed = materialize(
        listed.select("*", simhash(F.col("shingles")).alias("fingerprint"), _numbered(F.col("shingles")).alias("numbered")),
        "items",
    )
    seeds = listed.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct()
    seeds = materialize(seeds, "seeds")
    # one row per word, hashed and looked up in the same pass; Spark broadcasts the
    # items' shingles if their file is small and joins by shuffle if not, so the rows
    # that meet them hold no text
    words = docs.select("doc_id", ROW_HASH, _words("text").alias("words"))
    placed = words.select("*", F.posexplode("words").alias("pos", "word")).where(F.col("pos") + SHINGLE <= F.size("words"))
    placed = placed.select("doc_id", ROW_HASH, "pos", _shingle(F.col("words"), F.col("pos")).alias("shingle"))
    first = F.greatest(F.lit(0), F.col("pos") - F.col("at"))
    places = placed.join(seeds, "shingle").groupBy("doc_id", ROW_HASH).agg(
        F.collect_set(F.struct(first.alias("first_word"), "n_words")).alias("places")
    )
    places = materialize(places, "places")
    held = docs.alias("t").join(places.alias("p"), same_row("t", "p")).select(
        "t.doc_id", f"t.{ROW_HASH}", _words("t.text").alias("words"), "places"
    )
    windows = (
        held.select("doc_id", ROW_HASH, "words", F.inline("places"))
        .withColumn("words", F.slice("words", F.col("first_word") + 1, F.col("n_words")))
        .groupBy("doc_id", ROW_HASH, "first_word", "n_words")
        .agg(F.first("words").alias("words"))
    )
    windows = windows.where(F.size("words") >= SHINGLE).select(
        "doc_id", ROW_HASH, "first_word", "n_words", _shingles(F.col("words")).alias("shingles")
    )
    windows = windows.select(
        "doc_id", ROW_HASH, "first_word", "n_words",
        simhash(F.col("shingles")).alias("fingerprint"), _numbered(F.col("shingles")).alias("numbered"),
    )
    windows = materialize(windows, "item_windows")
    w = windows.withColumn("block", F.explode(_blocks(F.col("fingerprint"), 0))).drop("numbered").alias("w")
    i = listed.select("item_id", "n_words", "fingerprint", F.explode(_blocks(F.col("fingerprint"), RADIUS // BLOCKS)).alias("block")).alias("i")
    near = (
        w.join(
            i,
            (F.col("w.n_words") == F.col("i.n_words"))
            & (F.col("w.block") == F.col("i.block"))
            & (F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= RADIUS),
        )
        .select("w.doc_id", f"w.{ROW_HASH}", "w.first_word", "w.n_words", "i.item_id")
        .distinct()
    )
    both = (
        near.alias("n")
        .join(windows.alias("w"), same_row("n", "w") & (F.col("n.first_word") == F.col("w.first_word")) & (F.col("n.n_words") == F.col("w.n_words")))
        .join(listed.alias("i"), F.col("n.item_id").eqNullSafe(F.col("i.item_id")) & (F.col("n.n_words") == F.col("i.n_words")))
    )
    shared = F.size(F.array_intersect("w.numbered", "i.numbered"))
    similarity = shared / (F.size("w.numbered") + F.size("i.numbered") - shared)
    found = both.select("n.*", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return found.groupBy("doc_id", ROW_HASH, "item_id").agg(best).select(
        "doc_id", ROW_HASH, "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity"
    )


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The first exact place of every item of fewer than ``SHINGLE`` words, in the columns of ``find_items``."""
    listed = items.select("item_id", F.array_remove(_words("text"), "").alias("words"))
    listed = listed.where(F.size("words").between(1, SHINGLE - 1)).select(
        "item_id", F.size("words").alias("n_words"), F.array_join("words", " ").alias("phrase")
    )
    words = docs.select("doc_id", ROW_HASH, _words("text").alias("words")).select("*", F.posexplode("words").alias("first_word", "word"))
    phrases = F.array(*[F.array_join(F.slice("words", F.col("first_word") + 1, n), " ") for n in range(1, SHINGLE)])
    placed = words.select("doc_id", ROW_HASH, "first_word", F.explode(F.array_distinct(phrases)).alias("phrase"))
    found = placed.join(listed, "phrase").groupBy("doc_id", ROW_HASH, "item_id").agg(F.min(F.struct("first_word", "n_words")).alias("at"))
    return found.select("doc_id", ROW_HASH, "item_id", "at.first_word", "at.n_words", F.lit(1.0).alias("similarity"))


def contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The items that documents hold, one row per document and item."""
    keyed = with_row_hash(docs)
    found = find_items(keyed, items, min_similarity)
    if not items.where(F.size(F.array_remove(_words("text"), "")).between(1, SHINGLE - 1)).isEmpty():
        found = found.union(find_short_items(keyed, items))
    return found.drop(ROW_HASH)


@carries_columns("doc_id", "text")
def remove_contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``SHINGLE`` words or more."""
    keyed = with_row_hash(docs)
    found = materialize(find_items(keyed, items, min_similarity).select("doc_id", ROW_HASH).distinct(), "contaminated")
    return keyed.alias("t").join(found.alias("f"), same_row("t", "f"), "left_anti").drop(ROW_HASH)

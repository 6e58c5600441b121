"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words from its weight, and each document an expected
number of copies, which grows with its length class and adds up to the target.
The whole part of it is taken for certain; the rest is the document's chance of
one more copy. Documents are ranked by their random odds divided by the odds of
that chance, and the ranking is cut where the words taken come closest to the
target, so the sample has a fixed size in words.

Ranks are never computed over a whole source. Scores fall into ``RANGES``
ranges, words are summed per source and range, and only the one range that
holds a source's cut is ordered row by row.

Rows: a null or blank text has size 0 and adds nothing. A null source is a
source of its own, the last. Draws depend on id and text alone, so reruns
agree and rows that repeat both are taken alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar.llm.rows import carries_columns
from dealstar.sources.staging import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
RANGES = 16_384
#: A document of one word counts this much, and one more for each doubling of its length.
SHORTEST = 8


def n_words(text: str = "text") -> Column:
    """Number of runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A uniform number inside (0, 1) fixed by id and text."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """``source, source_size, target``: the shared words by weight, with what a full
    source can't take reshared among the others."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    most = F.col("source_size") * float(max_copies)
    by_room = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    # the rate at which all sources from this one on would fill up, if all before it are full
    total = F.sum("source_size").over(everything) * share
    full = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("rate", (total - full) / open_weight)
    reached = F.max(F.when(F.col("rate") * F.col("weight") < most, F.col("rate"))).over(everything)
    return sources.select(
        "source", "source_size", F.least(most, F.coalesce(reached * F.col("weight"), most)).alias("target")
    )


def _length_class() -> Column:
    return F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(0)


def expected_copies(sized: DataFrame, targets: DataFrame, max_copies: float) -> DataFrame:
    """``targets`` by length class, with the certain ``copies`` of its documents and
    their ``chance`` of one more.

    The classes of a source are filled in proportion to what they count. One that
    would pass ``max_copies`` stays there, and the others share the rest.
    """
    classes = sized.groupBy("source", _length_class().alias("length_class")).agg(F.sum("size").alias("words"))
    classes = classes.withColumn("counts", F.col("length_class") + SHORTEST).alias("k")
    classes = classes.join(targets.alias("t"), F.col("k.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source"))
    longest = Window.partitionBy("source").orderBy(F.desc("length_class"))
    full = F.coalesce(F.sum("words").over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * float(max_copies)
    open_words = F.sum(F.col("words") * F.col("counts")).over(longest.rowsBetween(0, Window.unboundedFollowing))
    rate = F.when(open_words > 0, (F.col("target") - full) / open_words)
    classes = classes.withColumn("rate", rate)
    fits = F.when(F.col("rate") * F.col("counts") <= max_copies, F.col("rate"))
    whole = longest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    copies = F.least(F.lit(float(max_copies)), F.coalesce(F.first(fits, ignorenulls=True).over(whole) * F.col("counts"), F.lit(float(max_copies))))
    classes = classes.withColumn("expected", F.when(F.col("source_size") > 0, F.greatest(copies, F.lit(0.0))).otherwise(0.0))
    return classes.withColumn("copies", F.floor(F.col("expected") + 1e-12)).select(
        "source", "length_class", "words", "source_size", "target", "copies",
        F.greatest(F.lit(0.0), F.col("expected") - F.col("copies")).alias("chance"),
    )


def _own_class(rows: str, classes: str) -> Column:
    same = F.col(f"{rows}.source").eqNullSafe(F.col(f"{classes}.source"))
    return same & (F.col(f"{rows}.length_class") == F.col(f"{classes}.length_class"))


def _score() -> Column:
    """Random odds over inclusion odds, folded into (0, 1) in the same order."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    return F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)


def mixing_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES
) -> DataFrame:
    """One row per source and length class of ``sized(source, size, draw)``: the
    source's size and target, whole copies, the chance of one more, and the score up
    to which documents get it."""
    targets = expected_copies(sized, source_targets(sized, weights, share, max_copies), max_copies)
    certain = F.sum(F.col("copies") * F.col("words")).over(Window.partitionBy("source"))
    targets = materialize(targets.withColumn("wanted", F.col("target") - certain).coalesce(1), "targets")
    scored = (
        sized.withColumn("length_class", _length_class()).alias("s")
        .join(targets.alias("t"), _own_class("s", "t"))
        .where("t.chance > 0 and s.size > 0")
        .select("t.source", "s.size", "t.wanted", _score().alias("score"))
        .withColumn("range", F.floor(F.col("score") * RANGES))
    )
    along = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        scored.groupBy("source", "range", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(along) - F.col("words"))
        .where("before <= wanted and before + words > wanted")
    )
    ranges = materialize(ranges.select("source", "range", "before").coalesce(1), "ranges")
    inside = (
        scored.alias("s")
        .join(ranges.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.range") == F.col("r.range")))
        .select("s.*", "r.before")
    )
    ordered = Window.partitionBy("source").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        inside.withColumn("upto", F.col("before") + F.sum("size").over(ordered))
        .groupBy("source", "range")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("wanted"), F.col("score"))).alias("score"))
        .select("source", F.coalesce("score", F.col("range") / RANGES - 1e-18).alias("cut"))
    )
    plan = targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    # without a range that holds the cut, rounding left every document inside it
    plan = plan.select("t.*", F.coalesce("c.cut", F.when(F.col("chance") > 0, 1.0).otherwise(-1.0)).alias("cut"))
    return materialize(plan.coalesce(1), "mix")


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    joined = rows.withColumn("length_class", _length_class()).alias("s").join(plan.alias("p"), _own_class("s", "p"))
    extra = F.when((F.col("p.chance") > 0) & (_score() <= F.col("p.cut")), 1).otherwise(0)
    taken = (F.col("p.copies") + extra).cast("int").alias("mix_copies")
    return joined.select("s.*", "p.source_size", "p.target", taken).drop("length_class")


def mix_shares(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """``doc_id, source, size, source_size, target, mix_copies`` for every row of
    ``docs(doc_id, text, source)``."""
    sized = materialize(docs.select("doc_id", "source", n_words().alias("size"), _draw(seed).alias("draw")), "sizes")
    return _with_copies(sized, mixing_plan(sized, **plan)).drop("draw")


@carries_columns("doc_id", "text", "source")
def mix(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, numbered in ``copy``."""
    drawn = docs.withColumns({"size": n_words(), "draw": _draw(seed)})
    sized = materialize(drawn.select("source", "size", "draw"), "sizes")
    taken = _with_copies(drawn, mixing_plan(sized, **plan)).where("mix_copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "mix_copies")).alias("copy"))

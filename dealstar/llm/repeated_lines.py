"""Removal of repeated lines and runs of lines by winnowing.

A window is the shortest run of consecutive lines with ``min_words`` words, so
most lines are a window of their own and short ones count only together. Each
window's least line hash is its fingerprint. Equal windows have equal
fingerprints, so windows whose fingerprint occurs nowhere else are done with
at once. The others are compared as a whole: a window that occurs earlier, in
the order of document and line, is a repeat. Repeated windows that touch or
overlap join into runs, and all but the first occurrence of a run are deleted.
Blank lines inside a run go with it.

Windows are laid both ways: forwards from each line and backwards from each
line. Every line of a repeat with ``min_words`` words then lies in a repeated
window, so runs reach in both directions as far as the text agrees with any
earlier occurrence, short lines at their ends included.

Rows: null and blank texts are unchanged. Rows equal in id and text are one
document and are treated alike; a null id sorts first. Different texts with one
id, or without any, are ordered by a hash of the text. Other columns stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.llm.rows import ROW_HASH, carries_columns, same_row, with_row_hash
from dealstar.sources.staging import materialize

#: Words that a repeated run must hold to be deleted.
MIN_WORDS = 5


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window with its first and last line, fingerprint and content."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, at: F.struct(
            at.alias("at"),
            F.xxhash64(F.trim(line)).alias("hash"),
            F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ),
    )
    rows = docs.select("doc_id", ROW_HASH, F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
    rows = rows.select(
        "doc_id", ROW_HASH, F.col("lines.at").alias("ats"), F.col("lines.hash").alias("hashes"),
        F.col("lines.words").alias("counts"),
    )
    rows = rows.select("*", F.posexplode("ats").alias("i", "at"))
    # every line has a word, so a window spans min_words lines at most
    ahead, back = F.lit(0), F.lit(0)
    forwards, backwards = [], []
    for k in range(min_words):
        ahead = ahead + F.coalesce(F.get("counts", F.col("i") + k), F.lit(0))
        forwards.append(F.when((ahead >= min_words) & (F.col("i") + k < F.size("counts")), k + 1))
        back = back + F.coalesce(F.get("counts", F.col("i") - k), F.lit(0))
        # without its last line still long enough: no window forwards ends here
        longer = back - F.get("counts", "i") >= min_words
        backwards.append(F.when(back >= min_words, F.when(longer, k + 1).otherwise(0)))
    spans = F.array(
        F.struct(F.col("i").alias("start"), F.coalesce(*forwards, F.lit(0)).alias("n")),
        F.struct((F.col("i") - F.col("m") + 1).alias("start"), F.col("m").alias("n")),
    )
    rows = rows.withColumn("m", F.coalesce(*backwards, F.lit(0)))
    rows = rows.withColumn("span", F.explode(F.filter(spans, lambda x: x["n"] > 0)))
    start, n = F.col("span.start"), F.col("span.n")
    own = F.slice("hashes", start + 1, n)
    return rows.select(
        "doc_id", ROW_HASH, F.get("ats", start).alias("first"), F.get("ats", start + n - 1).alias("last"),
        F.array_min(own).alias("fingerprint"), F.xxhash64(own).alias("content"),
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, the row's hash and ``runs``, its repeated runs as first and last line."""
    windows = materialize(_windows(docs, min_words), "windows")
    place = F.struct("doc_id", ROW_HASH, "first")
    again = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    known = windows.join(again.select("fingerprint"), "fingerprint", "left_semi")
    firsts = known.groupBy("fingerprint", "content").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    later = known.join(firsts, ["fingerprint", "content"]).where(place > F.col("a"))
    later = later.select("doc_id", ROW_HASH, "first", "last").distinct()
    along = Window.partitionBy("doc_id", ROW_HASH).orderBy("first", "last")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(along))
        .groupBy("doc_id", ROW_HASH, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_id", ROW_HASH)
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


@carries_columns("doc_id", "text")
def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated runs cut from ``text`` and their lines counted in
    ``removed_lines``. ``docs`` needs ``doc_id`` and ``text``."""
    keyed = with_row_hash(docs)
    runs = repeated_runs(keyed, min_words)
    lines = F.split("text", "\n")
    # the stretches of lines before, between and after the runs
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(
        F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(lines, s["a"] + 1, s["b"] - s["a"]))
    )
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    gone = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    joined = keyed.alias("t").join(runs.alias("r"), same_row("t", "r"), "left").select("t.*", "runs")
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(gone, F.lit(0)).alias("removed_lines"),
    )

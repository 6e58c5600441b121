"""The training-corpus pipeline: raw documents in, a clean weighted mix out.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written
as Parquet and read back as the documents of the next stage, so a lost executor
or a failed stage repeats no finished work.

Null, empty and letterless texts have no language and go first. Rows without a
``doc_id`` are documents like others. Of several copies the one with the least id
stays; rows that repeat both id and text count as one document and stay or go
together. Null sources form a source of their own in the mix. An empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.llm import contamination, languages, mixing, near_documents, repeated_lines
from dealstar.llm.jobs import read
from dealstar.sources.staging import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no learned language is near to."""
    found = languages.identify_languages(docs, docs)
    return found.where(~F.col("lang_rejected")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that occur earlier; documents of nothing else go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.where(left).withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    groups = near_documents.near_duplicates(docs)
    extra = materialize(groups.where(~F.col("kept")).select("doc_id").distinct(), "extra")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = read(spark, tables_dir, "benchmark")
    return contamination.remove_contaminated(docs, items).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its target share, whole documents once or twice."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

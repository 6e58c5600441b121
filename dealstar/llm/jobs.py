"""The corpus jobs over a tables folder: each reads its tables whole and returns
the columns that downstream steps join on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.llm import (
    collocations,
    contamination,
    language_model,
    languages,
    licenses,
    mixing,
    near_documents,
    near_vectors,
    quality,
    repeated_bytes,
    repeated_lines,
    toxicity,
)
from dealstar.llm.learning import held_out


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return near_vectors.near_vectors(read(spark, tables_dir, "embeddings"), 0.93)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is good, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    scored = quality.score_quality(docs.select("doc_id", "source", "lang", "text"), docs.where(~held_out()), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name, with where the base phrases first and last stand."""
    found = licenses.scan_licenses(read(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    places = F.transform(exact, lambda s: s["first_word"])

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "lang", "text"), docs.where(~held_out()), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxic_flag",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    shares = mixing.mix_shares(read(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("mix_copies")).alias("taken")
    return shares.select("doc_id", "size", "source_size", "target", taken, "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    found = languages.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("predicted_lang").alias("lang_pred"),
        F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85% or more."""
    return near_documents.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, percent=85)


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that remain without strings of 400 bytes found elsewhere."""
    return repeated_bytes.remove_repeated_bytes(read(spark, tables_dir, "documents"), length=400).drop("kept")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and runs of lines that occur earlier."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their best place and similarity."""
    return contamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language_model.score_texts(docs, docs.where(~held))
    return scored.select("doc_id", held.alias("held_out"), *language_model.RESULTS)

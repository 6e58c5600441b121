"""Unequal chances in the mix, what co-training passes on, and short benchmark items."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealstar.llm import contamination, mixing, quality, toxicity
from dealstar.llm.learning import first_rows


def test_longer_documents_are_likelier_in_the_mix(spark):
    """Made-up texts of 4 and of 256 words: how many are taken follows their own chance."""
    sizes = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, 4).otherwise(256).alias("n"))
    docs = sizes.select("doc_id", F.lit("s").alias("source"), F.expr("repeat(concat('w', doc_id, ' '), n)").alias("text"))
    got = mixing.mix_shares(docs, share=0.5)
    short, long = got.groupBy("size").agg(F.avg("mix_copies"), F.count("size")).orderBy("size").collect()
    words = 4500 * 4 + 1500 * 256
    rate = words / 2 / (4500 * 4 * (mixing.SHORTEST + 2) + 1500 * 256 * (mixing.SHORTEST + 8))
    for row, doubled in ((short, 2), (long, 8)):
        chance = rate * (mixing.SHORTEST + doubled)
        assert row[1] == pytest.approx(chance, abs=4 * np.sqrt(chance * (1 - chance) / row[2]))
    assert got.agg(F.sum(F.col("size") * F.col("mix_copies"))).first()[0] == pytest.approx(words / 2, abs=256)


def test_surest_text_of_all_is_passed_on(spark, monkeypatch):
    """Made-up texts; one of 6,000 unlabelled ones is far surer than the rest."""
    monkeypatch.setattr(quality, "PASSED", 2)
    texts = [(i, "plain good words here " * 3 if i % 2 else "BAD!! WORDS?? " * 3) for i in range(60)]
    texts += [(i, "plain WORDS?? " + "x" * (i % 9)) for i in range(60, 6060)] + [(9999, "BAD!! WORDS?? " * 40), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(8)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), quality.metadata(docs).alias("metadata"), "text")
    learned = rows.where("doc_id < 60").withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    held = learned.select("quality", "metadata", "text").mapInArrow(
        quality._sampled, "quality int, metadata array<double>, content binary").toArrow()
    model = quality.CoTrained(quality._views(held), held.column("quality").to_numpy().astype(int))
    quality.pass_on(model, rows, learned.select("doc_id"))
    first = rows.where("doc_id = 9999").first().row
    assert first in model.passed[0] and len(model.passed[0]) == 2
    quality.pass_on(model, rows, learned.select("doc_id"))
    assert first in model.passed[0] and len(model.passed[0]) > 2  # others in their turn


def test_first_rows_of_large_groups(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("g"), F.hash("id").alias("v"))
    got = sorted(map(tuple, first_rows(rows, ["g"], [F.asc("v")], 70).collect()))
    every = sorted(map(tuple, rows.collect()))
    assert got == [r for g in (0, 1) for r in [r for r in every if r[0] == g][:70]]


def test_short_items_are_found_but_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "So: Blue  moon, rising!"), (2, "moon blue"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "blue moon"), (8, "!"), (9, "moon rising late"), (10, "So")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in contamination.contaminated(docs, items).collect())
    assert got == [(1, 7, 1, 2, 1.0), (1, 10, 0, 1, 1.0)]
    assert contamination.remove_contaminated(docs, items).count() == 3


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up texts; 'vile' stands only in those toxic ones that come last by a hash of their id."""
    ids = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id"), "id").collect()]
    plain = "the quick brown fox jumps over many other words".split()
    texts = [(i, " ".join([*plain[k % 9 :], "rotten" if k < 3000 else "vile", *plain[: k % 9]]), 1) for k, i in enumerate(ids)]
    texts += [(i, " ".join(plain[i % 9 :] + plain[: i % 9]), 0) for i in range(4000, 5500)]
    learned = spark.createDataFrame(texts, "doc_id long, text string, toxic int").withColumn("lang", F.lit("en"))
    docs = spark.createDataFrame([(1, "many vile words"), (2, "many rotten words"), (3, "many other words")], "doc_id long, text string")
    got = {r.doc_id: r.toxicity >= toxicity.THRESHOLD for r in toxicity.score_toxicity(docs, learned, learned).collect()}
    assert got == {1: True, 2: True, 3: False}

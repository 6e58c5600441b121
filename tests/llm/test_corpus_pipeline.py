"""The corpus pipeline on the smallest documents with planted cases."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from dealstar.sources.staging import materialize

FIRST = 9_000_000


def planted(docs, items):
    """Made-up rows: word salad from two real texts, its copies, a leaked item and odd rows."""
    clean = [r.text for r in docs.where("lang = 'en' and n_chars > 3000").orderBy("doc_id").limit(2).collect()]
    words = sorted({w for text in clean for w in text.split()})
    draw = random.Random(5)
    text = [draw.choice(words) for _ in range(300)]
    edited = [*text[:150], "changed", *text[151:]]
    other = [draw.choice(words) for _ in range(300)]
    item = items.orderBy(F.length("text").desc()).first().text
    texts = [" ".join(text), " ".join(text), " ".join(edited), " ".join(other), " ".join([*other[::-1], item]), None, "", " \n "]
    rows = [(FIRST + i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, " ".join(other[::2]), None, None, None), rows[3]]
    return docs.sparkSession.createDataFrame(rows, docs.schema)


def test_each_stage_takes_out_its_own_cases(spark, sf0001, scratch):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet"))
    docs.unionByName(planted(docs, items)).write.parquet(os.path.join(scratch, "documents.parquet"))
    items.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    now = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES:
        now = materialize(stage(spark, now, scratch), "stage")
        ids = now.where(f"doc_id is null or doc_id >= {FIRST}").select(F.col("doc_id") - FIRST).collect()
        left.append(sorted(-1 if r[0] is None else r[0] for r in ids))
        assert name == "source mixing" or now.columns == docs.columns
    # -1 is the row without an id; row 3 is there twice
    assert left[:-1] == [
        [-1, 0, 1, 2, 3, 3, 4],  # texts without a language go
        [-1, 0, 2, 3, 3, 4],  # the exact copy consists of an earlier line
        [-1, 0, 3, 3, 4],  # the edited copy
        [-1, 0, 3, 3],  # the leaked item
    ]
    assert set(left[-1]) <= {-1, 0, 3}


def test_empty_table(spark, sf0001, scratch):
    for table in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).limit(0).write.parquet(
            os.path.join(scratch, f"{table}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0

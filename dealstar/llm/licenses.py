"""Licence notices in documents, found by diagonal voting.

Every word pair of every text is hashed and joined with the positions of the
same pair in the licence templates. Hits of one template on one diagonal, the
text position less the template position, belong to one place; small edits move
the rest of a notice to a neighbouring diagonal. Votes are added up per
diagonal, neighbouring diagonals are merged, and a span counts when the merged
votes cover enough of the template. Each hit is verified on the words
themselves before it votes.

Words are lower-case runs of ASCII letters, digits and non-ASCII characters.

Rows: a null text is empty and has no spans. Rows may share an id or lack one;
each row gets its own result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.llm import words
from dealstar.session import ship_package

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that name a licence more closely, matched with small edits.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-notice",
}

#: Share of a notice's word pairs that a span must hold.
MIN_COVER = 0.85
#: Diagonals at most this far apart belong to one span.
NEIGHBOURS = 2
#: The pair hash that stands for the text itself, so that texts without hits stay.
_TEXT = 0


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's lower-case bytes, its words' starts and its word pairs' hashes."""
    for batch in batches:
        for piece, data, offsets in words.pieces(batch):
            low = words.LOWER[data]
            starts, ends, rows = words.find_words(low, offsets, words.ALPHANUMERIC)
            pairs = np.append(words.chain(words.hash_words(low, starts, ends), 2), np.uint64(0))[: len(starts)]
            n = piece.num_rows
            # the last word's pair would run into the next text; the text's own mark takes its place
            marks = np.insert(pairs, rows[1:], _TEXT)
            ends_at = rows[1:] + np.arange(n)
            last = ends_at[np.diff(rows) > 0] - 1
            marks[last] = 1
            bounds = pa.array(np.concatenate([[0], ends_at + 1]).astype(np.int32))
            places = np.insert(starts, rows[1:], offsets[1:]) - np.repeat(offsets[:-1], np.diff(rows) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0),
                    pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(low)]
                    ).cast(pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(places.astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(marks.view(np.int64))),
                ],
                names=["doc_id", "bytes", "starts", "pairs"],
            )


def _templates(spark) -> DataFrame:
    """One row per word pair of every template, and one for the texts themselves."""
    rows = [(_TEXT, None, None, None, None, None, None)]
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _ = words.find_words(data, np.array([0, len(data)]), words.ALPHANUMERIC)
            hashes = words.chain(words.hash_words(data, starts, ends), 2).view(np.int64)
            held = text.split()
            for at, pair in enumerate(hashes.tolist()):
                rows.append((pair, text, label, exact, len(held) - 1, at, f"{held[at]} {held[at + 1]}"))
    return spark.createDataFrame(
        rows, "pair long, template string, label string, exact boolean, votes_needed int, at int, words string"
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans`` for every row of ``docs(doc_id, text)``.

    A span has ``label``, ``exact`` (a phrase of ``PHRASES``), ``first_word``
    and ``cover``, the share of the template found.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pairs = texts.mapInArrow(_pairs, "doc_id long, bytes binary, starts array<int>, pairs array<long>")
    pairs = pairs.withColumn("row", F.monotonically_increasing_id())
    # the templates are the constants above, so their size is fixed
    hits = pairs.select("row", "doc_id", "bytes", "starts", F.posexplode("pairs").alias("pos", "pair")).join(
        F.broadcast(_templates(spark)), "pair"
    )
    first = F.get("starts", F.col("pos"))
    after = F.get("starts", F.col("pos") + 2)
    found = F.trim(
        F.regexp_replace(
            F.substring("bytes", first + 1, after - first).cast("string"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "
        )
    )
    votes = (
        hits.where(F.col("template").isNull() | (found == F.col("words")))
        .groupBy("row", "doc_id", "template", "label", "exact", "votes_needed", (F.col("pos") - F.coalesce("at", F.lit(0))).alias("diagonal"))
        .agg(F.count("*").alias("votes"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    near = ~F.col("exact") & (F.col("diagonal") - F.lag("diagonal").over(along) <= NEIGHBOURS)
    spans = (
        votes.withColumn("new", F.when(F.coalesce(near, F.lit(False)), 0).otherwise(1))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("row", "doc_id", "template", "label", "exact", "votes_needed", "span")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("first_word"))
        .withColumn("cover", F.least(F.lit(1.0), F.col("votes") / F.col("votes_needed")))
    )
    enough = F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVER)
    held = F.struct("label", "exact", F.col("first_word").cast("long").alias("first_word"), "cover")
    counts = F.when(F.col("template").isNotNull() & enough, held)
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("first_word"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(counts)).alias("spans"),
    ).drop("row")

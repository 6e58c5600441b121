"""Columns that an operator doesn't read come back as they were, whatever their names."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealstar.llm import contamination, languages, mixing, quality, repeated_lines, toxicity

READ = {"doc_id", "text", "lang", "source"}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with a column for every name that the operators use themselves."""
    rows = [(i, f"some words of text {i % 7}\nand a line that many of them share", "en", f"s{i % 3}", i % 2, i % 3 % 2) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")


@pytest.mark.parametrize(
    "module, run",
    [
        (mixing, lambda d, x: mixing.mix(d)),
        (languages, lambda d, x: languages.identify_languages(d, x)),
        (toxicity, lambda d, x: toxicity.score_toxicity(d, x, x)),
        (quality, lambda d, x: quality.score_quality(d, x, x)),
        (repeated_lines, lambda d, x: repeated_lines.remove_repeated_lines(d)),
        (contamination, lambda d, x: contamination.remove_contaminated(d, x.limit(1).select(F.lit(1).alias("item_id"), F.lit("no such words in any of them").alias("text")))),
    ],
)
def test_other_columns_are_untouched(docs, module, run):
    names = set(re.findall(r'"([a-z_0-9]+)"', Path(module.__file__).read_text())) - READ | {"carried_0", "carried_5"}
    names = sorted(n for n in names if not n.startswith("__"))
    wide = docs.select(*READ, *[F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in names])
    plain = run(docs.select(*READ), docs)
    results = set(plain.columns) - READ
    got = run(wide, docs)
    assert len(got.columns) == len(set(got.columns)) and set(got.columns) == READ | set(names) | results
    rows = got.collect()
    assert len(rows) == plain.count() > 0
    assert all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names if n not in results)

"""Classifiers, licence scans, line removal, benchmark search and mixing on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from dealstar.llm import contamination, languages, licenses, mixing, quality, repeated_lines, toxicity

EN = "the quick brown fox jumps over the lazy dog while many other words follow along here".split()
DE = "der schnelle braune fuchs springt über den faulen hund während viele wörter folgen".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose in two languages; 'rotten' marks the toxic texts, capitals the poor ones."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        words = [rng.choice(DE if i % 2 else EN) for _ in range(30)]
        toxic, good = int(i % 5 == 0), int(i % 3 != 0)
        if toxic:
            words[rng.randrange(30)] = "rotten"
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!", "de" if i % 2 else "en", f"s{i % 4}", toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "en"), (2, "12 34 !", None), (3, "x " * 60_000, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_classifiers_on_texts_they_did_not_learn(labelled, odd):
    learn, held = labelled.where("doc_id < 160"), labelled.where("doc_id >= 160")
    found = languages.identify_languages(held, learn).collect()
    assert [r for r in found if r.predicted_lang != r.lang or r.lang_rejected] == []
    scored = toxicity.score_toxicity(held, learn, learn).collect()
    assert [r for r in scored if (r.toxicity >= toxicity.THRESHOLD) != r.toxic] == []
    scored = quality.score_quality(held, learn, learn).collect()
    assert sum((r.quality_score > 0.5) == r.quality for r in scored) >= 0.95 * len(scored)
    und = [r for r in languages.identify_languages(odd, learn).collect() if r.predicted_lang == "und"]
    assert len(und) == 4 and all(r.lang_score == 0 and r.lang_rejected for r in und)
    for score, column in ((toxicity.score_toxicity, "toxicity"), (quality.score_quality, "quality_score")):
        for rows, n in ((learn, 5), (learn.limit(0), 5)):
            got = score(odd, rows, rows).collect()
            assert len(got) == n and all(0 <= r[column] <= 1 for r in got)


def test_languages_of_lengths_not_learned(spark, labelled):
    """Made-up texts far longer and shorter than all learned ones."""
    unlearned, learned = "съешь ещё этих мягких французских булок ", " ".join(EN) + " "
    texts = [unlearned * 4, unlearned * 3000, unlearned * 30_000, learned * 3000, learned * 30_000, "many other words", "the dog"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_rejected for r in languages.identify_languages(docs, labelled).collect()}
    assert [got[i] for i in range(len(texts))] == [True] * 3 + [False] * 4


def test_license_places_and_edits(spark, odd):
    texts = ["The MIT-License, mit license.", "General Public License; general public", None, "mit\n\nlicense version",
             "Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    exact = {i: [(s.label, s.first_word) for s in r.spans if s.exact] for i, r in got.items()}
    assert exact == {0: [("mit", 1), ("mit", 3)], 1: [("gpl", 0)], 2: [], 3: [("mit", 0)], 4: [("apache", 3)]}
    assert [got[i].n_words for i in range(5)] == [5, 5, 0, 3, 8]
    assert "apache-2.0" in {s.label for s in got[4].spans}
    assert licenses.scan_licenses(odd).count() == 5


def test_later_runs_of_lines_go_and_the_first_stays(spark, odd):
    run = "one two three four five six\na b\nc d e"
    rows = [(1, f"first\n{run}\nend"), (2, f"a b\n{run}\n\nother end of it all"), (3, "a b\nc d f"), (4, run), (5, "x\n" * 4)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r.doc_id: (r.text, r.removed_lines) for r in got.collect()}
    assert kept[1] == (rows[0][1], 0)
    assert kept[2] == ("a b\n\nother end of it all", 3)
    assert kept[3] == (rows[2][1], 0)
    assert kept[4] == ("", 3)
    assert repeated_lines.remove_repeated_lines(odd).where("text is null").count() == 2


def test_repeats_reach_over_short_lines_at_both_ends(spark):
    long = "one two three four five"
    rows = [
        (1, f"a b\n{long}\nc d"), (2, f"a b\n{long}\nc d"), (3, f"x\n{long}\ny\nz\nsix seven eight nine ten"),
        (4, f"new start of this text\nx\n{long}\ny\nz\nanother end of this text"), (5, f"q\n{long}\nc d\nr"),
    ]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == {
        1: (rows[0][1], 0),
        2: ("", 3),
        3: ("x\ny\nz\nsix seven eight nine ten", 1),
        4: ("new start of this text\nanother end of this text", 4),
        5: ("q\nr", 2),
    }


def test_repeats_in_different_texts_of_one_id(spark):
    passage = "one two three four five"
    rows = [(i, f"{passage}\n{end}") for i in (7, None) for end in ("a", "b", "c")]
    for doc_id in (7, None):
        docs = spark.createDataFrame([r for r in rows if r[0] == doc_id], "doc_id long, text string")
        assert sorted(r.removed_lines for r in repeated_lines.remove_repeated_lines(docs).collect()) == [0, 1, 1]


def test_repeated_lines_agree_with_brute_force(spark):
    """A line goes if any run of lines around it with enough words occurs earlier."""
    rng = random.Random(3)
    pool = ["a", "b c", "d e f", "g h i j", "k l m n o", "p q r s t u"]
    texts = [[rng.choice(pool) for _ in range(rng.randrange(1, 9))] for _ in range(60)]
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if len(" ".join(run).split()) >= repeated_lines.MIN_WORDS:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == expected


def test_benchmark_items_exact_and_edited(spark, odd):
    item = " ".join(f"word{i}" for i in range(60))
    edited = item.replace("word30", "other").replace(" ", "  ").upper()
    far = " ".join(w if i % 4 else "gap" for i, w in enumerate(item.split()))
    rows = [(1, f"before {item}, after"), (2, edited), (3, far), (4, None), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.first_word, round(r.similarity, 3)) for r in contamination.contaminated(docs, items).collect()}
    assert got == {1: (7, 1, 1.0), 2: (7, 0, round(51 / 61, 3)), None: (7, 0, 1.0)}
    assert sorted(r.doc_id for r in contamination.remove_contaminated(docs, items).collect()) == [3, 4]
    assert contamination.contaminated(odd, items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sources = ["a"] * 900 + ["b"] * 500 + ["c"] * 100 + [None] * 300
    rows = [(i, "w " * rng.randrange(0, 90), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.mix_shares(docs)
    per = {
        r.source: r
        for r in shares.groupBy("source").agg(
            F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("mix_copies")).alias("taken")
        ).collect()
    }
    # weights 3, 1, 2, 3 in source order; what goes beyond twice a source is shared out again
    total, weights, full = 1.5 * sum(r.size for r in per.values()), {"a": 3, "b": 1, "c": 2, None: 3}, set()
    while True:
        left = total - sum(2 * per[s].size for s in full)
        rate = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and rate * w > 2 * per[s].size}
        if not over:
            break
        full |= over
    for s, r in per.items():
        assert r.target == pytest.approx(2 * r.size if s in full else rate * weights[s])
        assert abs(r.taken - r.target) <= 90
    assert sorted(map(tuple, shares.collect()), key=str) == sorted(map(tuple, mixing.mix_shares(docs).collect()), key=str)
    assert mixing.mix(docs).count() == shares.where("size > 0").agg(F.sum("mix_copies")).first()[0] + shares.where("size = 0").agg(
        F.sum("mix_copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_benchmark_search_without_broadcast(spark):
    """Long lists of items are joined by shuffle, with the same result."""
    item = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "x y z " * 5000 + item), (2, "x y z " * 5000), (1, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted((r.doc_id, r.first_word, r.similarity) for r in contamination.contaminated(docs, items).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(1, 0, 1.0), (1, 15000, 1.0)]

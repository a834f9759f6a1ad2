"""Ordinal grades: accuracy on texts that weren't rated, ordered thresholds, odd tables."""

import random

from cadenza.llm.quality import grade, grades_of_labels, keep_good, learn


def made_up(draw: random.Random, g: int) -> str:
    """Plain words, with signs for grade 1 and a marked word for grade 0."""
    words = [f"{draw.choice('abcdefgh')}{draw.choice('aeiou')}{draw.choice('lmnrst')}" for _ in range(60)]
    return " ".join(w + ("%%" if g == 1 else "") for w in words) + (" badword" if g == 0 else "")


def test_grades_of_unrated_texts(spark):
    draw = random.Random(3)
    rows = [(i, made_up(draw, i % 3), "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(5, None), (None, 1), (9999, 0)], "doc_id long, grade int")
    model = learn(docs, ratings)
    assert model.thresholds[0] < model.thresholds[1]
    got = [r for r in grade(docs, model).collect() if r.doc_id >= 600]
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in got) > 0.97 * len(got)
    kept = keep_good(docs, ratings)
    assert kept.columns == docs.columns
    assert sum(r.doc_id % 3 == 2 for r in kept.collect()) > 290


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100000), (None, "a")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, grade int")
    assert [r.top_probability for r in grade(docs, learn(docs, nothing)).collect()] == [1.0] * 4
    labels = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 0, None), (4, None, 0)], "doc_id long, quality int, toxic int")
    assert [r.grade for r in grades_of_labels(labels).orderBy("doc_id").collect()] == [0, 2, 1, None]

"""Near duplicates against all-pairs similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm import near_duplicates
from cadenza.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, probability_jaccard, signatures, spanning_links, weighted_shingles

SCHEMA = "doc_id long, text string, band string"


def plain_similarity(a: dict, b: dict) -> float:
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())


def test_exact_and_estimated_similarity():
    draw = random.Random(5)
    for _ in range(20):
        a, b = ({i: draw.randint(1, 4) for i in draw.sample(range(60), 40)} for _ in range(2))
        sides = [(np.array(sorted(x), np.uint64), np.array([x[i] for i in sorted(x)], float)) for x in (a, b)]
        exact = plain_similarity(a, b)
        assert abs(probability_jaccard(*sides[0], *sides[1]) - exact) < 1e-9
        runs, weights = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
        first, second = signatures(runs, weights, np.array([0, 40, 80]), 4096)
        assert abs((first == second).mean() - exact) < 0.05


def test_classes_of_edited_copies_and_odd_rows(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    base = draw.choices(words, k=300)
    rows = [(i, " ".join(draw.choices(words, k=300)), "x") for i in range(50)]
    for i in range(60):  # each differs from the base by two words, and more from each other
        text = list(base)
        for at in draw.sample(range(300), 2):
            text[at] = f"new{i}"
        rows.append((100 + i, " ".join(text), "x"))
    rows += [(99, " ".join(base), None), (300, rows[0][1], "x"), (301, "", "x"), (302, "", None), (303, None, "x"), (304, None, "x"), (305, "one two", "x")]
    rows += [(None, "alone without an id", "x"), (400, rows[1][1], "x"), (400, rows[1][1], "x"), (400, "another text of this id", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got if r.doc_id != 400}
    assert {classes[i] for i in range(99, 160)} == {99} and classes[300] == 0
    assert classes[302] == 301 and classes[303] == 303 and classes[304] == 304
    assert all(classes[i] == i for i in range(50)) and classes[305] == 305
    left = drop_near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in left) == sorted(map(str, [*range(50), 99, 301, 303, 304, 305, None, 400]))


def expected_classes(texts: list[str]) -> list[int]:
    """The class of each text by comparing all pairs."""
    runs, weights, at = weighted_shingles(pa.array(texts))
    sets = [(runs[a:b], weights[a:b]) for a, b in zip(at, at[1:])]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if expected[a] != expected[b] and probability_jaccard(*sets[a], *sets[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    return expected


@pytest.mark.parametrize("parts", [None, (40, 60_000)])
def test_pairs_among_texts_made_of_common_passages(spark, monkeypatch, parts):
    if parts:  # groups are dealt to several blocks
        monkeypatch.setattr(near_duplicates, "PART_TEXTS", parts[0])
        monkeypatch.setattr(near_duplicates, "PART_BYTES", parts[1])
    draw = random.Random(3)
    passages = [" ".join(f"p{i}x{j}" for j in range(40)) for i in range(12)]
    texts = []
    for i in range(260):
        chosen = draw.sample(passages, 5)
        texts.append(" ".join(chosen) + f" end{i}")
        if i % 2:  # a copy with some words of its own
            texts.append(" ".join(chosen) + "".join(f" own{i}x{j}" for j in range(draw.randint(5, 40))))
    got = near_duplicate_classes(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(expected_classes(texts)))


def test_pairs_among_texts_that_quote_the_same_passage(spark):
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(200))
    texts = []
    for i in range(200):
        own = [f"w{draw.randrange(10**6)}" for _ in range(60 + i % 90)]
        texts.append(f"{passage} {' '.join(own)}")
        if i % 10 == 0:  # a copy with a word replaced
            own[5] = "other"
            texts.append(f"{passage} {' '.join(own)}")
    runs, weights, at = weighted_shingles(pa.array(texts))
    sets = [(runs[a:b], weights[a:b]) for a, b in zip(at, at[1:])]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if expected[a] != expected[b] and probability_jaccard(*sets[a], *sets[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    assert 50 < len(set(expected)) <= 200
    got = near_duplicate_classes(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(expected))


def test_links_join_a_group_without_all_its_pairs():
    marks = np.zeros((500, 64), np.uint16)
    marks[400:] = np.arange(100)[:, None] + 1
    a, b = spanning_links(marks)
    assert len(a) == 399 and set(a) | set(b) == set(range(400))
    assert len(spanning_links(marks, lambda i, others: others % 2 == i % 2)[0]) == 398


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingles_count_repeats():
    runs, weights, rows = weighted_shingles(pa.array(["a b a b a b a b", None, "x", ""]), 2)
    assert sorted(weights[: rows[1]]) == [3, 4] and np.diff(rows).tolist() == [2, 0, 1, 0]


def test_no_table_is_collected_for_a_join(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six {i % 7}", "x") for i in range(60)], SCHEMA)
    assert "Broadcast" not in drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    stored = near_duplicates._stored(docs.select("doc_id", "band"), "pairs")
    joined = stored.join(stored.groupBy("doc_id").count(), "doc_id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()

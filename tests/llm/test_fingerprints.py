"""Fingerprints against sorted paragraphs, and the walk over successors against a plain loop."""

from hashlib import sha256

import numpy as np

from cadenza.llm.fingerprints import delete, fingerprint_edits, fingerprints, insert, likeness, replace_end


def test_order_of_paragraphs_is_irrelevant_and_repeats_count():
    a, b, c, d = fingerprints(["x y\nz", "z\nx y", "z\nx y\nz", ""])
    assert (a == b).all() and (a != c).any() and not d.any()


def test_paragraphs_can_be_inserted_and_deleted():
    a, b = fingerprints(["one two\nthree", "one two\nthree\nfour five six\nseven"])
    assert (insert(a, "seven\nfour five six") == b).all()
    assert (delete(b, "four five six\nseven") == a).all()


def test_likeness_follows_shared_words():
    words = [f"w{i}" for i in range(400)]
    whole, most, none = " ".join(words), " ".join(words[:360]), " ".join(f"v{i}" for i in range(400))
    f = fingerprints([whole, most, none])
    same, near, far = likeness(f[[0, 0, 0]], f)
    assert same == 1.0 and near > 0.85 and far < 0.3
    assert likeness(np.zeros_like(f[:1]), f[:1])[0] == 0.0


def test_each_document_meets_its_successor(spark):
    rows = [(i * 7 % 100, "é" * (i % 5) + f" text {i}\n" * (i % 4), "extra") for i in range(100)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "odd" * 40000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    order = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        edited = replace_end(text, after)
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == sha256(edited.encode()).hexdigest()
    assert {r.fingerprint for r in got.values() if r.n_chars == 0} == {got[500].fingerprint}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(1, "abcd")], schema)).first()
    assert alone.edited_sha256 == sha256(b"abab").hexdigest() and alone.near_next == 1.0
    repeated = [(1, "same"), (1, "same"), (1, "other"), (None, "none"), (None, None)]
    assert fingerprint_edits(spark.createDataFrame(repeated, schema)).count() == 5


def test_long_repetitive_texts_are_alike():
    for words in (800, 80_000, 400_000):
        text = "same " * words
        a, b = fingerprints([text]), fingerprints([text[: len(text) // 2]])
        assert likeness(a, b)[0] > 0.99

"""Languages: the forward pass against listing all segmentations, and accuracy on held-out texts."""

import os

import numpy as np
import pytest

from cadenza.llm.languages import Pieces, _padded, document_languages, expected_counts, identify, learn, log_probability

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def test_all_segmentations_are_summed():
    vocabulary = [b"\1a", b"a", b"ab", b"b", b"\1ab", b"ba"]
    pieces = Pieces(vocabulary)
    p = np.random.default_rng(0).random((pieces.size, 2)) / 50

    def plain(word: bytes, j: int) -> float:
        if not word:
            return 1.0
        total = 0.0
        for n in range(1, len(word) + 1):
            if word[:n] in vocabulary:
                total += p[vocabulary.index(word[:n]), j] * plain(word[n:], j)
            elif n == 1:
                total += p[len(vocabulary) + word[0], j] * plain(word[n:], j)
        return total

    words = [b"abba", b"a", b"xyab", b"ababababab", b""]
    for at, raw, lengths in _padded(words):
        got = log_probability(pieces, p, raw, lengths)
        for i, row in zip(at, got):
            assert np.allclose(row, [np.log(plain(b"\1" + words[i], j)) for j in (0, 1)])
        counts = expected_counts(pieces, p[:, 0], raw, lengths, np.ones(len(at)))
        sizes = [len(v) for v in vocabulary] + [1] * 256
        assert np.isclose(counts @ sizes, sum(lengths))  # pieces cover each word


@needs_vocabulary
def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


@needs_vocabulary
def test_odd_texts(spark):
    schema = "text string, lang string, score string"
    learned = learn(spark.createDataFrame([("the house of the people", "en", ""), ("das Haus der Leute", "de", ""), (None, "de", ""), ("x", None, "")], schema), FOLDER)
    rows = spark.createDataFrame([("the people", None, "a"), (None, "en", "a"), ("12 — !", "en", None), ("", "", ""), ("house" * 30000, "", "")], schema)
    assert [r.lang_pred for r in identify(rows, learned).collect()] == ["en", "und", "und", "und", "en"]
    nothing = learn(spark.createDataFrame([], schema), FOLDER)
    assert {r.lang_pred for r in identify(rows, nothing).collect()} == {"und"}

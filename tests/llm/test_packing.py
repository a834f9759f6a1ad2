"""Packed sequences against whole encodings: nothing lost, nothing twice, little padding."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm.packing import CAPACITY, TOKENIZER_FILE, WordTokenizer, class_size, cut_lengths, pack

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def test_cuts_cover_the_document_and_fill_their_class():
    for n in [*range(1, 4200), 99_999]:
        sizes = cut_lengths(n)
        assert sum(sizes) == n and all(0 < s <= CAPACITY for s in sizes)
        assert all(s * class_size(s) <= CAPACITY for s in sizes)


@needs_tokenizer
def test_words_put_together_equal_whole_encodings():
    texts = ["Don't stop, it's 12,5%...", None, "", "a\x1cb \x00 c", "É à ß.'re 's", "x <|startoftext|> y", "≠ ''s-'t", "日本語 ok", "_a_b"]
    encoder = WordTokenizer(os.path.join(FOLDER, TOKENIZER_FILE))
    ids, rows = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, rows, rows[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@needs_tokenizer
def test_every_token_lies_in_one_place(spark):
    texts = [f"word{i} and some more words. " * (i % 90) for i in range(300)] + [None, "", "long text " * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack(docs, FOLDER).collect()
    encoder = WordTokenizer(os.path.join(FOLDER, TOKENIZER_FILE)).tokenizer
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        whole = b"".join(x for _, x in sorted(by_doc[i]))
        assert crc32(whole) == crc32(np.array(ids, "<u4").tobytes())
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= CAPACITY
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) * CAPACITY < 1.05 * tokens + 2 * CAPACITY


@needs_tokenizer
def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert pack(spark.createDataFrame([], schema), FOLDER).count() == 0
    assert pack(spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], schema), FOLDER).count() == 3

"""Token alignment against whole texts, encoded at once and compared byte by byte."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadenza.llm import alignment
from cadenza.llm.alignment import Csr, align, product, token_alignment

TEXTS = [
    "The quick brown fox, naïvely jumping over 12345 dogs!",
    "the the the The quick brown fox",
    "a\n  b\t\tc  \n", " x", "\n", " ", "  ", "a  b   c", "x\x1cy -\x1c- z", "a\x00b c",
    "<|endoftext|> and <s> are </s> text <0x0A>", "日本語 テキスト　全角", "nbsp  after", "dash — “quoted” …  end",
    "\r\n\r\n a\r\n};\r\n x;\r y", "é ́ x 🙂🙂 z", "not ▁ given back", "", None, "word " * 3000, "ab" * 4000,
]


def plain(texts, folder):
    """Links of all texts by comparing token positions, as the definition says."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    out, counts = [], Counter()
    for text in texts:
        spaced = " " + (text or "")
        a = first.encode(spaced, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_ = [bytes(byte[c] for c in first.id_to_token(i)) for i in a], [bytes_b(i) for i in b]
        if any(b"".join(x) != spaced.encode() for x in bytes_):
            a, b, bytes_ = [], [], ([], [])
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in bytes_]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(ids, at) if low < e <= high] for ids, at in zip((a, b), ends)] for low, high in zip([0, *cuts], cuts)]
        links, j = [], 0
        for i, end in enumerate(ends[0]):
            while j < len(b) and ends[1][j] <= end:
                links.append((a[i], b[j]))
                j += 1
            if j < len(b) and ends[1][j] - len(bytes_[1][j]) < end:
                links.append((a[i], b[j]))
        counts.update(links)
        out.append((a, b, groups, links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for a, b, groups, links in out:
        digest = hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest()
        shared = sum(len(x) * len(y) for x, y in groups)
        best = sum(counts[p] == highest[p[1]] for p in links)
        yield len(a), len(b), len(groups), len(links), shared, best, sum(counts[p] for p in links), digest if a else ""


@pytest.mark.parametrize("common", [500_000, 20])  # with the second, most links are looked up by a join
def test_equals_whole_texts(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*TEXTS, TEXTS[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, n long")
    got = {r[0]: tuple(r[1:]) for r in token_alignment(docs, folder).collect()}
    for i, expected in enumerate(plain(texts, folder)):
        assert got[i] == expected, texts[i]


def test_forgets_stretches_without_losing_any(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, f"word{i % 7} other{i} {i * i}") for i in range(60)], "doc_id long, text string").coalesce(1)
    expected = sorted(token_alignment(docs, folder).collect())
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    monkeypatch.setattr(alignment, "pieces", lambda column: [(i, i + 1) for i in range(len(column))])
    assert sorted(token_alignment(docs, folder).collect()) == expected


def test_empty_table_and_rows_without_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0
    got = token_alignment(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string"), folder).collect()
    assert sorted((str(r.doc_id), r.n_a) for r in got) == [("1", 0), ("None", 2), ("None", 2)]


def test_product_equals_dense_product():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 3, (7, 9)) * (draw.random((7, 9)) < 0.3), draw.integers(0, 3, (9, 5)) * (draw.random((9, 5)) < 0.4)

    def sparse(m):
        rows, columns = np.nonzero(m)
        return Csr(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    c = product(sparse(a), sparse(b))
    dense = np.zeros((7, 5), int)
    dense[c.rows(), c.columns] = c.values
    assert (dense == a @ b).all()


def test_shared_bytes_and_groups():
    aligned = align(np.array([2, 3, 1]), np.array([1, 1, 2, 2]))
    assert list(zip(aligned.links.rows(), aligned.links.columns, aligned.links.values)) == [(0, 0, 1), (0, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1)]
    assert (aligned.group_a.tolist(), aligned.group_b.tolist(), aligned.groups) == ([0, 1, 1], [0, 0, 1, 1], 2)
    assert len(aligned.group_links().columns) == aligned.group_link_counts().sum() == 6

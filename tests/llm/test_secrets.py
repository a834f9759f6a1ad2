"""Secrets against Python's own patterns and a plain entropy. All credentials are made up."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from cadenza.llm.secrets import CANDIDATE, document_secrets, find, scan, top_entropy


def test_positions_equal_those_of_a_plain_search(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("aé1=:😀 ", k=draw.randint(0, 60))) for _ in range(200)] + [""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", find(F.col("t"), "[a1]+=?").alias("f")).collect()
    for r in got:
        assert [(m.start, m.end) for m in r.f] == [m.span() for m in re.finditer("[a1]+=?", r.t)]


def test_entropy_of_windows(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdef0123", k=draw.randint(20, 70))) for _ in range(50)]
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", top_entropy(F.col("t")).alias("h")).collect():
        windows = [Counter(r.t[i : i + 20]).values() for i in range(len(r.t) - 19)]
        assert abs(r.h - max(-sum(c / 20 * math.log2(c / 20) for c in w) for w in windows)) < 1e-9


def test_kinds_and_allow_list(spark):
    key = "q7Zt2Lx9Vb4Nc8Rw1Yk6Hd3Jf5"
    texts = {
        1: "é PassWord = 'abcdefgh12' and token: short",
        2: "AKIAABCDEFGHIJKL12 or AKIA12",
        3: f"see {key} here",
        4: "id 123e4567-e89b-12d3-a456-426614174000 and internationalizations and 0123456789012345678901",
        5: None,
        6: f"secret={key}",
        7: "0123456789abcdef" * 2,
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kind string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in scan(rows).collect()}
    assert got[1] == [("assign", "PassWord = 'abcdefgh12")] and got[2] == [("access", "AKIAABCDEFGHIJKL12")]
    assert got[3] == [("random", key)] and got[4] == [] and got[5] == []
    assert got[6] == [("assign", f"secret={key}")] and [k for k, _ in got[7]] == ["hex"]
    assert re.search(CANDIDATE, key) and scan(rows.limit(0)).count() == 0


def test_paths_numbers_and_keys_of_letters(spark):
    """Keys are made up."""
    letters = "qWvTzKpXrLmBnYcDgHsJfUeA"
    plain = ["docs/2021/annual-report-summary", "blog/top-10-winter-recipes-for-families", "48213907564482019375", "internationalizations", "2021-03-04T10-11-12Z"]
    random_ = [letters, "config/prod/q7Zt2Lx9Vb4Nc8Rw1Yk6Hd3", "example/q7Zt2Lx9Vb4Nc8Rw1Yk6Hd3"]
    rows = spark.createDataFrame([(t, t in random_) for t in plain + random_], "text string, secret boolean")
    for r in scan(rows).collect():
        assert bool(r.secrets) == r.secret, r.text


def test_time_grows_with_length_alone(spark):
    draw = random.Random(8)
    text = "".join(draw.choices("ab", k=1_000_000))
    row = spark.createDataFrame([(text,)], "t string").select(top_entropy(F.col("t")).alias("h"))
    began = time.monotonic()
    assert row.first().h <= 1.0 + 1e-9
    assert time.monotonic() - began < 60


def test_repeated_rows_keep_their_finds(spark):
    rows = spark.createDataFrame([(1, "token=made-up-value")] * 3, "doc_id long, text string")
    assert [len(r.secrets) for r in scan(rows).collect()] == [1, 1, 1]


def test_documents_count_each_kind_on_its_own(spark, tmp_path):
    """All credentials are made up."""
    key, hexadecimal = "AKIAABCDEFGHIJKL12", "0123456789abcdef" * 2
    texts = {1: f"{key} {key}", 2: f"token={hexadecimal} {hexadecimal}", 3: "token=made-up-value", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in document_secrets(spark, str(tmp_path)).collect()}
    assert got == {1: (0, 2, 0), 2: (1, 0, 2), 3: (1, 0, 0), 4: (0, 0, 0)}

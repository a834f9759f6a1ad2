"""Fingerprints of documents that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector. A document's fingerprint is the sum of its paragraphs'
vectors, each lane modulo 2³². So the order of paragraphs doesn't matter, and a paragraph that is
inserted or deleted is added or subtracted without reading the rest.

A vector has two parts. The first EXACT lanes are a BLAKE2b digest of the paragraph: equal sums mean
equal multisets of paragraphs. The other lanes count the paragraph's runs of three words, each with
a random sign in one random lane. Inner products of such sums estimate how many runs two documents
share, which gives their likeness.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.words import PIECE_BYTES, find_words, shingles
from cadenza.session import ship_library

EXACT = 16
SKETCH = 256
RUN = 3


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of EXACT + SKETCH unsigned 32-bit lanes for each text; an empty text has zeros."""
    paragraphs, rows = [], np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        if text:
            paragraphs += text.split("\n")
        rows[i + 1] = len(paragraphs)
    out = np.zeros((len(texts), EXACT + SKETCH), np.uint32)
    if not paragraphs:
        return out
    raw = [p.encode("utf-8", "surrogatepass") for p in paragraphs]
    digests = np.frombuffer(b"".join(blake2b(p, digest_size=4 * EXACT).digest() for p in raw), "<u4").reshape(-1, EXACT)
    full = np.flatnonzero(np.diff(rows))
    out[full, :EXACT] = np.add.reduceat(digests, rows[full], dtype=np.uint32)
    runs, first = shingles(find_words(pa.array(raw, pa.binary())), RUN)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first[rows]))
    lane = text_of * SKETCH + (runs % np.uint64(SKETCH)).astype(np.int64)
    sign = np.where(runs >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(lane, sign, len(texts) * SKETCH).reshape(len(texts), SKETCH)
    out[:, EXACT:] = (sums.astype(np.int64) & 0xFFFFFFFF).astype(np.uint32)
    return out


def insert(fingerprint: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after the text's paragraphs have been added, wherever they stand."""
    return fingerprint + fingerprints([text])[0]


def delete(fingerprint: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after the text's paragraphs have been taken out."""
    return fingerprint - fingerprints([text])[0]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1 for each pair of rows: 1 for equal fingerprints, else the estimated cosine of
    their counts of word runs. The standard error is about 1/sqrt(SKETCH) for unlike texts and
    less for like ones."""
    x, y = (m[:, EXACT:].view(np.int32).astype(np.float64) for m in (np.ascontiguousarray(a), np.ascontiguousarray(b)))
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.clip((x * y).sum(1) / np.where(size > 0, size, 1), 0, 1)
    return np.where((a == b).all(1), 1.0, cosine)


def as_text(rows: np.ndarray) -> list[str]:
    """Fingerprints as strings: base64 of their little-endian lanes."""
    raw, width = rows.astype("<u4").tobytes(), 4 * rows.shape[1]
    return [b64encode(raw[i : i + width]).decode() for i in range(0, len(raw), width)]


def replace_end(text: str, other: str) -> str:
    """The text with its second half, rounded down, replaced by as much of another's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _with_parts(docs: DataFrame) -> DataFrame:
    """Deal documents into parts that follow each other in descending doc_id.

    Columns: part, borrowed, doc_id, tie, text. The first document of each part also comes, as
    borrowed, at the end of the part before it, and the very first at the end of the last. So each
    part knows the successor of each of its documents. The parts' first documents are collected:
    two numbers for each of at most as many parts as there are shuffle partitions.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col("doc_id").cast("double").alias("v")).approxQuantile("v", [i / wanted for i in range(1, wanted)], 0.2 / wanted)
    cuts = sorted(set(cuts), reverse=True)
    low = F.array_size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: F.col("doc_id").cast("double") <= c)) if cuts else F.lit(0)
    rows = rows.withColumn("part", F.coalesce(low, F.lit(len(cuts) + 1)))
    firsts = rows.groupBy("part").agg(F.min(F.struct((-F.col("doc_id")).alias("down"), "tie")).alias("first")).orderBy("part").collect()
    heads = [(r.part, None if r.first.down is None else -r.first.down, r.first.tie, firsts[i - 1].part) for i, r in enumerate(firsts)]
    if not heads:
        return rows.withColumn("borrowed", F.lit(False))
    table = spark.createDataFrame(heads, "part int, head_id long, head_tie long, before int")
    is_head = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie"))
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("borrowed"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("borrowed"))
    placed = rows.join(F.broadcast(table), "part").withColumn("at", F.explode(F.when(is_head, F.array(own, copy)).otherwise(F.array(own))))
    return placed.select("at.part", "at.borrowed", "doc_id", "tie", "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and again after its second half has given way to the beginning of
    the next document by descending doc_id; the last is followed by the first.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text counts as empty. Null ids come last, equal ids in the order of a hash of
    their texts. A single document is its own successor.
    """
    ship_library(docs.sparkSession)
    rows = _with_parts(docs)
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next")]
    )

    def of_pairs(ids: list, texts: list[str]) -> pa.RecordBatch:
        """texts has one more than ids: the successor of the last."""
        edited = [replace_end(t, o) for t, o in zip(texts, texts[1:], strict=False)]
        own, new = fingerprints(texts), fingerprints(edited)
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            "fingerprint": as_text(own[:-1]),
            "edited_fingerprint": as_text(new),
            "near_edited": likeness(own[:-1], new),
            "near_next": likeness(own[:-1], own[1:]),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, ended = [], [], 0, None
        for batch in batches:
            for part, borrowed, doc, text in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "text")), strict=True):
                if part == ended:
                    continue  # equal rows may be borrowed together; the first serves
                if borrowed or size > PIECE_BYTES:
                    if ids:
                        yield of_pairs(ids, [*texts, text])
                    ids, texts, size = [], [], 0
                if borrowed:
                    ended = part
                else:
                    ids.append(doc)
                    texts.append(text)
                    size += len(text)

    order = ["part", "borrowed", F.col("doc_id").desc_nulls_last(), "tie"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions(*order).mapInArrow(run, schema)


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))

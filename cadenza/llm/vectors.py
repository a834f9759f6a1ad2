"""Nearest vectors by randomly rotated one-bit codes, with exact scores.

Vectors are scaled to length 1 and rotated at random; the signs of the result are a code of one bit a
dimension. The inner product of a query with a candidate is estimated from the candidate's code and
a correction scalar, the code's own inner product with its vector. The estimate's error is bounded
but for a small probability. Only candidates whose upper bound reaches the best lower bounds are
scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import materialize, ship_library

# Standard errors within which an estimate is trusted.
CONFIDENCE = 4.0
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
SEED = 20_240_601


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and each code's inner product with its vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, scalars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of queries (rows) with coded vectors (columns), and one standard error."""
    n = queries.shape[1]
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    turned = (unit @ rotation(n).T).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=n).astype(np.float32) * 2 - 1
    error = np.sqrt(np.maximum(1 - scalars**2, 0) / max(n - 1, 1)) / scalars
    return turned @ signs.T / np.sqrt(n) / scalars, error


def exact_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision, with the same result wherever the rows stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Vectors gathered in blocks: ids and vectors of up to ``size`` rows, one block a row."""
    schema = f"{prefix}_ids binary, {prefix}_vectors binary, dimensions int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(n: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(n), strict=True)
            raw = [np.array(ids, np.int64).tobytes(), np.array(vectors, np.float64).tobytes()]
            return pa.RecordBatch.from_pydict({f"{prefix}_ids": [raw[0]], f"{prefix}_vectors": [raw[1]], "dimensions": pa.array([n], pa.int32())})

        for batch in batches:
            for i, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist(), strict=True):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == size:
                    yield block(len(v))
        for n in list(waiting):
            yield block(n)

    return rows.mapInArrow(run, schema)


def nearest(queries: DataFrame, candidates: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` candidates of largest cosine for each query, from (id, v) tables.

    Returns query_id, rank, vec_id and score, ties to the smaller id; a query isn't its own
    candidate. Vectors that are null or zero, or hold nulls or values that aren't finite, take no
    part, and only vectors of equal length meet. Every block of queries meets every block of
    candidates, so a task holds two blocks whatever the tables' sizes.
    """
    spark = queries.sparkSession
    ship_library(spark)
    fine = "v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    queries, candidates = (t.select(F.col("id").cast("long"), F.col("v").cast("array<double>")).where(fine) for t in (queries, candidates))
    asked = materialize(_blocks(queries.coalesce(_tasks(queries)), QUERY_BLOCK, "query").withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    stored = _blocks(candidates, CANDIDATE_BLOCK, "candidate")
    met = stored.join(asked, "dimensions")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["dimensions"]
                q_ids, c_ids = (np.frombuffer(row[f"{p}_ids"], np.int64) for p in ("query", "candidate"))
                q, c = (np.frombuffer(row[f"{p}_vectors"]).reshape(-1, n) for p in ("query", "candidate"))
                near, error = estimate(q, *encode(c))
                own = q_ids[:, None] == c_ids
                low = np.where(own, -np.inf, near - CONFIDENCE * error)
                k = min(count, len(c_ids)) - 1
                bar = -np.partition(-low, k, axis=1)[:, k]
                possible = ~own & (near + CONFIDENCE * error >= bar[:, None])
                out = []
                for i in range(len(q_ids)):  # one query's candidates at a time bound the memory
                    j = np.flatnonzero(possible[i])
                    score = exact_cosine(q[i : i + 1], c[j])
                    best = np.lexsort((c_ids[j], -score))[:count]
                    out.append((np.full(len(best), q_ids[i]), c_ids[j[best]], score[best]))
                columns = [np.concatenate(x) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    found = met.mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _tasks(rows: DataFrame) -> int:
    """Few enough tasks that the blocks of a selection of rows are well filled."""
    return max(1, rows.count() // QUERY_BLOCK)


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five nearest vectors to one in fifty of all vectors, among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return nearest(rows.where("id % 50 = 0"), rows)

"""Document quality on an ordered scale: cumulative-link regression on hashed text.

Ratings are grades 0 < 1 < ... A text gets one score, the sum of weights of its hashed features.
Ordered thresholds on that score divide it into grades: P(grade > j) = sigmoid(score - threshold j).
All grades share the weights, so few ratings of one grade still profit from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.words import LETTERS, WHITE_SPACE, find_words, pieces
from cadenza.session import ship_library

SLOTS = 1 << 18

# Runs of signs: neither letters, digits, white space nor beyond ASCII.
SIGNS = np.where((LETTERS == 0) & (WHITE_SPACE > 32), np.arange(256), 0).astype(np.uint8)
SIGNS[48:58] = 0
# Rated documents that the weights are fitted to, at most (in expectation).
SAMPLE_RATED = 8_000
# A feature that fewer rated documents have gets no weight.
RARE = 20
PENALTY, STEPS = 3e-4, 400


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and where each text's begin.

    They are its words, letters only, its runs of signs, and one feature for each of some measures
    of the text, by size class: share of signs, distinct words, word length, words to a line, number
    of words, and words that follow themselves.
    """
    letters, tokens, signs = (find_words(column, t) for t in (LETTERS, WHITE_SPACE, SIGNS))
    n = len(column)
    size = np.maximum(np.diff(tokens.limits), 1)
    count = np.maximum(tokens.counts(), 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[tokens.limits])

    def slots_of(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.unique(np.repeat(np.arange(n), counts) * SLOTS + (hashes % np.uint64(SLOTS - 1024)).astype(np.int64) + 1024)

    known = slots_of(letters.hashes, letters.counts())
    distinct = np.bincount(known // SLOTS, minlength=n)
    again = np.concatenate([[0, 0], np.cumsum(tokens.hashes[1:] == tokens.hashes[:-1])])[: len(tokens.hashes) + 1]
    profile = [
        np.minimum(per_text(signs.folded > 0) / size * 50, 31),
        32 + np.minimum(distinct / np.maximum(letters.counts(), 1) * 20, 31),
        64 + np.minimum(size / count, 31),
        96 + np.minimum(2 * np.log2(count / (1 + per_text(tokens.data == 10))) + 2, 31),
        128 + np.minimum(2 * np.log2(count), 63),
        192 + np.minimum(2 * np.log2(1 + np.diff(again[tokens.rows])), 63),
    ]
    marks = [np.arange(n) * SLOTS + np.maximum(p, 0).astype(np.int64) for p in profile]
    all_ = np.unique(np.concatenate([known, slots_of(signs.hashes + np.uint64(1), signs.counts()), *marks]))
    return all_ % SLOTS, np.searchsorted(all_, np.arange(n + 1) * SLOTS)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one less than there are grades

    def above(self, column: pa.Array) -> np.ndarray:
        """P(grade > j) for each text and each threshold j."""
        slots, rows = features(column)
        score = np.add.reduceat(self.weights[slots], rows[:-1])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def fit(slots: np.ndarray, rows: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Maximize the penalized likelihood of the grades by Adam over all rated texts at once."""
    top = int(grades.max(initial=0))
    usual = np.bincount(slots, minlength=SLOTS) >= RARE
    owner = np.repeat(np.arange(len(grades)), np.diff(rows))[usual[slots]]
    used, slots = np.unique(slots[usual[slots]], return_inverse=True)
    share = np.array([np.clip((grades > j).mean(), 1e-3, 1 - 1e-3) for j in range(top)])
    start = np.log((1 - share) / share)
    # Thresholds are a first one and the logarithms of the gaps that follow, so they stay in order.
    x = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v = np.zeros((2, len(x)))
    each = np.arange(len(grades))

    def cut(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[len(used) : len(used) + 1], np.exp(x[len(used) + 1 :])]))

    for step in range(1, STEPS + 1 if top else 1):
        score, theta = np.bincount(owner, x[slots], len(grades)), cut(x)
        above = np.concatenate([np.ones((len(grades), 1)), 1 / (1 + np.exp(theta - score[:, None])), np.zeros((len(grades), 1))], 1)
        slope = above * (1 - above)
        p = np.maximum(above[each, grades] - above[each, grades + 1], 1e-12)
        by_score = (slope[each, grades] - slope[each, grades + 1]) / p / len(grades)
        by_theta = np.zeros(top + 2)
        np.add.at(by_theta, grades, -slope[each, grades] / p / len(grades))
        np.add.at(by_theta, grades + 1, slope[each, grades + 1] / p / len(grades))
        later = np.cumsum(by_theta[1 : top + 1][::-1])[::-1]
        up = np.concatenate([np.bincount(slots, by_score[owner], len(used)) - PENALTY * x[: len(used)], later[:1], later[1:] * np.exp(x[len(used) + 1 :])])
        m, v = 0.9 * m + 0.1 * up, 0.99 * v + 0.01 * up * up
        x = x + 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = x[: len(used)]
    return GradeModel(weights, cut(x) if top else np.empty(0))


def learn(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE_RATED) -> GradeModel:
    """Fit to rated documents: ``ratings`` has doc_id and grade (0, 1, ...).

    Of more than ``sample`` ratings a random part serves, so the sample's features fit the driver.
    Null grades and ratings of unknown documents don't count; of several ratings the lowest does.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                slots, rows = features(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(slots, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("grade"), lists], names=["grade", "slots"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(run, "grade int, slots array<int>").toArrow()
    grades = found.column("grade").to_numpy()
    lists = found.column("slots").combine_chunks()
    slots = np.asarray(lists.flatten()).astype(np.int64)
    return fit(slots, np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64))]), grades)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade and top_probability, that of the highest grade; other columns stay.

    A null text counts as empty. A model without ratings, or with grade 0 alone, gives grade 0 and
    probability 1: nothing speaks against any document.
    """
    ship_library(docs.sparkSession)
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers
    names = [*docs.columns, "expected_grade", "top_probability"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                above = shared.value.above(part.column("text"))
                top = above[:, -1] if above.shape[1] else np.ones(len(part))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(above.sum(1)), pa.array(top)], names=names)

    return docs.mapInArrow(run, T.StructType([*docs.schema, *(T.StructField(c, T.DoubleType()) for c in names[-2:])]))


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """Ordered grades from two yes-or-no labels: 0 toxic, 1 harmless but poor, 2 good.

    A missing label counts as harmless, or leaves the document unrated if its quality is unknown.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) > 0
    return labels.select(F.col("doc_id").cast("long"), F.when(toxic, 0).when(F.col("quality") > 0, 2).when(F.col("quality") <= 0, 1).alias("grade"))


def keep_good(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose probability of the highest grade is at least ``least``, as they are."""
    names = docs.columns
    return grade(docs, learn(docs, ratings)).where(F.col("top_probability") >= least).select(names)


def document_grades(spark, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    graded = grade(docs.select("doc_id", "text"), learn(docs, grades_of_labels(labels))).drop("text")
    return graded.withColumn("keep", F.col("top_probability") >= 0.5)

"""From raw documents to packed training sequences.

Each stage reads what the one before it has kept, stored as Parquet: good documents, without lines
that others have, one of each group of near duplicates, mixed by source, packed to sequences.
When a stage starts, the result of the one before it is stored, so that one's own tables are deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import mixing, near_duplicates, packing, quality, repeated_lines
from cadenza.session import materialize, noted_tables, release

_tables: list[str] = []  # what the last stage has written on its way


def _stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Delete the last stage's intermediate tables before this one starts."""

    @wraps(function)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release(spark, _tables)
        with noted_tables(_tables):
            return function(spark, docs, sf_dir)

    return start


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """n_chars as it is after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably good, judged by the labelled ones."""
    return quality.keep_good(docs, quality.grades_of_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur before; those of which nothing is left go."""
    left = repeated_lines.drop_repeated_lines(docs).where((F.size("repeated") == 0) | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != ""))
    return _measured(left, docs.columns)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's target asks."""
    return _measured(mixing.mix(docs), docs.columns)


def _in_stored_order(docs: DataFrame) -> DataFrame:
    """Documents dealt to partitions as they follow each other in their files. Spark itself reads large files
    first. What wasn't read from files stays as it is."""
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return docs
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(parts, "_file", "_row").sortWithinPartitions("_file", "_row").drop("_file", "_row")


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, one row for each piece of a document. Sequences are numbered in training order."""
    return packing.pack(_in_stored_order(docs), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    release(spark, _tables)
    return docs

"""Shuffles whose tasks hold a bounded number of rows.

Adaptive execution joins small shuffle partitions by their compressed bytes. Of narrow rows, which
compress well, a task then gets many millions, and sorts or groups them in memory. Where a step keeps
almost every row, its number of tasks follows the number of rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks among which so many rows are to be dealt: at least as many as can run at once."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def task_count(rows: DataFrame) -> int:
    """Tasks among which ``rows`` are to be dealt. The rows of stored Parquet tables are counted from
    their footers."""
    return tasks_for(rows.sparkSession, rows.count())

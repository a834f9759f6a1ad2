"""Window-based operators over bounded partitions: previous period, per-group top-n, rank in group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, partition: list[str], order: Column, value: str, alias: str) -> DataFrame:
    """The value of the nearest earlier row of the same partition in ``order`` (SQL ``LAG``)."""
    return df.withColumn(alias, F.lag(value).over(Window.partitionBy(*partition).orderBy(order)))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, position: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (ties cut by the order's later keys).

    Spark plans a per-partition group limit before the shuffle, so a hot group sends at most ``n``
    rows per map task.
    """
    pos = position or "_position"
    out = df.withColumn(pos, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(pos) <= n)
    return out if position else out.drop(pos)


def rank_in_group(df: DataFrame, group: list[str], order: list[Column], alias: str) -> DataFrame:
    """SQL ``RANK`` within each group."""
    return df.withColumn(alias, F.rank().over(Window.partitionBy(*group).orderBy(*order)))

"""Exact summaries and quantiles computed from distributed ranks.

Spark's exact ``percentile`` keeps every distinct value of a group in one task. Here each quantile
is read off the ranks of distinct values instead (see ``value_ranks``), so no group is gathered in
one place, and the result matches linear interpolation at position ``(n - 1) * q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ranking import value_ranks
from cadenza.session import materialize


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str], group_cols: list[str] | None = None) -> DataFrame:
    """One row per group with one double column per quantile, interpolated linearly at (n-1)*q."""
    groups = list(group_cols or [])
    ranks = value_ranks(df.where(F.col(value).isNotNull()), value, groups)
    n = F.col("group_rows")
    aggs = [F.max(n).alias("_n")]
    for q, name in zip(qs, names):
        pos = (n - F.lit(1)).cast("double") * F.lit(float(q))
        lo_k = F.floor(pos) + F.lit(1)
        hi_k = F.ceil(pos) + F.lit(1)
        aggs.append(F.max(F.when(F.col("rank_asc") <= lo_k, F.col(value))).cast("double").alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("rank_asc") <= hi_k, F.col(value))).cast("double").alias(f"_{name}_hi"))
    agg = ranks.groupBy(*groups).agg(*aggs)
    cols = []
    for q, name in zip(qs, names):
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return agg.select(*groups, *cols)


def exact_describe(df: DataFrame, value: str, group_cols: list[str] | None = None) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max of ``value`` per group, as doubles
    (count as a long). Nulls are ignored. The input is read twice, so it is stored once first."""
    groups = list(group_cols or [])
    df = materialize(df, "ranked-input")
    v = F.col(value)
    basic = df.groupBy(*groups).agg(
        F.count(v).alias("count"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], ["p25", "p50", "p75"], groups)
    if groups:
        joined = basic.join(quart, groups, "left")
    else:
        # Both sides are single-row aggregates: attach the quartiles as one scalar subquery.
        joined = basic.withColumn("_q", quart.select(F.struct("p25", "p50", "p75")).scalar()).select(
            "*", "_q.p25", "_q.p50", "_q.p75"
        )
    return joined.select(*groups, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: the Pearson correlation of x and y; null for fewer than two rows or a constant column."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd)).alias("correlation"))

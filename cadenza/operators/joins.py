"""Join helpers that only broadcast a side whose size has a known bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we ship to every executor. A row of the small sides used here is a few
# dozen bytes, so this stays well under the usual broadcast memory budget.
BROADCAST_ROW_LIMIT = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows_bound: int | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its row bound is within the limit.

    Without a bound, or above the limit, Spark picks the strategy from its own size estimates and
    adaptive execution may still switch to a broadcast once the real size is known.
    """
    if small_rows_bound is not None and small_rows_bound <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_counted(rows: DataFrame, groups: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per key and the number of rows with it.

    A key that holds a large share of all rows would fill one task. Fewer than a thousand keys can
    hold more than a thousandth of the ``total`` rows each, so those are broadcast, and only the
    other keys are shuffled. ``rows`` is read twice and should be stored.
    """
    heavy = F.col(count) * 1000 > total
    hot = F.broadcast(groups.where(heavy))
    rest = rows.join(F.broadcast(groups.where(heavy).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(~heavy), key))

"""Backward as-of lookup of published rates by calendar day.

Each published rate stays in force from its own day until the day before the next publication of
the same pair. Expanding every publication into the days it covers turns "latest publication on or
before day d" into an equi-join on the day. The expanded table is bounded by the rate calendar
(pairs times days between the first and last publication), never by the fact data, so its size is
known before it is broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import join_bounded


@dataclass
class RateCalendar:
    """Rates in force per (base, quote, day), covering each pair from its first publication up to
    ``through``, the last publication day over all pairs. Days after ``through`` use the rate in
    force on ``through``; days before a pair's first publication have none."""

    frame: DataFrame  # base, quote, day, rate_date, rate
    through: dt.date | None
    bound_rows: int

    def key(self, day: Column) -> Column:
        """The calendar day to look up for an event on ``day``."""
        if self.through is None:
            return day
        # Not least(): it skips nulls, and a null day must find no rate.
        return F.when(day > F.lit(self.through), F.lit(self.through)).otherwise(day)

    def attach(self, df: DataFrame, day: Column, how: str = "left", prefix: str = "") -> DataFrame:
        """Add ``rate_date`` and ``rate`` in force on ``day`` (for one pair calendars)."""
        cal = self.frame.select(
            F.col("day").alias(f"{prefix}_cal_day"),
            F.col("rate_date").alias(f"{prefix}rate_date"),
            F.col("rate").alias(f"{prefix}rate"),
        )
        keyed = df.withColumn(f"{prefix}_cal_key", self.key(day))
        out = join_bounded(
            keyed, cal, keyed[f"{prefix}_cal_key"] == cal[f"{prefix}_cal_day"], how, self.bound_rows
        )
        return out.drop(f"{prefix}_cal_key", f"{prefix}_cal_day")


def rate_calendar(fx_rate: DataFrame, base: str | None = None, quote: str | None = None) -> RateCalendar:
    """Build the calendar of rates in force from published rates (duplicates allowed).

    Collects a few scalars per pair (first and last publication day) to size the calendar; the
    rate table itself never reaches the driver.
    """
    rates = fx_rate
    if base is not None:
        rates = rates.where(F.col("base") == base)
    if quote is not None:
        rates = rates.where(F.col("quote") == quote)
    rates = rates.select("base", "quote", "rate_date", "rate").dropDuplicates(["base", "quote", "rate_date"])
    spans = rates.groupBy("base", "quote").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last")).collect()
    if not spans:
        empty = rates.select("base", "quote", F.col("rate_date").alias("day"), "rate_date", "rate").limit(0)
        return RateCalendar(empty, None, 0)
    through = max(r["last"] for r in spans)
    bound = sum((through - r["first"]).days + 1 for r in spans)
    nxt = F.lead("rate_date").over(Window.partitionBy("base", "quote").orderBy("rate_date"))
    end = F.coalesce(F.date_sub(nxt, 1), F.lit(through))
    frame = (
        rates.withColumn("_end", end)
        .withColumn("day", F.explode(F.sequence(F.col("rate_date"), F.col("_end"))))
        .select("base", "quote", "day", "rate_date", "rate")
    )
    return RateCalendar(frame, through, bound)


def resolve_days(days: DataFrame, day_col: str, calendar: RateCalendar) -> DataFrame:
    """For each row of ``days`` and each pair in the calendar, the publication in force on that day.

    Rows without a publication on or before their day are dropped (inner join).
    """
    cal = calendar.frame.withColumnRenamed("day", "_cal_day")
    keyed = days.withColumn("_cal_key", calendar.key(F.col(day_col)))
    out = join_bounded(keyed, cal, keyed["_cal_key"] == cal["_cal_day"], "inner", calendar.bound_rows)
    return out.drop("_cal_key", "_cal_day")

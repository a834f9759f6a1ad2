"""Loading staging tables: department budgets from raw feeds, exchange rates per invoice day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.plans.warehouse import department_budget_table
from cadenza.sources.sinks import replace_table


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack budget feeds by column name; every delivered row counts, copies included."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def department_budget(departments: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Total budget per known department over all feeds; unknown departments are dropped and
    ``sub_dep_id`` is never used to merge rows."""
    return department_budget_table(union_feeds(*feeds), departments).orderBy("department_id")


def load_department_budget(departments: DataFrame, *feeds: DataFrame, table: str = "stg.department_budget") -> DataFrame:
    """Replace the staging department budget table and return it."""
    return replace_table(department_budget(departments, *feeds), table)


def store_currency_rates(rates: DataFrame, table: str = "stg.currency_rates") -> DataFrame:
    """Replace the staging rate table with resolved rates, so later reads make no new lookups."""
    return replace_table(rates, table).orderBy("requested_date")


def typed_budget_rows(departments: DataFrame, lines_feed: DataFrame, columns_feed: DataFrame) -> DataFrame:
    """Both budget feeds as typed rows, labelled by layout, with the name of their department (null
    if it has none)."""
    feeds = union_feeds(
        lines_feed.withColumn("feed", F.lit("lines")), columns_feed.withColumn("feed", F.lit("columns"))
    )
    return feeds.join(departments.select("department_id", "department_name"), "department_id", "left")

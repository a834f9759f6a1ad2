"""Catalogue, customer and revenue insights over the warehouse.

These follow the conventions of a dataframe analysis: null group keys are left out and a sum over
nothing (or over nulls only) is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import money, right_closed_label
from cadenza.operators.stats import exact_describe, pearson

SEGMENT_EDGES = (0.0, 10.0, 20.0, 30.0, float("inf"))
SEGMENT_LABELS = ("Low", "Medium", "High", "VIP")
PIVOT_YEARS = tuple(range(2016, 2024))


def _zero_sum(col: str) -> F.Column:
    return money(F.coalesce(F.sum(col), F.lit(0)))


def top_artists_by_albums(dim_track: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artist names with the most distinct albums that have tracks in the catalogue."""
    counts = (
        dim_track.where(F.col("artist_name").isNotNull())
        .select("artist_name", "album_id").distinct()
        .groupBy("artist_name").agg(F.count(F.lit(1)).alias("albums_count"))
    )
    return counts.orderBy(F.col("albums_count").desc(), "artist_name").limit(k)


def top_artists_by_tracks(dim_track: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artist names with the most catalogue tracks."""
    counts = dim_track.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("track_count")
    )
    return counts.orderBy(F.col("track_count").desc(), "artist_name").limit(k)


def top_genres_by_tracks(dim_track: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genre names with the most catalogue tracks (names compared exactly)."""
    counts = dim_track.where(F.col("genre_name").isNotNull()).groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("track_count")
    )
    return counts.orderBy(F.col("track_count").desc(), "genre_name").limit(k)


def customer_spend(fact_invoice: DataFrame) -> DataFrame:
    """USD and ILS spend per non-null customer id (0 when all amounts are null); the ILS sum only
    when the input carries ILS amounts."""
    sums = [_zero_sum("total_usd").alias("total_usd")]
    if "total_ils" in fact_invoice.columns:
        sums.append(_zero_sum("total_ils").alias("total_ils"))
    return fact_invoice.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*sums)


def top_customers(fact_invoice: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest USD spenders, named after the cut: an unknown id shortens the list."""
    top = customer_spend(fact_invoice).orderBy(F.col("total_usd").desc(), "customer_id").limit(k)
    names = dim_customer.select("customer_id", "first_name", "last_name")
    return (
        top.join(names, "customer_id")
        .select(F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "total_usd", "total_ils")
        .orderBy(F.col("total_usd").desc())
    )


def monthly_revenue(fact_invoice: DataFrame) -> DataFrame:
    """Revenue per calendar month and year in USD and ILS; invoices without a date are left out."""
    return (
        fact_invoice.where(F.col("invoice_date").isNotNull())
        .groupBy(F.month("invoice_date").alias("month"), F.year("invoice_date").alias("year"))
        .agg(_zero_sum("total_usd").alias("total_usd"), _zero_sum("total_ils").alias("total_ils"))
        .orderBy("month", "year")
    )


def monthly_revenue_pivot(monthly: DataFrame, measure: str, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Month by year matrix of one measure of ``monthly_revenue``. Naming the years keeps the schema
    fixed and spares Spark a job to find them."""
    wide = monthly.groupBy("month").pivot("year", list(years)).agg(F.first(measure))
    return wide.select("month", *[money(F.col(str(y))).alias(str(y)) for y in years]).orderBy("month")


def track_sales_by_name(dim_track: DataFrame, fact_line: DataFrame) -> DataFrame:
    """Line revenue per (track name, whole seconds), unsold tracks counting 0. Lines are summed per
    track before the join."""
    per_track = fact_line.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.sum("total_line").alias("_sales"))
    tracks = dim_track.select("track_id", "track_name", "duration_seconds").join(per_track, "track_id", "left")
    return (
        tracks.where(F.col("track_name").isNotNull() & F.col("duration_seconds").isNotNull())
        .groupBy("track_name", "duration_seconds")
        .agg(money(F.sum(F.coalesce(F.col("_sales"), F.lit(0)))).alias("sales_amount"))
        .select("track_name", F.col("duration_seconds").cast("int"), "sales_amount")
        .orderBy(F.col("sales_amount").desc(), "track_name", "duration_seconds")
    )


def duration_sales_correlation(track_sales: DataFrame) -> DataFrame:
    """Pearson correlation of length and revenue over ``track_sales_by_name`` rows."""
    return pearson(track_sales, "duration_seconds", "sales_amount")


def spending_summary(fact_invoice: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of USD spend per buying customer."""
    return exact_describe(customer_spend(fact_invoice), "total_usd")


def customer_segments(fact_invoice: DataFrame, edges: Sequence[float] = SEGMENT_EDGES, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Each buying customer labelled by USD spend in right-closed bins (first bin includes 0)."""
    return customer_spend(fact_invoice).withColumn(
        "spending_category", right_closed_label("total_usd", edges, labels)
    ).orderBy("customer_id")


def segment_summary(segments: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Customers, revenue and unrounded revenue per customer for every label, empty ones included."""
    spark = segments.sparkSession
    order = spark.range(len(labels)).select(
        F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("id") + 1).cast("int")).alias("spending_category"),
        F.col("id").alias("_ord"),
    )
    agg = segments.where(F.col("spending_category").isNotNull()).groupBy("spending_category").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("total_usd").alias("total_usd")
    )
    joined = order.join(agg, "spending_category", "left")
    count = F.coalesce(F.col("customer_count"), F.lit(0)).cast("long")
    return joined.select(
        "spending_category",
        count.alias("customer_count"),
        money(F.coalesce(F.col("total_usd"), F.lit(0))).alias("total_usd"),
        F.when(count > 0, F.col("total_usd").cast("double") / count.cast("double")).alias("average_spent_per_customer"),
        "_ord",
    ).orderBy("_ord").drop("_ord")

"""Business analyses over the warehouse: playlist sizes, track sales buckets, country rankings and
genre mix, customer behaviour by country, and year-over-year growth by employee and by genre.

These follow SQL semantics: null group keys form their own group and an all-null sum is null
unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import growth_percent, money, round_div
from cadenza.operators.ranking import rank_extremes
from cadenza.operators.windows import previous_value, rank_in_group

SALES_BUCKETS = ("0", "1-5", "6-10", ">10")


def playlist_size_extremes(dim_playlist: DataFrame) -> DataFrame:
    """Playlists tied for the most and for the fewest distinct tracks, with the mean size of all
    playlists (rounded to 2 places)."""
    # Memberships are distinct (playlist, track) pairs, so counting rows counts distinct tracks;
    # the partial count absorbs catch-all playlists holding a large share of memberships.
    sizes = dim_playlist.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("tracks_count"))
    mean = sizes.agg(round_div(F.sum("tracks_count"), F.count(F.lit(1)), 2, 0).alias("avg_tracks_count"))
    ext = rank_extremes(sizes, "tracks_count", 1).where((F.col("rank_max") == 1) | (F.col("rank_min") == 1))
    out = ext.withColumn("avg_tracks_count", mean.scalar())
    return out.select(
        "playlist_id",
        F.col("tracks_count").cast("long"),
        F.col("rank_max").cast("int"),
        F.col("rank_min").cast("int"),
        F.col("avg_tracks_count").cast("decimal(38,2)"),
    ).orderBy(F.col("tracks_count").desc(), "playlist_id")


def _sales_bucket(count):
    return (
        F.when(count == 0, "0").when(count.between(1, 5), "1-5").when(count.between(6, 10), "6-10").otherwise(">10")
    )


def track_sales_buckets(dim_track: DataFrame, fact_line: DataFrame) -> DataFrame:
    """Catalogue tracks counted by how many invoice lines sold them: buckets 0, 1-5, 6-10, >10.

    Lines are counted per track before the join, so a hot track costs one row in the join.
    """
    sold = fact_line.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("sales_count"))
    tracks = dim_track.select("track_id").join(sold, "track_id", "left")
    bucket = _sales_bucket(F.coalesce(F.col("sales_count"), F.lit(0)))
    order = F.when(F.col("sales_group") == "0", 1).when(F.col("sales_group") == "1-5", 2).when(F.col("sales_group") == "6-10", 3).otherwise(4)
    return (
        tracks.groupBy(bucket.alias("sales_group"))
        .agg(F.count(F.lit(1)).cast("long").alias("tracks_count"))
        .orderBy(order)
    )


def country_sales_rankings(fact_invoice: DataFrame, n: int = 5) -> DataFrame:
    """Billing countries in the top or bottom ``n`` by invoice revenue (ties kept); ranks use the
    unrounded sums, and a null sum ranks above every number."""
    sums = fact_invoice.groupBy(F.col("billing_country").alias("country")).agg(F.sum("total_usd").alias("_sum"))
    ext = rank_extremes(sums, "_sum", n)
    return ext.select(
        "country",
        F.round(F.col("_sum"), 2).cast("decimal(38,2)").alias("total_sales_usd"),
        F.when(F.col("rank_max") <= n, "Top 5").otherwise("Bottom 5").alias("country_group"),
    ).orderBy(F.col("country_group").desc(), F.col("total_sales_usd").desc_nulls_first(), "country")


def country_genre_mix(rankings: DataFrame, fact_invoice: DataFrame, fact_line: DataFrame, dim_track: DataFrame) -> DataFrame:
    """For each ranked country: line revenue per genre name, its share of the country's invoice
    total, and its rank within the country. Shares need not add up to 100."""
    countries = rankings.where(F.col("country").isNotNull())
    inv = fact_invoice.select("invoice_id", F.col("billing_country").alias("country")).join(
        countries.select("country"), "country", "left_semi"
    )
    per_track = (
        fact_line.select("invoice_id", "track_id", "total_line")
        .join(inv, "invoice_id")
        .groupBy("country", "track_id")
        .agg(F.sum("total_line").alias("_sales"))
    )
    per_genre = (
        per_track.join(dim_track.select("track_id", "genre_name"), "track_id")
        .groupBy("country", "genre_name")
        .agg(F.sum("_sales").alias("genre_sales_usd"))
        .join(countries, "country")
    )
    ranked = rank_in_group(per_genre, ["country"], [F.col("genre_sales_usd").desc_nulls_first()], "genre_rank")
    return ranked.select(
        "country",
        "country_group",
        "genre_name",
        money("genre_sales_usd").alias("genre_sales_usd"),
        money("total_sales_usd").alias("total_sales_usd"),
        round_div(F.col("genre_sales_usd") * F.lit(100), F.col("total_sales_usd")).alias("genre_percent_of_sales"),
        F.col("genre_rank").cast("int"),
    ).orderBy(F.col("country_group").desc(), "country", "genre_rank", "genre_name")


def customer_behavior_by_country(dim_customer: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Customers, mean orders and mean revenue per customer by home country; countries with a
    single customer pool into ``Other``. Customers with null country are left out."""
    per_customer = fact_invoice.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_usd").alias("_revenue")
    )
    customers = dim_customer.select("customer_id", "country").where(F.col("country").isNotNull())
    stats = customers.join(per_customer, "customer_id", "left").select(
        "country",
        F.coalesce(F.col("_orders"), F.lit(0)).alias("_orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("_revenue"),
    )
    per_country = stats.groupBy("country").agg(
        F.count(F.lit(1)).alias("_customers"), F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue")
    )
    grouped = per_country.withColumn(
        "country_group", F.when(F.col("_customers") == 1, F.lit("Other")).otherwise(F.col("country"))
    ).groupBy("country_group").agg(
        F.sum("_customers").alias("customers_count"), F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue")
    )
    return grouped.select(
        "country_group",
        F.col("customers_count").cast("long"),
        round_div("_orders", "customers_count", 2, 0).alias("avg_orders_per_customer"),
        round_div("_revenue", "customers_count", 2, 2).alias("avg_revenue_per_customer_usd"),
    ).orderBy(F.col("customers_count").desc(), "country_group")


def employee_sales_growth(dim_employee: DataFrame, dim_customer: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Per support employee and calendar year: distinct customers invoiced, USD sales, and growth
    over the employee's previous year with sales."""
    per_customer_year = (
        fact_invoice.where(F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.year("invoice_date").alias("sales_year"))
        .agg(F.sum("total_usd").alias("_sales"))
    )
    reps = dim_customer.select("customer_id", "support_rep_id").where(F.col("support_rep_id").isNotNull())
    per_rep = (
        per_customer_year.join(reps, "customer_id")
        .groupBy(F.col("support_rep_id").alias("employee_id"), "sales_year")
        .agg(F.count(F.lit(1)).alias("served_clients"), F.sum("_sales").alias("_sales"))
    )
    emp = dim_employee.select("employee_id", "first_name", "last_name", "years_employed")
    joined = per_rep.join(emp, "employee_id").withColumn("sales_amount_usd", money(F.coalesce("_sales", F.lit(0))))
    with_prev = previous_value(joined, ["employee_id"], F.col("sales_year"), "sales_amount_usd", "previous_year_sales_usd")
    return with_prev.select(
        "employee_id", "first_name", "last_name", F.col("years_employed").cast("int"),
        F.col("sales_year").cast("int"),
        F.col("served_clients").cast("long"),
        "sales_amount_usd",
        (F.col("sales_year") - 1).cast("int").alias("previous_sales_year"),
        money("previous_year_sales_usd").alias("previous_year_sales_usd"),
        growth_percent("sales_amount_usd", "previous_year_sales_usd").alias("percent_growth"),
    ).orderBy("employee_id", "sales_year")


def genre_revenue_growth(fact_line_wide: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Per genre and calendar year: ILS line revenue and growth over the genre's previous year with
    sales. Lines are summed per track and year before the track join. A null invoice date forms a
    null year, ordered last."""
    per_track_year = fact_line_wide.groupBy("track_id", F.year("invoice_date").alias("sales_year")).agg(
        F.sum("total_ils").alias("_ils")
    )
    per_genre = (
        per_track_year.join(dim_track.select("track_id", "genre_id", "genre_name"), "track_id")
        .groupBy("genre_id", "genre_name", "sales_year")
        .agg(F.sum("_ils").alias("genre_sales_ils"))
    )
    with_prev = previous_value(per_genre, ["genre_id"], F.col("sales_year").asc_nulls_last(), "genre_sales_ils", "previous_year_sales_ils")
    return with_prev.select(
        "genre_id", "genre_name", F.col("sales_year").cast("int"),
        money("genre_sales_ils").alias("genre_sales_ils"),
        (F.col("sales_year") - 1).cast("int").alias("previous_sales_year"),
        money("previous_year_sales_ils").alias("previous_year_sales_ils"),
        growth_percent("genre_sales_ils", "previous_year_sales_ils").alias("percent_growth"),
    ).orderBy("genre_name", F.col("sales_year").asc_nulls_last())

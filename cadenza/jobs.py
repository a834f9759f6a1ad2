"""Runnable jobs: each takes a SparkSession and the folder of staging Parquet tables and returns the
result DataFrame (nothing is collected). Warehouse inputs are derived lazily from staging, so each
job's plan reaches back to the Parquet scans and Catalyst prunes and pushes down through it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import hierarchy
from cadenza.operators.asof import rate_calendar
from cadenza.operators.spread import tasks_for
from cadenza.plans import analytics, customers, dashboards, insights, learned, quality, recommend, reports, warehouse
from cadenza.plans.ingest import store_currency_rates
from cadenza.plans.quality import split_invoice_lines
from cadenza.plans.staff import department_budget_return as budget_return
from cadenza.plans.staff import manager_team_sales as team_sales
from cadenza.session import scratch_path
from cadenza.sources.sinks import append_missing, replace_table, sync_partitions
from cadenza.sources.staging import Staging
from cadenza.streaming import loads
from cadenza.streaming.core import file_stream

# Build day used for tenure in the registered jobs, so their results do not depend on the run date.
AS_OF = dt.date(2024, 1, 1)

# Where the registered jobs split purchases into a past to learn from and a year to predict.
LAST_YEAR = dt.date(2023, 1, 1)


class Lazy:
    """Warehouse tables built lazily from one staging folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF):
        self.stg = Staging(spark, folder)
        self.as_of = as_of

    @cached_property
    def calendar(self):
        return warehouse.ils_calendar(self.stg.fx_rate)

    @cached_property
    def currency_rates(self) -> DataFrame:
        return warehouse.currency_rates(self.stg.invoice, self.calendar)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return warehouse.dim_currency(self.currency_rates)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.stg.shopper)

    @cached_property
    def dim_track(self) -> DataFrame:
        s = self.stg
        return warehouse.dim_track(s.track, s.album, s.artist, s.genre)

    @cached_property
    def department_budget(self) -> DataFrame:
        return warehouse.department_budget_table(self.stg.budget_feed, self.stg.department)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return warehouse.dim_employee(self.stg.employee, self.department_budget, self.as_of)

    @cached_property
    def dim_playlist(self) -> DataFrame:
        return warehouse.dim_playlist(self.stg.playlist_track)

    @cached_property
    def fact_invoice(self) -> DataFrame:
        return warehouse.fact_invoice(self.stg.invoice, self.calendar)

    @cached_property
    def fact_line_wide(self) -> DataFrame:
        return warehouse.fact_invoice_line_wide(self.stg.invoice_line, self.stg.invoice, self.calendar)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Fact lines with their invoice's date, customer and billing country."""
        header = ("invoice_date", "customer_id", "billing_country")
        return warehouse.fact_invoice_line_wide(self.stg.invoice_line, self.stg.invoice, self.calendar, header)

    @cached_property
    def fact_invoice_line(self) -> DataFrame:
        return self.fact_line_wide.select(*warehouse.FACT_LINE_COLUMNS)

    # The same facts without the ILS columns, for analyses that only use USD amounts: they need no
    # rate lookup at all.

    @cached_property
    def invoice_usd(self) -> DataFrame:
        return warehouse.invoice_headers(self.stg.invoice)

    @cached_property
    def line_usd_wide(self) -> DataFrame:
        return warehouse.fact_invoice_line_wide(self.stg.invoice_line, self.stg.invoice, None)

    @cached_property
    def line_usd(self) -> DataFrame:
        return self.line_usd_wide.drop("invoice_date", "customer_id")


# Ingestion and warehouse -----------------------------------------------------------------------

def invoice_rate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoice days: the keys for which exchange rates are needed."""
    return warehouse.invoice_rate_dates(Staging(spark, folder).invoice)


def currency_rates_load(spark: SparkSession, folder: str) -> DataFrame:
    """USD to ILS rate in force on every distinct invoice day, stored as staging table
    ``stg.currency_rates`` so that recomputation makes no new lookups."""

    return store_currency_rates(Lazy(spark, folder).currency_rates)


def _publish(df: DataFrame, name: str, **layout) -> DataFrame:

    return replace_table(df, name, **layout).select(*df.columns)


def dim_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency dimension: the USD to ILS rate keyed by invoice day, stored as ``dwh.dim_currency``."""
    return _publish(Lazy(spark, folder).dim_currency, "dwh.dim_currency")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with capitalized names and email domain, stored as ``dwh.dim_customer``."""
    return _publish(Lazy(spark, folder).dim_customer, "dwh.dim_customer")


def dim_track(spark: SparkSession, folder: str) -> DataFrame:
    """Track dimension flattened with album, artist and genre, stored as ``dwh.dim_track``."""
    return _publish(Lazy(spark, folder).dim_track, "dwh.dim_track")


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Employee dimension with department budget, tenure and manager flag, stored as ``dwh.dim_employee``."""
    return _publish(Lazy(spark, folder).dim_employee, "dwh.dim_employee")


def dim_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Playlist membership bridge, stored as ``dwh.dim_playlist``."""
    return _publish(Lazy(spark, folder).dim_playlist, "dwh.dim_playlist")


def fact_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice fact, stored in invoice-year folders with rows range-partitioned by date."""
    df = Lazy(spark, folder).fact_invoice
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.withColumn("invoice_year", F.year("invoice_date")).repartitionByRange(n, "invoice_date").sortWithinPartitions("invoice_date")
    return replace_table(laid_out, "dwh.fact_invoice", partition_by=["invoice_year"]).select(*warehouse.FACT_INVOICE_COLUMNS)


def fact_invoice_line(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice line fact, bucketed and sorted by invoice id for joins to the invoice fact."""
    w = Lazy(spark, folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = warehouse.bucketed_line_fact(
        w.stg.invoice_line, w.stg.invoice, n, lambda d: w.calendar.attach(d, F.to_date("invoice_date"), "left", prefix="_r")
    )
    return _publish(df, "dwh.fact_invoice_line", bucket_by=(n, ["invoice_id"]), sort_by=["invoice_id"])


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all seven warehouse tables and the ranking view; one row count per table."""
    return warehouse.build_warehouse(Staging(spark, folder), "dwh", AS_OF)


def invoice_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct invoice lines into loadable ones (``stg.invoice_line_clean``) and rejected
    ones with their reason (``stg.invoice_line_quarantine``); return the rejected lines."""
    s = Staging(spark, folder)
    accepted, rejected = split_invoice_lines(s.invoice_line, s.invoice, s.track)
    replace_table(accepted, "stg.invoice_line_clean")
    return replace_table(rejected, "stg.invoice_line_quarantine")


# SQL analyses ----------------------------------------------------------------------------------

def playlist_size_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.playlist_size_extremes(Lazy(spark, folder).dim_playlist)


def track_sales_buckets(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return reports.track_sales_buckets(w.dim_track, w.line_usd)


def country_sales_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Top and bottom countries by revenue, stored and offered as view ``dwh.v_country_sales_rankings``."""
    ranked = reports.country_sales_rankings(Lazy(spark, folder).invoice_usd)
    return warehouse.publish_country_rankings(ranked, "dwh").orderBy(F.col("country_group").desc(), F.col("total_sales_usd").desc_nulls_first(), "country")


def country_genre_mix(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    ranks = reports.country_sales_rankings(w.invoice_usd)
    return reports.country_genre_mix(ranks, w.invoice_usd, w.line_usd, w.dim_track)


def customer_behavior_by_country(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return reports.customer_behavior_by_country(w.dim_customer, w.invoice_usd)


def employee_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return reports.employee_sales_growth(w.dim_employee, w.dim_customer, w.invoice_usd)


def genre_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return reports.genre_revenue_growth(w.fact_line_wide, w.dim_track)


# Catalogue, customer and revenue insights ------------------------------------------------------



def top_artists_by_albums(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_artists_by_albums(Lazy(spark, folder).dim_track)


def top_artists_by_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_artists_by_tracks(Lazy(spark, folder).dim_track)


def top_genres_by_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_genres_by_tracks(Lazy(spark, folder).dim_track)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return insights.top_customers(w.fact_invoice, w.dim_customer)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_revenue(Lazy(spark, folder).fact_invoice)


def monthly_revenue_pivot_usd(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_revenue_pivot(insights.monthly_revenue(Lazy(spark, folder).fact_invoice), "total_usd")


def monthly_revenue_pivot_ils(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_revenue_pivot(insights.monthly_revenue(Lazy(spark, folder).fact_invoice), "total_ils")


def track_sales_by_name(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return insights.track_sales_by_name(w.dim_track, w.line_usd)


def duration_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return insights.duration_sales_correlation(track_sales_by_name(spark, folder))


def spending_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.spending_summary(Lazy(spark, folder).invoice_usd)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_segments(Lazy(spark, folder).fact_invoice)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_summary(customer_segments(spark, folder))


# Recommender -----------------------------------------------------------------------------------

def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return recommend.purchase_history(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track)


def favorite_genres(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.favorite_genres(purchase_history(spark, folder))


def track_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.track_popularity(purchase_history(spark, folder)).orderBy("genre_name", "track_id")


def _purchases(spark: SparkSession, folder: str, weight: str) -> DataFrame:
    w = Lazy(spark, folder)
    return recommend.purchases_by_track(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track, weight)


def recommend_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Three unbought tracks in each of a customer's two favourite genres, weighted by the
    invoice total repeated on every line."""
    return recommend.recommend_from_purchases(_purchases(spark, folder, "total_usd"))


def recommend_tracks_by_line_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The same recommender weighted by each line's own amount."""
    return recommend.recommend_from_purchases(_purchases(spark, folder, "total_line"))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Both recommenders, tested on the purchases from 2023 on."""
    w = Lazy(spark, folder)
    return recommend.recommendation_backtest(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track, LAST_YEAR)


def recommendation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommendation_counts(recommend_tracks(spark, folder))


# Further analyses ------------------------------------------------------------------------------

def country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_monthly_revenue(Lazy(spark, folder).fact_invoice)


def country_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_sales_growth(Staging(spark, folder).invoice)


def genre_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.genre_year_pivot(w.line_usd_wide, w.dim_track)


def top_tracks_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.top_tracks_per_genre(w.line_usd, w.dim_track)


def artist_revenue_rank_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.artist_revenue_rank_in_genre(w.line_usd, w.dim_track)


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_purchase_gaps(Staging(spark, folder).invoice)


def customer_first_year_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_first_year_cohorts(Staging(spark, folder).invoice)


def support_rep_workload(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    return analytics.support_rep_workload(s.employee, s.shopper, s.invoice)


def invoice_day_rates_all_quotes(spark: SparkSession, folder: str) -> DataFrame:

    s = Staging(spark, folder)
    return analytics.invoice_day_rates_all_quotes(s.invoice, rate_calendar(s.fx_rate))


def rate_staleness_report(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.rate_staleness_report(w.stg.invoice, w.calendar)


def header_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    return analytics.header_line_reconciliation(s.invoice, s.invoice_line)


def ils_header_line_gap(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.ils_header_line_gap(w.fact_invoice, w.fact_invoice_line)


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.email_domain_counts(Lazy(spark, folder).dim_customer)


def genre_duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_duration_summary(Lazy(spark, folder).dim_track)


def playlist_genre_mix(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.playlist_genre_mix(w.dim_playlist, w.dim_track)


def customer_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_spend_rank(Staging(spark, folder).invoice)


def invoice_value_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.invoice_value_by_year(Staging(spark, folder).invoice)


def segment_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.segment_mix_by_country(customer_segments(spark, folder), Staging(spark, folder).shopper)


def approx_distinct_buyers_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    w = Lazy(spark, folder)
    return analytics.approx_distinct_buyers_per_genre(w.line_usd, w.invoice_usd, w.dim_track)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_spend_quantiles(Staging(spark, folder).invoice)


def heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_hitter_tracks(Staging(spark, folder).invoice_line)


# Data quality ----------------------------------------------------------------------------------

def staging_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    return quality.staging_integrity_report(
        s.invoice_line, s.invoice, s.shopper, s.employee, s.track, s.album, s.artist, s.genre, s.playlist_track, s.department
    )


# Hierarchy -------------------------------------------------------------------------------------

def employee_reporting_depth(spark: SparkSession, folder: str) -> DataFrame:
    emp = Staging(spark, folder).employee
    return hierarchy.reporting_depth(emp, "employeeid", "reportsto").select(
        F.col("id").alias("employee_id"), "top_id", "depth"
    ).orderBy("employee_id")


def manager_team_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    return team_sales(s.employee, s.shopper, s.invoice)


# Dashboards, searches and customers -------------------------------------------------------------

def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue and buyers by year, billing country and genre, with all subtotals."""
    w = Lazy(spark, folder)
    levels = 2 ** len(dashboards.LEVELS)
    return dashboards.revenue_cube(w.sales_lines, w.dim_track, tasks_for(spark, levels * w.stg.invoice_line.count()))


def sales_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines stored as ``dwh.sales_lookup``, in which searches by customer, by day and by track
    each open only part of the files."""
    files = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return replace_table(dashboards.lookup_layout(Lazy(spark, folder).sales_lines, files), "dwh.sales_lookup")


def track_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every track with its album, artist, genre, media type and playlist names."""
    s = Staging(spark, folder)
    return dashboards.track_catalogue(s.track, s.album, s.artist, s.genre, s.mediatype, s.playlist, s.playlist_track)


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """For each artist the ten artists whose buyers overlap most with its own."""
    w = Lazy(spark, folder)
    return dashboards.similar_artists(w.invoice_usd, w.line_usd, w.dim_track)


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One person id for all customer records of the same person."""
    return customers.customer_identity_resolution(Staging(spark, folder).shopper)


# Streaming loads -------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, folder: str, tables: tuple[str, ...]) -> tuple[str, str]:
    """Result table and checkpoint of a stream over staging tables. They are the same at each call, so the
    next call resumes. A file that was replaced since, which Spark would not read again, starts a new stream."""
    stg = Staging(spark, folder)
    key = hashlib.sha256("\n".join(stg.identity(t) for t in tables).encode()).hexdigest()[:20]
    root = scratch_path(spark, "streams", f"{name}-{key}")
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _staging_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A staging table read as a stream: its Parquet file, matched by a one-file glob."""
    schema = Staging(spark, folder).table(table).schema
    return file_stream(spark, os.path.join(folder, f"{table}.parque[t]"), schema)


def fact_invoice_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load arriving lines, and append them to ``dwh.fact_invoice_line``, whose other rows stay. Returns the
    stream's lines."""
    w = Lazy(spark, folder)
    table, ck = _stream_paths(spark, "fact_invoice_line", folder, ("invoice_line", "invoice"))
    lines, invoices = (_staging_stream(spark, folder, t) for t in ("invoice_line", "invoice"))
    loaded = loads.load_line_fact_stream(lines, invoices, w.calendar, table, ck)
    append_missing(loaded, "dwh.fact_invoice_line", "invoice_line_id")
    return loaded


def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:

    table, ck = _stream_paths(spark, "daily_revenue", folder, ("invoice",))
    return loads.daily_revenue_stream(_staging_stream(spark, folder, "invoice"), table, ck).orderBy("invoice_day")


def track_sales_stream(spark: SparkSession, folder: str) -> DataFrame:

    table, ck = _stream_paths(spark, "track_sales", folder, ("invoice_line",))
    return loads.track_sales_stream(_staging_stream(spark, folder, "invoice_line"), table, ck).orderBy("track_id")


def genre_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's sales per genre, from invoices and lines that arrive on their own."""
    table, ck = _stream_paths(spark, "genre_sales", folder, ("invoice_line", "invoice"))
    lines, invoices = (_staging_stream(spark, folder, t) for t in ("invoice_line", "invoice"))
    return loads.genre_sales_stream(lines, invoices, Lazy(spark, folder).dim_track, table, ck)


def fact_invoice_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge arriving invoices into ``dwh.fact_invoice`` by id, rewriting only the years that change. Returns
    the stream's invoices."""
    w = Lazy(spark, folder)
    table, ck = _stream_paths(spark, "fact_invoice", folder, ("invoice",))
    arrived = loads.upsert_invoice_fact(_staging_stream(spark, folder, "invoice"), w.calendar, table, ck)
    merged = arrived.withColumn("invoice_year", F.year("invoice_date"))
    if spark.catalog.tableExists("dwh.fact_invoice"):
        merged = merged.unionByName(spark.table("dwh.fact_invoice").join(arrived, "invoice_id", "left_anti"))
    sync_partitions(merged, "dwh.fact_invoice", "invoice_year")
    return arrived


# Learned models and basket analysis ------------------------------------------------------------

def learned_spend_segments(spark: SparkSession, folder: str) -> DataFrame:

    w = Lazy(spark, folder)
    return learned.learned_spend_segments(learned.customer_features(w.invoice_usd, w.line_usd, w.dim_track))


def customer_return_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely past customers are to buy in 2023, learned from earlier years."""
    return learned.customer_return_scores(Staging(spark, folder).invoice, LAST_YEAR)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of every billing country in 2023, learned from earlier years."""
    return learned.revenue_forecast(Staging(spark, folder).invoice, LAST_YEAR)


def learned_track_recommendations(spark: SparkSession, folder: str) -> DataFrame:

    w = Lazy(spark, folder)
    known = w.invoice_usd.join(w.dim_customer.select("customer_id"), "customer_id", "left_semi")
    return learned.learned_track_recommendations(learned.purchase_matrix(known, w.line_usd), w.dim_track)


def track_copurchase_pairs(spark: SparkSession, folder: str) -> DataFrame:

    return learned.track_copurchase_pairs(Lazy(spark, folder).line_usd)


def genre_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of yearly USD line revenue."""
    w = Lazy(spark, folder)
    return analytics.genre_share_by_year(w.line_usd_wide, w.dim_track)


def media_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and USD line revenue per media type and year."""
    w = Lazy(spark, folder)
    return analytics.media_type_revenue(w.line_usd_wide, w.stg.track)


def customer_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers returning after more than a year without a purchase, per year."""
    return analytics.customer_reactivation(Staging(spark, folder).invoice)


def rep_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each support employee's buyers who buy again the next year."""
    s = Staging(spark, folder)
    return analytics.rep_customer_retention(s.employee, s.shopper, s.invoice)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How few customers and billing countries bring in most of the revenue."""
    return analytics.revenue_concentration(Staging(spark, folder).invoice)


def department_budget_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's budget beside the sales of the customers its employees support."""
    w = Lazy(spark, folder)
    return budget_return(w.department_budget, w.stg.employee, w.stg.shopper, w.stg.invoice)

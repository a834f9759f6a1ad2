"""Further sales analyses: revenue by country and period, growth, genre matrices, per-genre
rankings, purchase rhythm, cohorts, support workload, rate staleness, reconciliations and
distribution summaries, plus approximate counts and quantiles for very large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import calendar_day, growth_percent, money
from cadenza.operators.asof import RateCalendar, resolve_days
from cadenza.operators.ranking import global_rank
from cadenza.operators.spread import task_count
from cadenza.operators.stats import exact_describe, exact_quantiles
from cadenza.operators.windows import previous_value, top_n_per_group
from cadenza.plans.insights import PIVOT_YEARS
from cadenza.session import materialize
from cadenza.sources.staging import unique_invoices, unique_lines


def _zero_sum(col: str) -> F.Column:
    return money(F.coalesce(F.sum(col), F.lit(0)))


def country_monthly_revenue(fact_invoice: DataFrame) -> DataFrame:
    """Invoices and revenue in both currencies per billing country, year and month."""
    return (
        fact_invoice.where(F.col("invoice_date").isNotNull())
        .groupBy("billing_country", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"), _zero_sum("total_usd").alias("total_usd"), _zero_sum("total_ils").alias("total_ils"))
        .orderBy("billing_country", "year", "month")
    )


def country_sales_growth(invoice: DataFrame) -> DataFrame:
    """Year-over-year USD revenue growth per billing country (previous year with sales)."""
    per_year = (
        unique_invoices(invoice)
        .where(F.col("invoicedate").isNotNull() & F.col("billingcountry").isNotNull())
        .groupBy(F.col("billingcountry").alias("country"), F.year("invoicedate").alias("sales_year"))
        .agg(_zero_sum("total").alias("sales_usd"))
    )
    with_prev = previous_value(per_year, ["country"], F.col("sales_year"), "sales_usd", "previous_year_sales_usd")
    return with_prev.select(
        "country", F.col("sales_year").cast("int"), "sales_usd",
        money("previous_year_sales_usd").alias("previous_year_sales_usd"),
        growth_percent("sales_usd", "previous_year_sales_usd").alias("percent_growth"),
    ).orderBy("country", "sales_year")


def genre_year_pivot(fact_line_wide: DataFrame, dim_track: DataFrame, years: Sequence[int] = PIVOT_YEARS) -> DataFrame:
    """Genre by year matrix of USD line revenue: null without lines that year, 0 when the lines'
    amounts are all null. Lines are summed per track and year before the track join."""
    per_track = (
        fact_line_wide.where(F.col("invoice_date").isNotNull())
        .groupBy("track_id", F.year("invoice_date").alias("year"))
        .agg(F.sum("total_line").alias("_s"))
    )
    per_genre = (
        per_track.join(dim_track.select("track_id", "genre_name"), "track_id")
        .where(F.col("genre_name").isNotNull())
        .groupBy("genre_name", "year")
        .agg(_zero_sum("_s").alias("_total"))
    )
    wide = per_genre.groupBy("genre_name").pivot("year", list(years)).agg(F.first("_total"))
    return wide.select("genre_name", *[money(F.col(str(y))).alias(str(y)) for y in years]).orderBy("genre_name")


def _track_revenue(fact_line: DataFrame) -> DataFrame:
    """USD line revenue per track that has at least one line (0 when amounts are all null)."""
    return fact_line.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(_zero_sum("total_line").alias("revenue_usd"))


def top_tracks_per_genre(fact_line: DataFrame, dim_track: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling tracks of each genre name, numbered from 1 (ties by track id)."""
    tracks = _track_revenue(fact_line).join(dim_track.select("track_id", "track_name", "genre_name"), "track_id").where(
        F.col("genre_name").isNotNull()
    )
    top = top_n_per_group(tracks, ["genre_name"], [F.col("revenue_usd").desc(), F.col("track_id")], n, position="position")
    return top.select("genre_name", F.col("position").cast("int"), "track_id", "track_name", "revenue_usd").orderBy("genre_name", "position")


def artist_revenue_rank_in_genre(fact_line: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Artists ranked by USD line revenue within each genre name; ties share a rank."""
    per_track = fact_line.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.sum("total_line").alias("_s"))
    per_artist = (
        per_track.join(dim_track.select("track_id", "genre_name", "artist_name"), "track_id")
        .where(F.col("genre_name").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("genre_name", "artist_name")
        .agg(_zero_sum("_s").alias("revenue_usd"))
    )
    # Artists per genre grow with the catalogue, so the rank uses distributed ranking, not a window.
    ranked = global_rank(per_artist, "revenue_usd", ["genre_name"])
    return ranked.select(
        "genre_name", "artist_name", "revenue_usd", F.col("rank_desc").cast("int").alias("artist_rank")
    ).orderBy("genre_name", "artist_rank", "artist_name")


def repeat_purchase_gaps(invoice: DataFrame) -> DataFrame:
    """For customers with two or more invoices: invoice count, mean and longest gap in days.

    Gaps are taken between distinct purchase days (a repeated day only adds a gap of 0), so the
    window per customer spans at most the days of the calendar, however many invoices a customer
    has.
    """
    inv = unique_invoices(invoice).where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull()).select(
        F.col("customerid").alias("customer_id"), calendar_day("invoicedate").alias("day")
    )
    per_day = inv.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    gaps = per_day.withColumn(
        "_gap", F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    )
    stats = gaps.groupBy("customer_id").agg(
        F.sum("_n").alias("invoices"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("max_gap_days"),
    )
    return stats.where(F.col("invoices") >= 2).select(
        "customer_id",
        F.col("invoices").cast("long"),
        (F.datediff("_last", "_first").cast("double") / (F.col("invoices") - 1).cast("double")).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    ).orderBy("customer_id")


def customer_first_year_cohorts(invoice: DataFrame) -> DataFrame:
    """Customers grouped by the year of their first invoice; per later year, how many are active
    and what they spend."""
    per_year = (
        unique_invoices(invoice)
        .where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
        .groupBy(F.col("customerid").alias("customer_id"), F.year("invoicedate").alias("activity_year"))
        .agg(F.sum("total").alias("_rev"))
    )
    cohort = per_year.groupBy("customer_id").agg(F.min("activity_year").alias("cohort_year"))
    sizes = cohort.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = per_year.join(cohort, "customer_id").groupBy("cohort_year", "activity_year").agg(
        F.count(F.lit(1)).alias("active_customers"), _zero_sum("_rev").alias("revenue_usd")
    )
    return activity.join(sizes, "cohort_year").select(
        F.col("cohort_year").cast("int"), F.col("activity_year").cast("int"),
        F.col("cohort_size").cast("long"), F.col("active_customers").cast("long"), "revenue_usd",
    ).orderBy("cohort_year", "activity_year")


def support_rep_workload(employee: DataFrame, shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per employee as support representative: customers assigned, customers who bought, and their
    USD sales. Customer spend is summed before the join to shoppers."""
    spend = (
        unique_invoices(invoice).where(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("customer_id"))
        .agg(F.sum("total").alias("_sales"), F.lit(1).alias("_bought"))
    )
    customers = shopper.select(F.col("customerid").alias("customer_id"), F.col("supportrepid").alias("employee_id")).where(
        F.col("employee_id").isNotNull()
    )
    per_rep = customers.join(spend, "customer_id", "left").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_bought").alias("buyers"), F.sum("_sales").alias("_sales")
    )
    emp = employee.select(F.col("employeeid").alias("employee_id"))
    return (
        emp.join(per_rep, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
            money(F.coalesce(F.col("_sales"), F.lit(0))).alias("sales_usd"),
        )
        .orderBy("employee_id")
    )


def invoice_day_rates_all_quotes(invoice: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Every invoice day with the rate in force for each published (base, quote) pair."""
    days = invoice.select(calendar_day("invoicedate").alias("rate_day")).where(F.col("rate_day").isNotNull()).distinct()
    return resolve_days(days, "rate_day", calendar).select(
        "rate_day", "base", "quote", "rate_date", F.col("rate").cast("decimal(12,6)")
    ).orderBy("rate_day", "base", "quote")


def rate_staleness_report(invoice: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Invoice days priced with an earlier publication (or none): how stale, how many invoices."""
    days = (
        unique_invoices(invoice).where(F.col("invoicedate").isNotNull())
        .groupBy(calendar_day("invoicedate").alias("invoice_day"))
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    priced = calendar.attach(days, F.col("invoice_day"), "left", prefix="")
    return priced.where(F.col("rate_date").isNull() | (F.col("rate_date") < F.col("invoice_day"))).select(
        "invoice_day", "rate_date", F.datediff("invoice_day", "rate_date").cast("int").alias("stale_days"),
        F.col("invoices").cast("long"),
    ).orderBy("invoice_day")


def header_line_reconciliation(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose header total differs from the sum of their line amounts."""
    tasks = task_count(invoice_line)
    per_invoice = unique_lines(invoice_line, tasks).groupBy(F.col("invoiceid").alias("invoice_id")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.col("unitprice") * F.col("quantity")).alias("_lines")
    )
    heads = unique_invoices(invoice, tasks).select(F.col("invoiceid").alias("invoice_id"), F.col("total").alias("header_total")).where(
        F.col("header_total").isNotNull()
    )
    joined = heads.join(per_invoice, "invoice_id", "left").select(
        "invoice_id",
        F.col("header_total").cast("decimal(18,2)"),
        money(F.coalesce(F.col("_lines"), F.lit(0))).alias("lines_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )
    return joined.where(F.col("header_total") != F.col("lines_total")).withColumn(
        "difference", money(F.col("header_total") - F.col("lines_total"))
    ).orderBy("invoice_id")


def ils_header_line_gap(fact_invoice: DataFrame, fact_line: DataFrame) -> DataFrame:
    """Invoices whose ILS header differs from the sum of their separately rounded ILS lines."""
    lines = fact_line.where(F.col("total_ils").isNotNull()).groupBy("invoice_id").agg(F.sum("total_ils").alias("lines_ils"))
    heads = fact_invoice.where(F.col("total_ils").isNotNull()).select("invoice_id", F.col("total_ils").alias("header_ils"))
    joined = heads.join(lines, "invoice_id")
    return joined.where(F.col("header_ils") != F.col("lines_ils")).select(
        "invoice_id", "header_ils", money("lines_ils").alias("lines_ils"),
        money(F.col("header_ils") - F.col("lines_ils")).alias("gap_ils"),
    ).orderBy("invoice_id")


def email_domain_counts(dim_customer: DataFrame) -> DataFrame:
    """Customers per email domain, compared exactly; customers without email are left out."""
    return (
        dim_customer.where(F.col("email").isNotNull()).groupBy("email_domain")
        .agg(F.count(F.lit(1)).alias("customers")).orderBy(F.col("customers").desc(), "email_domain")
    )


def genre_duration_summary(dim_track: DataFrame) -> DataFrame:
    """Track length distribution per genre name: count, mean, min, exact median, max."""
    tracks = dim_track.where(F.col("genre_name").isNotNull() & F.col("duration_seconds").isNotNull())
    basic = tracks.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg(F.col("duration_seconds").cast("double")).alias("mean_seconds"),
        F.min("duration_seconds").cast("int").alias("min_seconds"),
        F.max("duration_seconds").cast("int").alias("max_seconds"),
    )
    median = exact_quantiles(tracks, "duration_seconds", [0.5], ["median_seconds"], ["genre_name"])
    return basic.join(median, "genre_name").select(
        "genre_name", "tracks", "mean_seconds", "min_seconds", "median_seconds", "max_seconds"
    ).orderBy("genre_name")


def playlist_genre_mix(dim_playlist: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Tracks per genre name in each playlist and their share of its catalogued tracks."""
    counts = (
        dim_playlist.join(dim_track.select("track_id", "genre_name"), "track_id")
        .groupBy("playlist_id", "genre_name")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    size = F.sum("tracks").over(Window.partitionBy("playlist_id"))
    return counts.select(
        "playlist_id", "genre_name", F.col("tracks").cast("long"), (F.col("tracks").cast("double") / size.cast("double")).alias("share")
    ).orderBy("playlist_id", "genre_name")


def customer_spend_rank(invoice: DataFrame) -> DataFrame:
    """Every buying customer ranked by USD spend (ties share a rank) with its rank share."""
    spend = (
        unique_invoices(invoice).where(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("customer_id"))
        .agg(_zero_sum("total").alias("total_usd"))
    )
    ranked = global_rank(spend, "total_usd")
    return ranked.select(
        "customer_id", "total_usd", F.col("rank_desc").cast("long").alias("spend_rank"),
        (F.col("rank_desc").cast("double") / F.col("group_rows").cast("double")).alias("top_share"),
    ).orderBy("spend_rank", "customer_id")


def invoice_value_by_year(invoice: DataFrame) -> DataFrame:
    """Distribution of invoice totals per calendar year."""
    inv = unique_invoices(invoice).where(F.col("invoicedate").isNotNull() & F.col("total").isNotNull()).select(
        F.year("invoicedate").alias("year"), "total"
    )
    return exact_describe(inv, "total", ["year"]).withColumn("year", F.col("year").cast("int")).orderBy("year")


def segment_mix_by_country(segments: DataFrame, shopper: DataFrame) -> DataFrame:
    """Labelled customers and their USD spend per home country and segment."""
    labelled = segments.where(F.col("spending_category").isNotNull())
    homes = shopper.select(F.col("customerid").alias("customer_id"), "country")
    return (
        labelled.join(homes, "customer_id")
        .groupBy("country", "spending_category")
        .agg(F.count(F.lit(1)).alias("customers"), money(F.sum("total_usd")).alias("total_usd"))
        .orderBy("country", "spending_category")
    )


# Approximate answers with stated error bounds ---------------------------------------------------

def approx_distinct_buyers_per_genre(fact_line: DataFrame, fact_invoice: DataFrame, dim_track: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct buying customers per genre name, estimated with mergeable HyperLogLog sketches.

    One sketch is built per track, then sketches are unioned per genre, so a hot track costs one
    sketch in the join to the catalogue. ``lg_k = 16`` gives a relative standard error near 0.4%.
    """
    buyers = fact_line.select("invoice_id", "track_id").join(
        fact_invoice.select("invoice_id", "customer_id").where(F.col("customer_id").isNotNull()), "invoice_id"
    )
    per_track = buyers.groupBy("track_id").agg(F.hll_sketch_agg("customer_id", lg_k).alias("_sk"))
    per_genre = (
        per_track.join(dim_track.select("track_id", "genre_name"), "track_id")
        .where(F.col("genre_name").isNotNull())
        .groupBy("genre_name")
        .agg(F.hll_union_agg("_sk", True).alias("_sk"))
    )
    return per_genre.select("genre_name", F.hll_sketch_estimate("_sk").cast("long").alias("approx_buyers")).orderBy("genre_name")


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_spend_quantiles(invoice: DataFrame, qs: Sequence[float] = APPROX_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles of USD spend per buying customer from a mergeable quantile summary; the rank
    error is at most n / accuracy."""
    spend = (
        unique_invoices(invoice).where(F.col("customerid").isNotNull())
        .groupBy("customerid").agg(_zero_sum("total").alias("spend"))
    )
    agg = spend.agg(F.percentile_approx("spend", list(qs), accuracy).alias("_v"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("spend"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), money("_z.spend").alias("spend")).orderBy("q")


def heavy_hitter_tracks(invoice_line: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all lines (once per line id), with their line counts.

    Counts are exact: a grouped count combines on the map side, so a track holding a large share
    of lines costs one partial row per task.
    """
    lines = unique_lines(invoice_line).where(F.col("trackid").isNotNull())
    # Stored once: the total is the sum of the per-track counts, so the lines are read one time.
    counts = materialize(lines.groupBy(F.col("trackid").alias("track_id")).agg(F.count(F.lit(1)).alias("approx_lines")), "track-line-counts")
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(share) * total).orderBy(F.col("approx_lines").desc(), "track_id")


def genre_share_by_year(fact_line_wide: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Each genre name's USD line revenue per calendar year and its share of that year's line
    revenue over all named genres (shares of a year add up to 1).

    Lines are summed per track and year first; the yearly totals come from the per-genre rows, a
    table bounded by genres times years.
    """
    per_track = (
        fact_line_wide.where(F.col("invoice_date").isNotNull())
        .groupBy("track_id", F.year("invoice_date").alias("year"))
        .agg(F.sum("total_line").alias("_s"))
    )
    per_genre = (
        per_track.join(dim_track.select("track_id", "genre_name"), "track_id")
        .where(F.col("genre_name").isNotNull())
        .groupBy("year", "genre_name")
        .agg(_zero_sum("_s").alias("revenue_usd"))
    )
    year_total = F.sum("revenue_usd").over(Window.partitionBy("year"))
    return per_genre.select(
        F.col("year").cast("int"), "genre_name", "revenue_usd",
        F.when(year_total != 0, F.col("revenue_usd").cast("double") / year_total.cast("double")).alias("share"),
    ).orderBy("year", F.col("revenue_usd").desc(), "genre_name")


def media_type_revenue(fact_line_wide: DataFrame, track: DataFrame) -> DataFrame:
    """Lines, units and USD line revenue per media type id and calendar year; lines whose track is
    unknown are left out. ``dashboards.track_catalogue`` has the names."""
    per_track = (
        fact_line_wide.where(F.col("invoice_date").isNotNull())
        .groupBy("track_id", F.year("invoice_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("total_line").alias("_s"))
    )
    media = track.select(F.col("trackid").alias("track_id"), F.col("mediatypeid").alias("media_type_id"))
    return (
        per_track.join(media, "track_id")
        .groupBy("media_type_id", "year")
        .agg(
            F.sum("_lines").cast("long").alias("lines"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
            _zero_sum("_s").alias("revenue_usd"),
        )
        .select("media_type_id", F.col("year").cast("int"), "lines", "units", "revenue_usd")
        .orderBy("media_type_id", "year")
    )


def customer_reactivation(invoice: DataFrame, gap_days: int = 365) -> DataFrame:
    """Customers coming back after more than ``gap_days`` without a purchase, per calendar year.

    A reactivation is a purchase day whose distance from the customer's previous purchase day is
    over ``gap_days``. Per year of the returning purchase: reactivated_customers (distinct
    customers), reactivations (returning days) and mean_gap_days. Gaps are taken between distinct
    purchase days, so each customer's window spans at most the calendar.
    """
    days = (
        unique_invoices(invoice).where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
        .select(F.col("customerid").alias("customer_id"), calendar_day("invoicedate").alias("day"))
        .distinct()
    )
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))))
    returns = gaps.where(F.col("_gap") > gap_days)
    return (
        returns.groupBy(F.year("day").alias("year"))
        .agg(
            F.count_distinct("customer_id").alias("reactivated_customers"),
            F.count(F.lit(1)).alias("reactivations"),
            F.avg(F.col("_gap").cast("double")).alias("mean_gap_days"),
        )
        .select(F.col("year").cast("int"), "reactivated_customers", "reactivations", "mean_gap_days")
        .orderBy("year")
    )


def rep_customer_retention(employee: DataFrame, shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per support employee and calendar year: buyers, how many of them buy again in the next year,
    and that share. The latest year of all invoices is left out, as its next year isn't known.

    Purchases are reduced to one row per customer and year before anything is joined.
    """
    years = invoice.where(F.col("invoicedate").isNotNull()).select(F.col("customerid").alias("customer_id"), F.year("invoicedate").alias("sales_year")).distinct()
    latest = years.agg(F.max("sales_year")).scalar()
    active = years.where(F.col("customer_id").isNotNull())
    after = F.lead("sales_year").over(Window.partitionBy("customer_id").orderBy("sales_year"))
    returned = active.withColumn("_again", (after == F.col("sales_year") + 1).cast("int")).where(F.col("sales_year") < latest)
    reps = shopper.select(F.col("customerid").alias("customer_id"), F.col("supportrepid").alias("employee_id"))
    served = reps.join(employee.select(F.col("employeeid").alias("employee_id")), "employee_id", "left_semi")
    counts = returned.join(served, "customer_id").groupBy("employee_id", "sales_year").agg(
        F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("_again"), F.lit(0)).cast("long").alias("retained_buyers")
    )
    return counts.select("employee_id", F.col("sales_year").cast("int"), "buyers", "retained_buyers", (F.col("retained_buyers") / F.col("buyers")).alias("retention_rate"))


def revenue_concentration(invoice: DataFrame, percents: Sequence[int] = (50, 80, 90)) -> DataFrame:
    """How few customers, and how few billing countries, bring in each percentage of all revenue.

    Members are counted per distinct revenue and dealt to tasks by revenue ranges, largest first.
    Running totals over the ranges tell each task how much the larger members bring in, so no task
    has all of them. Amounts are whole cents, so comparisons are exact.
    """
    whole = "decimal(38,0)"
    kinds = F.array(
        F.struct(F.lit("customer").alias("group_type"), F.col("customerid").cast("string").alias("member")),
        F.struct(F.lit("country").alias("group_type"), F.col("billingcountry").alias("member")),
    )
    members = unique_invoices(invoice).select("total", F.inline(kinds)).where(F.col("member").isNotNull())
    revenues = members.groupBy("group_type", "member").agg((_zero_sum("total") * 100).cast("decimal(20,0)").alias("cents"))
    counted = revenues.groupBy("group_type", "cents").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange(F.col("group_type"), F.col("cents").desc()).withColumn("part", F.spark_partition_id())
    stored = materialize(ranges.withColumn("amount", (F.col("cents") * F.col("n")).cast(whole)), "revenues")

    parts = stored.groupBy("group_type", "part").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    kind = Window.partitionBy("group_type")
    larger = kind.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "group_type", "part", F.sum("amount").over(kind).alias("revenue"), F.sum("n").over(kind).alias("members"),
        F.coalesce(F.sum("amount").over(larger), F.lit(0)).alias("amount_before"), F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("n_before"),
    )
    inside = Window.partitionBy("group_type", "part").orderBy(F.col("cents").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored.withColumns({"above": F.coalesce(F.sum("amount").over(inside), F.lit(0)), "ahead": F.coalesce(F.sum("n").over(inside), F.lit(0))})
    wanted = placed.join(parts, ["group_type", "part"]).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    missing = (F.col("revenue") * F.col("percent") - (F.col("amount_before") + F.col("above")) * 100).cast(whole)
    reached = wanted.withColumns({"missing": missing, "each": (F.col("cents") * 100).cast(whole)}).where("missing > 0 and each > 0 and missing <= each * n")
    found = reached.select("group_type", "percent", (F.col("n_before") + F.col("ahead") + F.expr("(missing + each - 1) div each")).alias("needed"))
    sizes = parts.select("group_type", "members").distinct().withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    needed = F.coalesce("needed", F.lit(0)).cast("long")
    return sizes.join(found, ["group_type", "percent"], "left").select(
        "group_type", "percent", "members", needed.alias("members_needed"), (needed / F.col("members")).alias("members_share")
    )

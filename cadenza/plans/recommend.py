"""Purchase history and a genre-popularity recommender.

For each customer's favourite genres, recommend the most popular tracks of the genre the customer
has not bought. Pairing every favourite genre with every track of the genre grows with customers
times catalogue. Instead: if a customer owns ``p`` tracks of a genre, its best three unowned tracks
lie within the genre's top ``p + 3`` by popularity. So each (customer, genre) expands only to the
ranks ``1 .. p + 3``, joined on (genre, rank), which is linear in the purchases and exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import money
from cadenza.operators.joins import join_counted
from cadenza.operators.ranking import ordered_positions
from cadenza.operators.windows import top_n_per_group
from cadenza.session import materialize

HISTORY_COLUMNS = [
    "customer_id", "invoice_id", "total_usd", "invoice_line_id", "track_id", "total_line",
    "track_name", "artist_name", "genre_name",
]


def purchase_history(dim_customer: DataFrame, fact_invoice: DataFrame, fact_line: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Customer, invoice, line and track in one row; customers and invoices with nothing beneath
    them keep one row with nulls.

    Customers without invoices are added by an anti-join rather than an outer join from the
    customer side, so a customer with a very large share of invoices goes through an inner join,
    whose skewed partitions adaptive execution can split.
    """
    customers = dim_customer.select("customer_id")
    invoices = fact_invoice.select("invoice_id", "customer_id", "total_usd").join(customers, "customer_id", "left_semi")
    lines = fact_line.select("invoice_id", "invoice_line_id", "track_id", "total_line")
    tracks = dim_track.select("track_id", "track_name", "artist_name", "genre_name")
    bought = invoices.join(lines, "invoice_id", "left").join(tracks, "track_id", "left")
    buyers = invoices.select("customer_id").distinct()
    idle = customers.join(buyers, "customer_id", "left_anti")
    return bought.select(*HISTORY_COLUMNS).unionByName(idle, allowMissingColumns=True).select(*HISTORY_COLUMNS)


def favorite_genres(history: DataFrame, n: int = 2, weight: str = "total_usd") -> DataFrame:
    """Each customer's ``n`` genres with the largest summed weight (ties by genre name)."""
    sums = history.where(F.col("genre_name").isNotNull()).groupBy("customer_id", "genre_name").agg(
        money(F.coalesce(F.sum(weight), F.lit(0))).alias("total_spent")
    )
    return top_n_per_group(sums, ["customer_id"], [F.col("total_spent").desc(), F.col("genre_name")], n).orderBy(
        "customer_id", F.col("total_spent").desc(), "genre_name"
    )


def track_popularity(history: DataFrame, weight: str = "total_usd") -> DataFrame:
    """Summed weight per sold track within its genre."""
    return (
        history.where(F.col("genre_name").isNotNull() & F.col("track_id").isNotNull() & F.col("track_name").isNotNull())
        .groupBy("genre_name", "track_id", "track_name")
        .agg(money(F.coalesce(F.sum(weight), F.lit(0))).alias("total_spent"))
    )


def purchases_by_track(dim_customer: DataFrame, fact_invoice: DataFrame, fact_line: DataFrame, dim_track: DataFrame,
                       weight: str = "total_usd") -> DataFrame:
    """Summed spend weight per (customer, genre name, track) over known customers' purchases of
    catalogued tracks with a genre name: the purchase history's rows collapsed, computed from the
    facts directly.

    Each line is joined to its invoice for the customer and the header total, and the weights are
    summed per (customer, track) before the catalogue join (partially on the map side), so a track
    bought very often costs one row per customer in that join. ``weight`` is ``total_usd`` (the
    header total once per line) or ``total_line``.
    """
    lines = fact_line.where(F.col("track_id").isNotNull()).select("invoice_id", "track_id", "total_line")
    invoices = fact_invoice.select("invoice_id", "customer_id", "total_usd").join(
        dim_customer.select("customer_id"), "customer_id", "left_semi"
    )
    per_customer_track = lines.join(invoices, "invoice_id").groupBy("customer_id", "track_id").agg(F.sum(weight).alias("_w"))
    tracks = dim_track.select("track_id", "track_name", "genre_name").where(F.col("genre_name").isNotNull())
    return per_customer_track.join(tracks, "track_id").select("customer_id", "genre_name", "track_id", "track_name", "_w")


def recommend_tracks(history: DataFrame, genres: int = 2, per_genre: int = 3, weight: str = "total_usd") -> DataFrame:
    """Up to ``per_genre`` most popular unbought tracks in each of a customer's ``genres``
    favourite genres; nothing for customers without purchases and no backfill across genres.

    The history is first collapsed to one row per (customer, genre, track) with the summed weight.
    """
    bought = (
        history.where(F.col("genre_name").isNotNull())
        .groupBy("customer_id", "genre_name", "track_id", "track_name")
        .agg(F.sum(weight).alias("_w"))
    )
    return recommend_from_purchases(bought, genres, per_genre)


def recommend_from_purchases(bought: DataFrame, genres: int = 2, per_genre: int = 3) -> DataFrame:
    """The recommender over purchases collapsed to (customer_id, genre_name, track_id, track_name,
    _w); favourites, popularity and ownership all derive from that table, stored once because it
    is read three times."""
    bought = materialize(bought, "purchases-by-track")
    fav_sums = bought.groupBy("customer_id", "genre_name").agg(
        # Rows are unique per (customer, genre, track), so a plain count is the distinct count.
        money(F.coalesce(F.sum("_w"), F.lit(0))).alias("customer_genre_spent"), F.count(F.lit(1)).alias("_owned")
    )
    favs = top_n_per_group(fav_sums, ["customer_id"], [F.col("customer_genre_spent").desc(), F.col("genre_name")], genres)
    popularity = (
        bought.where(F.col("track_name").isNotNull())
        .groupBy("genre_name", "track_id", "track_name")
        .agg(money(F.coalesce(F.sum("_w"), F.lit(0))).alias("total_spent"))
    )
    # A genre's tracks grow with the catalogue, so they are numbered without a window per genre.
    ranked = ordered_positions(popularity, ["genre_name"], "total_spent", "track_id", "_rank")
    owned = bought.select("customer_id", "track_id").distinct()
    expanded = favs.withColumn("_rank", F.explode(F.sequence(F.lit(1), F.col("_owned") + F.lit(per_genre)))).drop("_owned")
    # All fans of a genre ask for its first ranks, so these may hold most rows.
    place = F.struct("genre_name", "_rank")
    expanded = materialize(expanded.withColumn("_place", place).drop("_rank", "genre_name"), "wanted-ranks")
    asked = expanded.groupBy("_place").agg(F.count(F.lit(1)).alias("_asked"))
    ranked = materialize(ranked.withColumn("_place", place).join(asked, "_place"), "ranked-tracks")
    candidates = join_counted(expanded, ranked, "_place", "_asked", expanded.count()).join(owned, ["customer_id", "track_id"], "left_anti")
    picked = top_n_per_group(candidates, ["customer_id", "genre_name"], [F.col("_rank")], per_genre)
    return picked.select(
        "customer_id", "genre_name", "customer_genre_spent", "track_id", "track_name",
        F.col("total_spent").alias("track_genre_sales"),
    ).orderBy("customer_id", "genre_name", F.col("track_genre_sales").desc(), "track_id")


def recommendation_counts(recommendations: DataFrame) -> DataFrame:
    """Number of recommended tracks per customer."""
    return recommendations.groupBy("customer_id").agg(F.count(F.lit(1)).alias("recommendations_count")).orderBy("customer_id")


def recommendation_backtest(dim_customer: DataFrame, fact_invoice: DataFrame, fact_line: DataFrame, dim_track: DataFrame, cutoff: dt.date) -> DataFrame:
    """How many recommended tracks customers really bought, for both ways of weighting purchases.

    Recommendations are made as if only invoices dated before ``cutoff`` existed, and compared with the
    purchases from that day on. Customers without a later purchase are left out. The facts are read
    once for both methods and both periods. Columns: method, customers, recommendations, hits,
    customers_hit, precision, hit_rate; always two rows.
    """
    before = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    invoices = fact_invoice.where("invoice_date is not null").select("invoice_id", "customer_id", "total_usd", before.alias("_before"))
    invoices = invoices.join(dim_customer.select("customer_id"), "customer_id", "left_semi")
    lines = fact_line.where("track_id is not null").select("invoice_id", "track_id", "total_line")
    methods = {"header_total": "total_usd", "line_spend": "total_line"}
    bought = materialize(lines.join(invoices, "invoice_id").groupBy("customer_id", "track_id").agg(
        F.bool_or("_before").alias("_known"), F.bool_or(~F.col("_before")).alias("_later"),
        *(F.sum(F.when(F.col("_before"), F.col(c))).alias(method) for method, c in methods.items()),
    ), "purchases-by-period")
    later = bought.where("_later").select("customer_id", "track_id")
    tracks = dim_track.select("track_id", "track_name", "genre_name").where(F.col("genre_name").isNotNull())
    known = bought.where("_known").join(tracks, "track_id")
    out = None
    for method in methods:
        found = recommend_from_purchases(known.select("customer_id", "genre_name", "track_id", "track_name", F.col(method).alias("_w")))
        found = found.select("customer_id", "track_id").distinct().join(later.select("customer_id").distinct(), "customer_id", "left_semi")
        hits = found.join(later.withColumn("_hit", F.lit(1)), ["customer_id", "track_id"], "left")
        per_customer = hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("_hits"))
        row = per_customer.agg(
            F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("_n"), F.lit(0)).alias("recommendations"),
            F.coalesce(F.sum("_hits"), F.lit(0)).alias("hits"), F.count_if(F.col("_hits") > 0).alias("customers_hit"),
        ).select(F.lit(method).alias("method"), "*")
        out = row if out is None else out.unionByName(row)
    return out.withColumns({
        "precision": F.try_divide(F.col("hits").cast("double"), F.col("recommendations")),
        "hit_rate": F.try_divide(F.col("customers_hit").cast("double"), F.col("customers")),
    })

"""Approximate answers stay within their stated error bounds on the test tables."""

import math
import os

from pyspark.sql import functions as F

from cadenza import jobs


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_distinct_buyers_per_genre(spark, sf001).collect()}
    w = jobs.Lazy(spark, sf001)
    exact = (
        w.fact_invoice_line.join(w.fact_invoice.select("invoice_id", "customer_id"), "invoice_id")
        .join(w.dim_track.select("track_id", "genre_name"), "track_id")
        .where("genre_name is not null and customer_id is not null")
        .groupBy("genre_name").agg(F.count_distinct("customer_id").alias("n"))
    )
    want = {r[0]: r[1] for r in exact.collect()}
    assert set(got) == set(want)
    for g, n in want.items():
        assert abs(got[g] - n) <= max(0.05 * n, 1), (g, got[g], n)


def test_spend_quantiles_rank_error(spark, sf001):
    inv = spark.read.parquet(os.path.join(sf001, "invoice.parquet")).dropDuplicates(["invoiceid"])
    spends = sorted(
        r[0] for r in inv.where("customerid is not null").groupBy("customerid")
        .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("s")).select("s").collect()
    )
    n = len(spends)
    for r in jobs.approx_spend_quantiles(spark, sf001).collect():
        target = math.ceil(r["q"] * n)
        ok = [i + 1 for i, s in enumerate(spends) if s == r["spend"]]
        assert any(abs(i - target) <= 0.001 * n + 1 for i in ok), (r["q"], r["spend"])


def test_heavy_hitters_complete_and_exact(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "invoice_line.parquet")).dropDuplicates(["invoicelineid"]).where("trackid is not null")
    total = lines.count()
    counts = {r[0]: r[1] for r in lines.groupBy("trackid").count().collect()}
    got = {r[0]: r[1] for r in jobs.heavy_hitter_tracks(spark, sf001).collect()}
    assert set(got) == {t for t, c in counts.items() if c >= 0.01 * total}
    assert all(got[t] == counts[t] for t in got)

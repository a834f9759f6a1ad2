"""Learned jobs: held-out accuracy for the recommender, invariants for the segments, and the
quarantine split, which have no reference SQL."""

import os
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import quality


def test_spend_segments_cover_buyers_in_spend_order(spark, sf001):
    seg = jobs.learned_spend_segments(spark, sf001)
    w = jobs.Lazy(spark, sf001)
    buyers = w.fact_invoice.where("customer_id is not null").select("customer_id").distinct().count()
    assert seg.count() == buyers == seg.select("customer_id").distinct().count()
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg(F.col("total_usd").cast("double"))).orderBy("segment").collect()]
    assert means == sorted(means)
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_quarantine_splits_every_distinct_line_once(spark, odd):
    read = lambda t: spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
    accepted, rejected = quality.split_invoice_lines(read("invoice_line"), read("invoice"), read("track"))
    distinct = read("invoice_line").select("invoicelineid").distinct().count()
    a = accepted.select("invoicelineid")
    r = rejected.select("invoicelineid")
    assert a.count() + r.count() == distinct
    assert a.join(r, "invoicelineid").count() == 0
    assert {x[0] for x in rejected.select("reason").distinct().collect()} <= {"no_invoice", "no_track", "bad_quantity"}


def test_backtest_equals_counting_by_hand(spark, sf001):
    import datetime as dt

    from cadenza import jobs
    from cadenza.plans import recommend

    w = jobs.Lazy(spark, sf001)
    cutoff = "invoice_date < '2023-01-01'"
    got = {r.method: tuple(r[1:]) for r in jobs.recommendation_backtest(spark, sf001).collect()}
    known = w.invoice_usd.where(cutoff)
    later = w.line_usd.join(w.invoice_usd.where("invoice_date >= '2023-01-01'"), "invoice_id").select("customer_id", "track_id").distinct().collect()
    later = {(c, t) for c, t in later if c is not None and t is not None}
    for method, weight in (("header_total", "total_usd"), ("line_spend", "total_line")):
        bought = recommend.purchases_by_track(w.dim_customer, known, w.line_usd, w.dim_track, weight)
        pairs = {(r.customer_id, r.track_id) for r in recommend.recommend_from_purchases(bought).collect()}
        pairs = {p for p in pairs if p[0] in {c for c, _ in later}}
        people, hits = {c for c, _ in pairs}, pairs & later
        lucky = {c for c, _ in hits}
        assert got[method] == (len(people), len(pairs), len(hits), len(lucky), len(hits) / len(pairs), len(lucky) / len(people))
    empty = recommend.recommendation_backtest(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track, dt.date(2040, 1, 1))
    assert sorted(map(tuple, empty.collect())) == [(m, 0, 0, 0, 0, None, None) for m in ("header_total", "line_spend")]

"""Physical plans avoid Cartesian products and row-at-a-time Python, and prune scan columns."""

import pytest

from cadenza import jobs

JOBS = [
    "country_genre_mix", "customer_behavior_by_country", "employee_sales_growth", "genre_revenue_growth",
    "track_sales_buckets", "playlist_size_extremes", "recommend_tracks", "spending_summary", "customer_spend_rank",
    "staging_integrity_report", "top_tracks_per_genre", "repeat_purchase_gaps", "track_copurchase_pairs",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.monthly_revenue(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoice.parquet" in line]
    assert scans
    for s in scans:
        assert "billingaddress" not in s and "customerid" not in s and "billingcountry" not in s

"""Generic operators against brute-force answers on small, awkward inputs."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd

from cadenza.operators.asof import rate_calendar, resolve_days
from cadenza.operators.hierarchy import ancestor_pairs, reporting_depth
from cadenza.operators.stats import exact_describe, exact_quantiles, pearson


def _values(seed=3, n=300):
    rnd = random.Random(seed)
    out = [(i, rnd.choice([None] + list(range(20))), rnd.choice(["a", "b", "c"])) for i in range(n)]
    return out


def _brute_ranks(vals):
    """SQL RANK both ways, null larger than every number."""
    big = float("inf")
    keyed = [big if v is None else v for v in vals]
    desc = {k: 1 + sum(1 for o in keyed if o > k) for k in set(keyed)}
    asc = {k: 1 + sum(1 for o in keyed if o < k) for k in set(keyed)}
    return desc, asc


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rnd.choice(["x", "y"], 200), "v": rnd.integers(0, 50, 200)})
    df = spark.createDataFrame(pdf)
    got = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], ["g"]).collect()}
    for g, sub in pdf.groupby("g"):
        want = tuple(np.percentile(sub["v"], [25, 50, 75]))
        assert np.allclose(got[g], want)


def test_describe_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_describe(df, "v").first()
    assert (r["count"], r["min"], r["max"]) == (4, 1.0, 10.0)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)
    assert abs(r["std"] - np.std([1, 2, 3, 10], ddof=1)) < 1e-9
    one = exact_describe(spark.createDataFrame([(5.0,)], "v double"), "v").first()
    assert one["std"] is None and one["p50"] == 5.0


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 6.0), (1, 7.0)], "x int, y double")
    assert pearson(df, "x", "y").first()["correlation"] is None
    df2 = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.5)], "x int, y double")
    assert abs(pearson(df2, "x", "y").first()["correlation"] - np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1]) < 1e-12


def test_rate_in_force_falls_back_to_latest_publication(spark):
    fri, mon = dt.date(2024, 1, 5), dt.date(2024, 1, 8)
    rates = spark.createDataFrame(
        [(fri, "USD", "ILS", Decimal("3.5")), (fri, "USD", "ILS", Decimal("3.5")), (mon, "USD", "ILS", Decimal("3.6")),
         (mon, "USD", "EUR", Decimal("0.9"))],
        "rate_date date, base string, quote string, rate decimal(12,6)",
    )
    days = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 1),), (dt.date(2024, 3, 1),), (None,)], "d date")
    got = sorted(
        (r["d"], r["quote"], r["rate_date"], r["rate"]) for r in resolve_days(days, "d", rate_calendar(rates)).collect()
    )
    assert got == [
        (dt.date(2024, 1, 7), "ILS", fri, Decimal("3.500000")),
        (dt.date(2024, 3, 1), "EUR", mon, Decimal("0.900000")),
        (dt.date(2024, 3, 1), "ILS", mon, Decimal("3.600000")),
    ]


def test_reporting_depth_chain_loop_and_dangling(spark):
    # 1 is the top; 2 and 3 hang below; 4 names a manager who does not exist; 5 and 6 form a loop
    # with 7 below it.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)]
    df = spark.createDataFrame(rows, "employeeid long, reportsto long")
    got = sorted(tuple(r) for r in reporting_depth(df, "employeeid", "reportsto").collect())
    assert got == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0), (5, None, None), (6, None, None), (7, None, None)]


def test_ancestor_pairs_with_loop(spark):
    rows = [(1, None), (2, 1), (3, 2), (5, 6), (6, 5)]
    df = spark.createDataFrame(rows, "employeeid long, reportsto long")
    got = sorted(tuple(r) for r in ancestor_pairs(df, "employeeid", "reportsto").collect())
    assert got == [(2, 1), (3, 1), (3, 2), (5, 5), (5, 6), (6, 5), (6, 6)]


def test_release_deletes_only_noted_tables(spark):
    from cadenza.session import materialize, noted_tables, release

    kept, paths = materialize(spark.range(3)), []
    with noted_tables(paths):
        gone = materialize(spark.range(5))
    folder = Path(gone.inputFiles()[0].removeprefix("file://")).parent
    assert len(paths) == 1 and folder.exists()
    release(spark, paths)
    assert not folder.exists() and not paths and kept.count() == 3

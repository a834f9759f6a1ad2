"""Analyses on tiny hand-built warehouse tables that reach their edge cases."""

import datetime as dt
from decimal import Decimal as D


from cadenza.plans import insights, recommend, reports

INV = "invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_country string, total_usd decimal(18,2), total_ils decimal(18,2)"


def test_track_sales_buckets_counts_lines(spark):
    counts = {1: 0, 2: 1, 3: 5, 4: 6, 5: 10, 6: 11}
    tracks = spark.createDataFrame([(t,) for t in counts], "track_id long")
    lines = spark.createDataFrame([(t,) for t, n in counts.items() for _ in range(n)] + [(99,), (None,)], "track_id long")
    got = {r[0]: r[1] for r in reports.track_sales_buckets(tracks, lines).collect()}
    assert got == {"0": 1, "1-5": 2, "6-10": 2, ">10": 1}


def test_country_rankings_null_total_ranks_first(spark):
    rows = [(i, None, None, c, D(t) if t else None, None) for i, (c, t) in enumerate(
        [("A", "70"), ("B", "60"), ("C", "50"), ("D", "40"), ("E", "30"), ("F", "20"), ("G", "10"), ("N", None)])]
    inv = spark.createDataFrame(rows, INV)
    got = {r["country"]: r["country_group"] for r in reports.country_sales_rankings(inv).collect()}
    assert got["N"] == "Top 5"
    assert sum(1 for g in got.values() if g == "Top 5") == 5
    assert got["C"] == "Top 5" and got["E"] == "Bottom 5" and got["G"] == "Bottom 5"
    assert len(got) == 8


def test_customer_behavior_pools_single_countries(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C"), (5, None)], "customer_id long, country string")
    inv = spark.createDataFrame([(10, 1, None, None, D("3.00"), None), (11, 3, None, None, D("1.00"), None)], INV)
    got = {r[0]: tuple(r[1:]) for r in reports.customer_behavior_by_country(customers, inv).collect()}
    assert got == {"A": (2, D("0.50"), D("1.50")), "Other": (2, D("0.50"), D("0.50"))}


def test_employee_growth_uses_previous_year_with_sales(spark):
    emp = spark.createDataFrame([(1, "Ann", "Lee", 5)], "employee_id long, first_name string, last_name string, years_employed int")
    cust = spark.createDataFrame([(7, 1)], "customer_id long, support_rep_id long")
    sales = [(2019, "100"), (2021, "150"), (2022, "0"), (2023, "10")]
    inv = spark.createDataFrame([(i, 7, dt.datetime(y, 6, 1), "X", D(v), None) for i, (y, v) in enumerate(sales)], INV)
    rows = reports.employee_sales_growth(emp, cust, inv).collect()
    assert [r["percent_growth"] for r in rows] == [None, D("50.00"), D("-100.00"), None]
    assert [r["previous_sales_year"] for r in rows] == [2018, 2020, 2021, 2022]
    assert [r["previous_year_sales_usd"] for r in rows] == [None, D("100.00"), D("150.00"), D("0.00")]


HIST = "customer_id long, invoice_id long, total_usd decimal(18,2), invoice_line_id long, track_id long, total_line decimal(38,2), track_name string, artist_name string, genre_name string"


def test_favorite_genre_weights(spark):
    # Invoice 1 (total 3) has three genre-A lines of 1; invoice 2 (total 5) one genre-B line of 5.
    rows = [(1, 1, D("3"), n, n, D("1"), f"t{n}", "x", "A") for n in (1, 2, 3)] + [(1, 2, D("5"), 4, 4, D("5"), "t4", "x", "B")]
    hist = spark.createDataFrame(rows, HIST)
    header = [(r["genre_name"], r["total_spent"]) for r in recommend.favorite_genres(hist).collect()]
    line = [(r["genre_name"], r["total_spent"]) for r in recommend.favorite_genres(hist, weight="total_line").collect()]
    assert header == [("A", D("9.00")), ("B", D("5.00"))]
    assert line == [("B", D("5.00")), ("A", D("3.00"))]


def test_recommendations_skip_owned_genre(spark):
    # Customer 1 owns every sold track of genre A, so A gives nothing; B offers tracks 21 and 22.
    rows = [
        (1, 1, D("10"), 1, 11, D("1"), "a1", "x", "A"),
        (1, 1, D("10"), 2, 12, D("1"), "a2", "x", "A"),
        (1, 2, D("4"), 3, 21, D("1"), "b1", "x", "B"),
        (2, 3, D("9"), 4, 22, D("1"), "b2", "x", "B"),
        (2, 3, D("9"), 5, 11, D("1"), "a1", "x", "A"),
        (3, None, None, None, None, None, None, None, None),
    ]
    recs = recommend.recommend_tracks(spark.createDataFrame(rows, HIST)).collect()
    got = sorted((r["customer_id"], r["genre_name"], r["track_id"]) for r in recs)
    assert got == [(1, "B", 22), (2, "A", 12), (2, "B", 21)]


def test_segment_summary_keeps_empty_segments(spark):
    inv = spark.createDataFrame([(1, 1, None, None, D("5"), None), (2, 2, None, None, D("10.01"), None), (3, 3, None, None, D("-1"), None)], INV)
    seg = insights.customer_segments(inv)
    got = [tuple(r) for r in insights.segment_summary(seg).collect()]
    assert got == [("Low", 1, D("5.00"), 5.0), ("Medium", 1, D("10.01"), 10.01), ("High", 0, D("0.00"), None), ("VIP", 0, D("0.00"), None)]


def test_monthly_pivot_null_vs_zero(spark):
    inv = spark.createDataFrame([
        (1, 1, dt.datetime(2016, 1, 3), "X", D("2"), None),
        (2, 1, dt.datetime(2017, 2, 3), "X", D("2"), D("7")),
    ], INV)
    wide = {r["month"]: r for r in insights.monthly_revenue_pivot(insights.monthly_revenue(inv), "total_ils").collect()}
    assert wide[1]["2016"] == D("0.00") and wide[1]["2017"] is None
    assert wide[2]["2017"] == D("7.00") and wide[2]["2016"] is None


def test_recommender_from_facts_equals_recommender_from_history(spark, sf001):
    from cadenza import jobs

    w = jobs.Lazy(spark, sf001)
    history = recommend.purchase_history(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track)
    for weight in ("total_usd", "total_line"):
        direct = recommend.recommend_from_purchases(recommend.purchases_by_track(w.dim_customer, w.invoice_usd, w.line_usd, w.dim_track, weight))
        via_history = recommend.recommend_tracks(history, weight=weight)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_history.collect()))


def test_playlist_extremes_keep_ties(spark):
    sizes = {1: 3, 2: 3, 3: 1, 4: 2, 5: 1}
    members = spark.createDataFrame([(p, t) for p, n in sizes.items() for t in range(n)], "playlist_id long, track_id long")
    got = [tuple(r) for r in reports.playlist_size_extremes(members).collect()]
    mean = D("2.00")
    assert got == [(1, 3, 1, 4, mean), (2, 3, 1, 4, mean), (3, 1, 4, 1, mean), (5, 1, 4, 1, mean)]


def test_genre_growth_over_gaps_and_unknown_dates(spark):
    tracks = spark.createDataFrame([(1, 7, "Dub"), (2, 7, "Dub")], "track_id long, genre_id long, genre_name string")
    lines = [(1, 2018, "40"), (2, 2018, "10"), (1, 2021, "75"), (1, None, "15"), (9, 2018, "99")]
    wide = spark.createDataFrame([(t, y and dt.datetime(y, 2, 1), D(v)) for t, y, v in lines], "track_id long, invoice_date timestamp_ntz, total_ils decimal(38,2)")
    got = [tuple(r)[2:] for r in reports.genre_revenue_growth(wide, tracks).collect()]
    assert got == [
        (2018, D("50.00"), 2017, None, None),
        (2021, D("75.00"), 2020, D("50.00"), D("50.00")),
        (None, D("15.00"), None, D("75.00"), D("-80.00")),
    ]


def test_country_genre_mix_shares_and_ranks(spark):
    ranks = spark.createDataFrame([("Peru", D("200"), "Top 5"), (None, D("9"), "Bottom 5")], "country string, total_sales_usd decimal(38,2), country_group string")
    inv = spark.createDataFrame([(1, "Peru"), (2, "Peru"), (3, None), (4, "Chad")], "invoice_id long, billing_country string")
    lines = spark.createDataFrame([(1, 1, D("30")), (2, 2, D("30")), (2, 3, D("80")), (2, 9, D("5")), (3, 1, D("7")), (4, 1, D("7"))], "invoice_id long, track_id long, total_line decimal(38,2)")
    tracks = spark.createDataFrame([(1, "Dub"), (2, "Folk"), (3, None)], "track_id long, genre_name string")
    got = [tuple(r)[2:] for r in reports.country_genre_mix(ranks, inv, lines, tracks).collect()]
    assert got == [
        (None, D("80.00"), D("200.00"), D("40.00"), 1),
        ("Dub", D("30.00"), D("200.00"), D("15.00"), 2),
        ("Folk", D("30.00"), D("200.00"), D("15.00"), 2),
    ]


def test_self_managed_employee_is_a_loop(spark):
    from cadenza.operators.hierarchy import reporting_depth

    staff = spark.createDataFrame([(1, None), (2, 1), (5, 5), (6, 5), (7, 99)], "id long, boss long")
    got = {r.id: (r.top_id, r.depth) for r in reporting_depth(staff, "id", "boss").collect()}
    assert got == {1: (1, 0), 2: (1, 1), 5: (None, None), 6: (None, None), 7: (7, 0)}


def test_ranking_view_equals_the_job(spark, odd):
    from cadenza import jobs

    job = sorted(map(str, jobs.country_sales_rankings(spark, odd).collect()))
    assert job == sorted(map(str, spark.table("dwh.v_country_sales_rankings").collect()))


def test_invoice_lines_are_shuffled_once_before_the_header_join(spark, sf001):
    from cadenza import jobs

    plan = jobs.Lazy(spark, sf001).line_usd._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(invoiceid") == 2 and plan.count("Exchange hashpartitioning") == 2


def test_retention_counts_only_the_next_year(spark):
    from cadenza.plans import analytics

    staff = spark.createDataFrame([(1,), (2,)], "employeeid long")
    shoppers = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, None), (14, 9)], "customerid long, supportrepid long")
    years = [(10, 2019), (10, 2019), (10, 2020), (11, 2019), (11, 2021), (12, 2021), (13, 2019), (14, 2019), (None, 2022), (10, None)]
    invoices = spark.createDataFrame([(i, c, y and dt.datetime(y, 5, 1)) for i, (c, y) in enumerate(years)], "invoiceid long, customerid long, invoicedate timestamp_ntz")
    got = sorted(map(tuple, analytics.rep_customer_retention(staff, shoppers, invoices).collect()))
    assert got == [(1, 2019, 2, 1, 0.5), (1, 2020, 1, 0, 0.0), (1, 2021, 2, 0, 0.0)]


def test_concentration_counts_the_largest_members(spark):
    from cadenza.plans import analytics

    rows = [(1, 1, "A", D(50)), (1, 1, "A", D(50)), (2, 2, "A", D(20)), (3, 3, "B", D(20)), (4, 4, None, D(20)), (5, 5, "C", D(-10)), (6, None, "C", None)]
    invoices = spark.createDataFrame(rows, "invoiceid long, customerid long, billingcountry string, total decimal(10,2)")
    got = {(r.group_type, r.percent): (r.members, r.members_needed) for r in analytics.revenue_concentration(invoices).collect()}
    assert got == {
        ("customer", 50): (5, 1), ("customer", 80): (5, 3), ("customer", 90): (5, 3),
        ("country", 50): (3, 1), ("country", 80): (3, 1), ("country", 90): (3, 2),
    }


def test_budget_return_keeps_departments_without_sales(spark):
    from cadenza.plans.staff import department_budget_return

    budgets = spark.createDataFrame([(1, "Field", 8), (2, "Desk", 0), (3, "Lab", 5)], "department_id long, department_name string, budget long")
    staff = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "employeeid long, departmentid long")
    shoppers = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 4)], "customerid long, supportrepid long")
    rows = [(1, 10, D(1)), (1, 10, D(1)), (2, 10, None), (3, 11, D(7)), (4, 12, D(9)), (5, 13, D(9)), (6, None, D(9))]
    invoices = spark.createDataFrame(rows, "invoiceid long, customerid long, total decimal(10,2)")
    got = sorted(map(tuple, department_budget_return(budgets, staff, shoppers, invoices).collect()))
    assert got == [(1, "Field", 8, 2, D(1), D("0.13")), (2, "Desk", 0, 1, D(7), None), (3, "Lab", 5, 0, D(0), D(0))]

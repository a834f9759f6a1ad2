"""Column expressions on small hand-made values, including the awkward ones."""

import datetime as dt
from decimal import Decimal


from cadenza.functions import (
    completed_years, duration_mm_ss, duration_seconds, email_domain, growth_percent, right_closed_label,
    round_div, times_rate, word_capitalize,
)


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_word_capitalize(spark):
    values = ["o'neil", "jean-luc", "ÉMILE", "3RD", "  ana  mira ", "", None, "mcDONALD's"]
    got = [r[0] for r in one_col(spark, values, "string").select(word_capitalize("v")).collect()]
    assert got == ["O'Neil", "Jean-Luc", "Émile", "3rd", "  Ana  Mira ", "", None, "Mcdonald'S"]


def test_email_domain(spark):
    values = ["a@example.com", "abc", "a@b@c", None, "X@Upper.COM"]
    got = [r[0] for r in one_col(spark, values, "string").select(email_domain("v")).collect()]
    assert got == ["example.com", "", "b", None, "Upper.COM"]


def test_durations(spark):
    df = one_col(spark, [343719, 3725999, None, 999], "int")
    got = [tuple(r) for r in df.select(duration_seconds("v"), duration_mm_ss("v")).collect()]
    assert got == [(343, "05:43"), (3725, "02:05"), (None, None), (0, "00:00")]


def test_completed_years_on_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 10, 30),)], "h timestamp_ntz")
    got = df.select(
        completed_years("h", dt.date(2021, 2, 28)),
        completed_years("h", dt.date(2021, 3, 1)),
        completed_years("h", dt.date(2024, 2, 29)),
        completed_years("h", dt.date(2024, 2, 28)),
    ).first()
    assert tuple(got) == (0, 1, 4, 3)


def test_round_div_rounds_once_half_away_from_zero(spark):
    rows = [(Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("3")), (Decimal("-2"), Decimal("3")),
            (Decimal("2.01"), Decimal("2")), (Decimal("-2.01"), Decimal("2")), (Decimal("5"), Decimal("0")),
            (None, Decimal("1"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(round_div("n", "d")).collect()]
    assert got == [Decimal("0.33"), Decimal("0.67"), Decimal("-0.67"), Decimal("1.01"), Decimal("-1.01"), None, None]


def test_growth_percent(spark):
    rows = [(Decimal("150"), Decimal("100")), (Decimal("0"), Decimal("150")), (Decimal("10"), Decimal("0")), (Decimal("5"), None)]
    df = spark.createDataFrame(rows, "now decimal(38,2), prev decimal(38,2)")
    got = [r[0] for r in df.select(growth_percent("now", "prev")).collect()]
    assert got == [Decimal("50.00"), Decimal("-100.00"), None, None]


def test_times_rate(spark):
    df = spark.createDataFrame([(Decimal("1.98"), Decimal("3.5")), (Decimal("0.99"), Decimal("3.5")), (None, Decimal("3.5"))],
                               "a decimal(18,2), r decimal(12,6)")
    got = [r[0] for r in df.select(times_rate("a", "r", "decimal(18,2)")).collect()]
    assert got == [Decimal("6.93"), Decimal("3.47"), None]


def test_right_closed_bins(spark):
    values = [Decimal(x) if x is not None else None for x in ["-1", "0", "10", "10.01", "20", "30", "30.01", None]]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    got = [r[0] for r in df.select(right_closed_label("v", (0, 10, 20, 30, float("inf")), ("Low", "Medium", "High", "VIP"))).collect()]
    assert got == [None, "Low", "Low", "Medium", "Medium", "High", "VIP", None]

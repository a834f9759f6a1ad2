"""Raw budget files in their three layouts, and the remote rate fetch's failure rules."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cadenza.plans import ingest
from cadenza.sources import raw_files
from cadenza.sources.rate_service import TransportError, fetch_rates, load_missing_rates


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def raw(tmp_path):
    # Small department files made up for the test, with CRLF line ends and no final newline.
    d = str(tmp_path)
    deps = _write(d, "departments.txt", "department_id-department_name\r\n4-Archive\r\n6-Pressing Plant\r\n9-Touring")
    lines = _write(d, "budget.txt", "\r\n".join([
        '{"sub_dep_id":31, "sub_dep_name":"tape vault", "department_id":4, "budget":710}',
        '{"sub_dep_id":32, "sub_dep_name":"scanning", "department_id":4, "budget":45}',
        '{"sub_dep_id":31, "sub_dep_name":"lacquer", "department_id":6, "budget":8200}',
        '{"sub_dep_id":77, "sub_dep_name":"closed", "department_id":5, "budget":12}',
    ]))
    cols = _write(d, "budget2.txt", '{\r\n "sub_dep_id":{"0":51,"1":52},\r\n "sub_dep_name":{"0":"buses","1":"stage crew"},\r\n'
                  ' "department_id":{"0":9,"1":9},\r\n "budget":{"0":640}\r\n}')
    return deps, lines, cols


def test_three_layouts_and_budget_totals(spark, raw):
    deps, lines, cols = raw
    d = raw_files.read_delimited(spark, deps)
    l = raw_files.read_json_lines(spark, lines)
    c = raw_files.read_column_json(spark, cols)
    assert sorted(tuple(r) for r in c.collect()) == [(51, "buses", 9, 640), (52, "stage crew", 9, None)]
    got = [tuple(r) for r in ingest.department_budget(d, l, c).collect()]
    assert got == [(4, "Archive", 755), (6, "Pressing Plant", 8200), (9, "Touring", 640)]
    named = {(r.sub_dep_id, r.department_id): r.department_name for r in ingest.typed_budget_rows(d, l, c).collect()}
    assert named[32, 4] == "Archive" and named[77, 5] is None and len(named) == 6


def test_malformed_delimited_row_fails(spark, tmp_path):
    bad = _write(str(tmp_path), "bad.txt", "department_id-department_name\r\n4-Archive\r\n6-Pressing-Plant")
    for columns in (["department_id"], ["department_id", "department_name"]):
        with pytest.raises((Py4JJavaError, PySparkException)):
            raw_files.read_delimited(spark, bad).select(columns).collect()


def test_fetch_pauses_after_each_call(spark, tmp_path):
    log = tmp_path / "pauses"

    def note(seconds):
        with open(log, "a") as f:
            f.write(f"{seconds}\n")

    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "d date")
    fetch_rates(days, "d", FlakyService(), pause_seconds=0.5, sleep=note).collect()
    assert log.read_text().split() == ["0.5"] * 3


class FlakyService:
    """Made-up rate service for the test: fails on the 2nd, answers otherwise."""

    def __init__(self, malformed=False):
        self.malformed = malformed

    def __call__(self, day, base, quote):
        if day.day == 2:
            raise TransportError("unreachable")
        if self.malformed:
            return {"date": day.isoformat(), "base": base, "rates": {}}
        return {"date": day.isoformat(), "base": base, "rates": {quote: 3.25}}


def test_fetch_skips_failed_days(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3, 3)] + [(None,)], "d date")
    got = sorted(tuple(r) for r in fetch_rates(days, "d", FlakyService(), pause_seconds=0).collect())
    assert got == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 1), "USD", "ILS", Decimal("3.250000")),
        (dt.date(2024, 1, 3), dt.date(2024, 1, 3), "USD", "ILS", Decimal("3.250000")),
    ]


def test_load_asks_only_for_missing_days(spark, tmp_path):
    log = tmp_path / "asked"

    class Service:
        """Made-up rate service for the test: notes each request and has no answer for some days."""

        def __init__(self, failing):
            self.failing = failing

        def __call__(self, day, base, quote):
            with open(log, "a") as f:
                f.write(f"{day.day} ")
            if day.day in self.failing:
                raise TransportError("unreachable")
            return {"date": day.isoformat(), "base": base, "rates": {quote: 3.25}}

    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3, 3)] + [(None,)], "d date")
    for failing, asked, stored in (({2}, {1, 2, 3}, 2), (set(), {2}, 3), (set(), set(), 3)):
        log.write_text("")
        assert load_missing_rates(days, "d", Service(failing), "rates_test.rates", pause_seconds=0).count() == stored
        got = log.read_text().split()
        assert sorted(got) == sorted(map(str, asked))


def test_fetch_fails_on_malformed_answer(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    with pytest.raises(Exception) as err:
        fetch_rates(days, "d", FlakyService(malformed=True), pause_seconds=0).collect()
    assert "MalformedAnswer" in str(err.value) or "lacks" in str(err.value)


def test_parse_stored_rate_documents(spark):
    from cadenza.sources.rate_service import parse_rate_documents

    # Stored answers made up for the test: one good, one failed request (null).
    rows = [(dt.date(2024, 1, 6), '{"date": "2024-01-05", "base": "USD", "rates": {"ILS": 3.612345}}'), (dt.date(2024, 1, 7), None)]
    df = spark.createDataFrame(rows, "d date, doc string")
    got = [tuple(r) for r in parse_rate_documents(df, "d", "doc").collect()]
    assert got == [(dt.date(2024, 1, 6), dt.date(2024, 1, 5), "USD", "ILS", Decimal("3.612345"))]
    bad = spark.createDataFrame([(dt.date(2024, 1, 8), '{"date": "2024-01-08", "base": "USD", "rates": {}}')], "d date, doc string")
    with pytest.raises(Exception):
        parse_rate_documents(bad, "d", "doc").collect()

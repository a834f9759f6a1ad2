"""Customer history and identities on hand-built records."""

import datetime as dt
import os

import pytest

from cadenza.plans import customers

SHOPPER = "customerid long, firstname string, lastname string, postalcode string, email string"
DAYS = [dt.date(2020 + i, 1, 1) for i in range(4)]


def _delivery(spark, rows):
    """Customers (id, city, support employee); all other columns are null."""
    schema = "customer_id long, address string, city string, state string, country string, postal_code string, support_rep_id long"
    return spark.createDataFrame([(i, None, city, None, None, None, rep) for i, city, rep in rows], schema)


def _history(spark, table):
    got = customers.customer_history(spark.table(table)).collect()
    return sorted(((r.customer_id, r.city, r.valid_from.year, r.valid_to and r.valid_to.year, r.is_current) for r in got), key=str)


def test_versions_over_four_deliveries(spark):
    table = "history_test.versions"
    customers.start_customer_history(_delivery(spark, [(1, "A", None), (2, "B", 5), (3, "C", None)]), DAYS[0], table)
    second = _delivery(spark, [(1, "A", None), (2, "B", 6), (4, None, None)])
    expected = [(1, "A", 2020, None, True), (2, "B", 2020, 2021, False), (2, "B", 2021, None, True), (3, "C", 2020, 2021, False), (4, None, 2021, None, True)]
    for _ in range(2):  # a repeated merge changes nothing
        customers.merge_customer_history(second, DAYS[1], table)
        assert _history(spark, table) == expected
    customers.merge_customer_history(_delivery(spark, [(1, "a", None), (2, "B", 6), (3, "C", None), (4, None, None)]), DAYS[2], table)
    expected[0:1] = [(1, "A", 2020, 2022, False), (1, "a", 2022, None, True)]
    expected.append((3, "C", 2022, None, True))
    assert _history(spark, table) == sorted(expected, key=str)
    for late, day in ((second, DAYS[1]), (second.limit(0), DAYS[3])):
        with pytest.raises(ValueError):
            customers.merge_customer_history(late, day, table)


def test_merge_leaves_older_versions_alone_and_resumes(spark, monkeypatch):
    table = "history_test.resumed"
    customers.start_customer_history(_delivery(spark, [(1, "A", None), (2, "B", None)]), DAYS[0], table)
    customers.merge_customer_history(_delivery(spark, [(1, "X", None), (2, "B", None)]), DAYS[1], table)
    files = {f for f in spark.table(table).where("valid_to is not null").inputFiles()}
    third, write, calls = _delivery(spark, [(1, "X", None), (2, "Y", None)]), customers.replace_partitions, []

    def stopped(df, name):
        if calls:
            raise RuntimeError("stopped between the steps")
        calls.append(write(df, name))

    monkeypatch.setattr(customers, "replace_partitions", stopped)
    with pytest.raises(RuntimeError):
        customers.merge_customer_history(third, DAYS[2], table)
    monkeypatch.setattr(customers, "replace_partitions", write)
    customers.merge_customer_history(third, DAYS[2], table)
    assert _history(spark, table) == [
        (1, "A", 2020, 2021, False), (1, "X", 2021, None, True), (2, "B", 2020, 2022, False), (2, "Y", 2022, None, True)]
    assert files <= set(spark.table(table).inputFiles())


def test_identities_link_over_several_values(spark):
    rows = [
        (1, "Ann", "Lee", "10", "ann@x"), (5, " ann", "LEE ", "10", None), (4, "Ann", "Lee", "11", "ANN@x "),
        (9, "Bo", "Ray", "1", "5@y"), (7, "Bo", "Ray", "1", "five@y"), (3, "Cy", "Ray", "2", "five@Y"),
        (20, None, "Lee", "10", "none"), (21, None, "Lee", "10", "none"), (22, "", "Lee", "10", ""), (23, "", "Lee", "10", ""),
        (30, "é", "a b", "1", "@"), (31, "e", "a b", "1", "@"), (32, "é", "a  b", "1", None),
    ]
    rows += [(i, f"n{i}", "z", None, "shared@z") for i in range(100, 400)]
    got = {r[0]: (r[1], r[2]) for r in customers.customer_identity_resolution(spark.createDataFrame(rows, SHOPPER)).collect()}
    expected = {1: (1, 3), 5: (1, 3), 4: (1, 3), 9: (3, 3), 7: (3, 3), 3: (3, 3), 30: (30, 2), 31: (30, 2)}
    expected |= {i: (i, 1) for i in (20, 21, 22, 23, 32)} | {i: (100, 300) for i in range(100, 400)}
    assert got == expected


def test_identities_of_the_staging_table(spark, odd):
    shopper = spark.read.parquet(os.path.join(odd, "shopper.parquet"))
    rows = [(r.customerid, *((v or "").strip(" ").lower() for v in (r.firstname, r.lastname, r.postalcode, r.email))) for r in shopper.collect()]
    root = {r[0]: r[0] for r in rows}
    while True:
        first = {}
        for i, a, b, c, mail in rows:
            for key in ((mail,) if "@" in mail else None, (a, b, c) if a and b and c else None):
                if key:
                    first[key] = min(first.get(key, root[i]), root[i])
        new = {i: min([root[i]] + [first[k] for k in ((mail,), (a, b, c)) if k in first]) for i, a, b, c, mail in rows}
        if new == root:
            break
        root = new
    got = customers.customer_identity_resolution(shopper).collect()
    assert {r.customer_id: r.person_id for r in got} == root
    assert all(r.records == sum(p == r.person_id for p in root.values()) for r in got)

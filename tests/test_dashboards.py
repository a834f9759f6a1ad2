"""Subtotals against plain sums, and the share of files that searches of the lookup table open."""

import datetime as dt
import glob
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

from cadenza import jobs
from cadenza.operators import spread


def test_cube_scans_the_lines_once(spark, odd):
    plan = jobs.revenue_cube(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("invoicelineid#") and plan.count("Relation [invoicelineid") == 1


def test_searches_of_the_lookup_table_open_few_files(spark, sf001):
    stored = jobs.sales_lookup_table(spark, sf001)
    rows = [tuple(r) for r in stored.collect()]
    assert sorted(rows, key=str) == sorted((tuple(r) for r in jobs.Lazy(spark, sf001).sales_lines.select(*stored.columns).collect()), key=str)
    folders = {os.path.dirname(f.removeprefix("file://").removeprefix("file:")) for f in stored.inputFiles()}
    files = [pq.ParquetFile(f).metadata for folder in folders for f in glob.glob(f"{folder}/*.parquet")]
    assert len(files) >= 64
    for column in ("customer_id", "invoice_date", "track_id"):
        at = stored.columns.index(column)
        ranges = []
        for meta in files:
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            ranges.append((min(s.min for s in stats if s.has_min_max), max(s.max for s in stats if s.has_min_max)))
        values = {r[at] for r in rows} - {None}
        if column == "invoice_date":
            ranges = [(a.date(), b.date()) for a, b in ranges]
            values = {v.date() for v in values}
        opened = sum(sum(a <= v <= b for a, b in ranges) for v in values) / len(values)
        assert opened <= 0.5 * len(files), column


def test_similar_artists_equal_comparing_all(spark, odd):
    w = jobs.Lazy(spark, odd)
    artist = {r.track_id: r.artist_id for r in w.dim_track.collect()}
    buyer = {r.invoice_id: r.customer_id for r in w.invoice_usd.collect()}
    buyers = defaultdict(set)
    for r in w.line_usd.collect():
        if r.track_id in artist and buyer[r.invoice_id] is not None:
            buyers[artist[r.track_id]].add(buyer[r.invoice_id])
    expected = set()
    for a in buyers:
        pairs = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in buyers if a != b and len(buyers[a] & buyers[b]) >= 2]
        expected |= {(a, b, i, len(buyers[a] & buyers[b]), -s) for i, (s, b) in enumerate(sorted(pairs)[:10], 1)}
    assert expected and set(map(tuple, jobs.similar_artists(spark, odd).collect())) == expected


def test_cube_deals_customers_by_the_number_of_lines(spark, monkeypatch, odd):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 8)
    lines = jobs.Lazy(spark, odd).stg.invoice_line.count()
    plan = jobs.revenue_cube(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"RepartitionByExpression \[customer_id#\d+L?\], {lines}\b", plan)

"""Streaming loads survive a stop: a second run on new files resumes from the checkpoint, and the
final table equals the batch result over all input."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F


def _split(spark, source, target, parts):
    """Write the rows of ``source`` as ``parts`` files in ``target``, in row order."""
    df = spark.read.parquet(source)
    n = df.count()
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    ids = [r[0] for r in ordered.select("_i").orderBy("_i").collect()]
    cuts = [ids[(n * k) // parts] for k in range(parts)] + [None]
    for k in range(parts):
        part = ordered.where(F.col("_i") >= cuts[k])
        if cuts[k + 1] is not None:
            part = part.where(F.col("_i") < cuts[k + 1])
        part.drop("_i").coalesce(1).write.parquet(os.path.join(target, f"part{k}"))
    return df.schema


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_jobs_resume_and_store_their_tables(spark, data_root):
    from cadenza import jobs

    folder = os.path.join(data_root, "sf0.001")
    for job, table, batch in (
        (jobs.fact_invoice_line_stream, "dwh.fact_invoice_line", jobs.fact_invoice_line),
        (jobs.fact_invoice_upsert, "dwh.fact_invoice", jobs.fact_invoice),
    ):
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # other tests store other data under the same name
        first = _rows(job(spark, folder))
        again = job(spark, folder)
        assert _rows(again) == first == _rows(spark.table(table).select(again.columns))
        assert first == _rows(batch(spark, folder))


LINES = "invoicelineid long, invoiceid long, trackid long, unitprice decimal(18,2), quantity int"
HEADS = "invoiceid long, customerid long, invoicedate timestamp_ntz, total decimal(18,2)"

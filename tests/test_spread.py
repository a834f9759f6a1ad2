from pyspark.sql import functions as F

from cadenza.operators import spread
from cadenza.sources.staging import unique_invoices, unique_lines


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    invoice = spark.range(5000).select(F.col("id").alias("invoiceid"), F.lit(1).alias("total"))
    lines = invoice.select("invoiceid", F.col("invoiceid").alias("invoicelineid"))
    for table, unique in ((invoice, unique_invoices), (lines, unique_lines)):
        rows = unique(table.union(table.where("invoiceid < 10"))).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in rows) == 5000
        assert max(r["count"] for r in rows) < 200

"""Staging tables as the loaders deliver them, plus their de-duplicated forms.

Staging data arrives with exact copies of some rows (re-sent invoices and lines, rates published
twice). Copies agree on every column, so de-duplicating on the business key keeps the data whole
while making every later join safe from row multiplication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.spread import task_count

STAGING_TABLES = (
    "genre", "mediatype", "artist", "album", "track", "playlist", "playlist_track", "employee", "shopper",
    "invoice", "invoice_line", "fx_rate", "department", "budget_feed",
)


class Staging:
    """Lazy access to the staging tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def identity(self, name: str) -> str:
        """Names the delivery that a table's file holds: path, size and time of change. A folder of files
        grows by new files and keeps its identity."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, f"{name}.parquet"))
        status = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getFileStatus(path)
        return f"{path}" if status.isDirectory() else f"{path}:{status.getLen()}:{status.getModificationTime()}"

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAGING_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def invoices(self) -> DataFrame:
        """Invoice headers, once per invoiceid."""
        return unique_invoices(self.table("invoice"))

    def invoice_lines(self) -> DataFrame:
        """Invoice lines, once per invoicelineid."""
        return unique_lines(self.table("invoice_line"))

    def rates(self) -> DataFrame:
        """Published rates, once per (base, quote, rate_date)."""
        return unique_rates(self.table("fx_rate"))


def unique_invoices(invoice: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per invoiceid. Rows sharing an invoiceid are identical copies.

    Copies are rare, so a map-side partial de-duplication would hash every row for almost no
    reduction; the rows are hash-partitioned by invoiceid first and de-duplicated after the shuffle.
    Later joins on the invoice key reuse this partitioning. Its number of ``tasks`` follows the
    number of rows; give that of the lines where both are joined.
    """
    return invoice.repartition(tasks or task_count(invoice), "invoiceid").dropDuplicates(["invoiceid"])


def unique_lines(invoice_line: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per invoicelineid. Rows sharing an invoicelineid are identical copies, so they also
    share their invoiceid. Partitioning by that serves both the de-duplication and the join to the
    invoice headers that usually follows."""
    return invoice_line.repartition(tasks or task_count(invoice_line), "invoiceid").dropDuplicates(["invoiceid", "invoicelineid"])


def unique_rates(fx_rate: DataFrame) -> DataFrame:
    """One row per (base, quote, rate_date). Rows sharing these are identical copies."""
    return fx_rate.dropDuplicates(["base", "quote", "rate_date"])

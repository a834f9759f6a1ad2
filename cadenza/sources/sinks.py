"""Catalog sinks: replace a table whole, lay it out for the reads it serves, define views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import materialize


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, Sequence[str]] | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as table ``name``, replacing its old contents, and return the stored table.

    ``partition_by`` lays the table out in folders for partition pruning; ``bucket_by`` (count,
    columns) hash-clusters rows so joins on those columns need no shuffle; ``sort_by`` orders rows
    within each bucket.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])

    def writer():
        w = df.write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if bucket_by:
            w = w.bucketBy(bucket_by[0], *bucket_by[1])
            if sort_by:
                w = w.sortBy(*sort_by)
        return w

    try:
        writer().saveAsTable(name)
    except PySparkException as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        # The catalog does not know the table, but its default folder holds files from elsewhere
        # (for example an earlier session with a non-persistent catalog). Those files are not
        # ours to remove, so the table gets one fixed folder beside them, replaced each time.
        writer().option("path", f"{_default_location(spark, name)}-current").saveAsTable(name)
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str) -> None:
    """Replace those partitions of table ``name`` that ``df`` has rows for; all others stay untouched.

    ``df`` must not read the table itself."""
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def _one_of(column: str, values: Sequence) -> Column:
    """Whether the column holds one of the values, null among them."""
    return F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(None in values))


def sync_partitions(df: DataFrame, name: str, column: str) -> list:
    """Make table ``name`` equal to ``df``, rewriting only the partitions of ``column`` that differ.

    Partitions are compared by their number of rows and by the sum of the rows' hashes, which doesn't
    depend on their order. ``df`` may read the table itself. Returns the values whose partitions
    were written or dropped; a table that doesn't exist is created whole.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        replace_table(df, name, partition_by=[column])
        return [r[0] for r in spark.table(name).select(column).distinct().collect()]
    columns = spark.table(name).columns

    def digests(rows: DataFrame) -> dict:
        code = F.xxhash64(*(F.struct(F.col(c), F.col(c).isNull()) for c in columns)).cast("decimal(38,0)")
        return {r[0]: tuple(r[1:]) for r in rows.groupBy(column).agg(F.count(F.lit(1)), F.sum(code)).collect()}

    new, old = digests(df), digests(spark.table(name))
    changed = [v for v in new if new[v] != old.get(v)]
    if changed:
        replace_partitions(materialize(df.where(_one_of(column, changed)), "changed-partitions"), name)
    gone = [v for v in old if v not in new]
    for value in gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column} = {'NULL' if value is None else f"'{value}'"})")
    return changed + gone


def append_missing(rows: DataFrame, name: str, key: str) -> None:
    """Add those rows to table ``name`` whose key it lacks; a table that doesn't exist is created."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        replace_table(rows, name)
        return
    stored = spark.table(name)
    new = materialize(rows.join(stored.select(key), key, "left_anti").select(*stored.columns), "new-rows")
    if not new.isEmpty():
        new.write.insertInto(name)


def _default_location(spark: SparkSession, name: str) -> str:
    db, _, table = name.rpartition(".")
    rows = spark.sql(f"DESCRIBE NAMESPACE {db or 'default'}").collect()
    location = next(r[1] for r in rows if r[0].lower() == "location")
    return f"{location.rstrip('/')}/{table}"


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a stored view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def drop_objects(spark: SparkSession, views: Sequence[str] = (), tables: Sequence[str] = ()) -> None:
    for v in views:
        spark.sql(f"DROP VIEW IF EXISTS {v}")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {t}")

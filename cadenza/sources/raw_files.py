"""Readers for the raw department files, with declared schemas.

Three layouts arrive: hyphen-separated text with a header (department names), JSON Lines (one
budget row per line) and column-oriented JSON (one document ``{column: {row label: value}}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEPARTMENT_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

BUDGET_SCHEMA = T.StructType([
    T.StructField("sub_dep_id", T.LongType()),
    T.StructField("sub_dep_name", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("budget", T.LongType()),
])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = DEPARTMENT_SCHEMA, sep: str = "-") -> DataFrame:
    """Separator-delimited text with a header row. A malformed row fails the read instead of being
    silently cut short, whichever columns are used: rows are always parsed whole."""
    return spark.read.schema(schema).option("columnPruning", False).csv(path, sep=sep, header=True, mode="FAILFAST")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = BUDGET_SCHEMA) -> DataFrame:
    """One JSON object per line."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_column_json(spark: SparkSession, path: str, schema: T.StructType = BUDGET_SCHEMA) -> DataFrame:
    """Column-oriented JSON documents ``{column: {row label: value}}`` turned into rows.

    Each file is one document, so files are the unit of parallelism. Row labels are local to a
    document: the labels of all columns are unioned within the document and each column looked
    up by label, so a column missing a label gives null for that row.
    """
    doc_schema = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields])
    docs = spark.read.schema(doc_schema).json(path, multiLine=True, mode="FAILFAST")
    labels = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(f.name), F.array().cast("array<string>")) for f in schema.fields])))
    rows = docs.select("*", F.explode(labels).alias("_label"))
    return rows.select(*[F.try_element_at(F.col(f.name), F.col("_label")).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Customers over time and across records: versions of their address, records of one person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.components import components
from cadenza.operators.joins import join_counted
from cadenza.session import materialize
from cadenza.sources.sinks import replace_partitions, replace_table, sync_partitions

VERSIONED = ["address", "city", "state", "country", "postal_code", "support_rep_id"]
HISTORY_COLUMNS = ["customer_id", *VERSIONED, "valid_from", "valid_to", "is_current"]


def customer_versions(shopper: DataFrame) -> DataFrame:
    """The versioned columns of a delivery of customers."""
    renamed = {"customerid": "customer_id", "postalcode": "postal_code", "supportrepid": "support_rep_id"}
    return shopper.withColumnsRenamed(renamed).select("customer_id", *VERSIONED)


def start_customer_history(delivery: DataFrame, delivered: dt.date, table: str) -> DataFrame:
    """Store a first delivery as the history of its customers, replacing an older table."""
    first = delivery.select("customer_id", *VERSIONED, F.lit(delivered).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return replace_table(first, table, partition_by=["valid_to"])


def merge_customer_history(delivery: DataFrame, delivered: dt.date, table: str) -> DataFrame:
    """Merge a full delivery of customers (customer_id and the versioned columns) into the stored history.

    A version lasts while each delivery brings the customer with equal columns. Versions that the delivery
    changes or lacks end on its date, and changed and new customers start one. Deliveries come in
    the order of their dates; a second one of the same date corrects the versions that began on it.

    The table has a folder for each end date, and one for all current versions. Only the latter is read and
    replaced, so a merge costs the same however long the history is. Ended versions are stored
    first: a merge that was stopped between the two steps finds them again when it is repeated, and a
    repeated merge changes nothing. A delivery without customers is refused, as it would end all versions.
    """
    spark = delivery.sparkSession
    if delivery.isEmpty():
        raise ValueError("the delivery holds no customers")
    stored = spark.table(table)
    fresh = delivery.select("customer_id", *VERSIONED, F.lit(delivered).alias("valid_from"))
    current = stored.where("valid_to is null").select(*fresh.columns)
    latest = current.agg(F.max("valid_from")).first()[0]
    if latest and latest > delivered:
        raise ValueError(f"{table} already holds a delivery of {latest}, later than {delivered}")
    new, old = fresh.alias("new"), current.alias("old")
    same = F.lit(True)
    for column in VERSIONED:
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    found = F.when(F.col("old.customer_id").isNull(), "new").when(F.col("new.customer_id").isNull(), "gone").when(same, "same").otherwise("changed")
    both = new.join(old, F.col("new.customer_id") == F.col("old.customer_id"), "full")
    both = materialize(both.select(F.struct("new.*").alias("new"), F.struct("old.*").alias("old"), found.alias("found")), "history-merge")
    if both.where("found <> 'same'").isEmpty():
        return stored
    ended = both.where(F.col("found").isin("gone", "changed") & (F.col("old.valid_from") < F.lit(delivered))).select("old.*")
    if not ended.isEmpty():
        earlier = stored.where(F.col("valid_to") == F.lit(delivered)).select(*fresh.columns).join(ended, "customer_id", "left_anti")
        replace_partitions(materialize(ended.unionByName(earlier).withColumn("valid_to", F.lit(delivered)), "history-merge"), table)
    kept = both.where("found <> 'gone'").select(F.when(F.col("found") == "same", F.col("old")).otherwise(F.col("new")).alias("row"))
    replace_partitions(kept.select("row.*").withColumn("valid_to", F.lit(None).cast("date")), table)
    return spark.table(table)


def customer_history(table: DataFrame) -> DataFrame:
    """All versions of the stored history, with a flag for those that last."""
    return table.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


KEPT_AFTER_ERASURE = ["customer_id", "country", "support_rep_id"]
BILLING_ADDRESS = ["billing_address", "billing_city", "billing_state", "billing_postal_code"]


def erase_customers(requests: DataFrame, database: str) -> DataFrame:
    """Erase personal data of the customers in ``requests`` (customer_id) from the stored warehouse.

    In ``dim_customer`` only their id, country and support employee stay; in ``fact_invoice``, stored in year
    folders, their billing addresses go. Amounts, days and countries stay, and so do all reports on
    them. Files that held erased data are replaced, others aren't touched. Repeating it changes nothing. Returns the
    stored customers.
    """
    asked = materialize(requests.select("customer_id").where("customer_id is not null").distinct().withColumn("_asked", F.lit(True)), "erasure-requests")

    def without(table: str, columns: list[str]) -> DataFrame:
        rows = requests.sparkSession.table(f"{database}.{table}")
        erased = {c: F.when(F.col("_asked").isNull(), F.col(c)) for c in columns}
        return rows.join(asked, "customer_id", "left").withColumns(erased).select(rows.columns)

    sync_partitions(without("fact_invoice", BILLING_ADDRESS), f"{database}.fact_invoice", "invoice_year")
    people = requests.sparkSession.table(f"{database}.dim_customer")
    erased = without("dim_customer", [c for c in people.columns if c not in KEPT_AFTER_ERASURE])
    if not people.exceptAll(erased).isEmpty():
        replace_table(materialize(erased, "kept-customers"), f"{database}.dim_customer")
    return requests.sparkSession.table(f"{database}.dim_customer")


def customer_identity_resolution(shopper: DataFrame) -> DataFrame:
    """The smallest customer id among the records of one person, and how many records there are.

    Records belong together if they share an email address, or first name, last name and postal code,
    directly or over others. Case and outer spaces don't count; null and empty values match nothing.

    All records with one value are linked to the first of them, so a value shared by very many records
    gives one link each.
    """

    def plain(column: str):
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    email, name = plain("email"), [plain(c) for c in ("firstname", "lastname", "postalcode")]
    none = F.lit(None).cast("string")
    values = F.array(
        F.when(email.contains("@"), F.struct(email.alias("a"), none.alias("b"), none.alias("c"))),
        F.when(name[0].isNotNull() & name[1].isNotNull() & name[2].isNotNull(), F.struct(*(c.alias(x) for c, x in zip(name, "abc")))),
    )
    ids = shopper.select(F.col("customerid").alias("customer_id"), F.explode(values).alias("shared")).where("shared is not null")
    # Two values are equal if their texts in JSON are, which also tells the two kinds apart.
    ids = materialize(ids.select("customer_id", F.to_json("shared").alias("shared")), "shared-values")
    firsts = ids.groupBy("shared").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    total = ids.count()
    links = join_counted(ids, materialize(firsts, "shared-values"), "shared", "n", total).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    persons = materialize(components(links), "persons")
    sizes = materialize(persons.groupBy("root").agg(F.count(F.lit(1)).alias("records")), "persons")
    known = join_counted(persons, sizes, "root", "records", total)
    customers = shopper.select(F.col("customerid").alias("customer_id"))
    return customers.join(known, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"), F.coalesce("records", F.lit(1)).cast("long").alias("records")
    )

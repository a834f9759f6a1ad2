"""Data quality checks on staging before the warehouse build.

Each table is read once: its rows are de-duplicated on the business key, left-joined to the key
sets they reference, and every check becomes a conditional count in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGRITY_CHECKS = (
    "line_without_invoice", "line_unknown_track", "line_bad_quantity", "invoice_unknown_customer",
    "invoice_null_date", "invoice_repeated", "line_repeated", "shopper_unknown_rep", "track_unknown_album",
    "track_unknown_genre", "album_unknown_artist", "employee_unknown_manager", "employee_unknown_department",
    "playlist_unknown_track",
)


def _keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Distinct non-null key values, with a marker column that is non-null after a left join."""
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(f"{alias}_hit", F.lit(True))


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into (check_name, bad_rows) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.select(F.expr(f"stack({len(names)}, {pairs}) as (check_name, bad_rows)"))


def staging_integrity_report(invoice_line: DataFrame, invoice: DataFrame, shopper: DataFrame, employee: DataFrame,
                             track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame,
                             playlist_track: DataFrame, department: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows (a repeated identical row counts once)."""
    line_copies = invoice_line.groupBy("invoicelineid").agg(
        F.first("invoiceid").alias("invoiceid"), F.first("trackid").alias("trackid"),
        F.first("quantity").alias("quantity"), F.count(F.lit(1)).alias("_copies"),
    )
    lines = (
        line_copies.join(_keys(invoice, "invoiceid", "_inv"), F.col("invoiceid") == F.col("_inv"), "left")
        .join(_keys(track, "trackid", "_trk"), F.col("trackid") == F.col("_trk"), "left")
        .agg(
            _count_if(F.col("_inv_hit").isNull()).alias("line_without_invoice"),
            _count_if(F.col("_trk_hit").isNull()).alias("line_unknown_track"),
            _count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("line_bad_quantity"),
            F.sum(F.col("_copies") - 1).cast("long").alias("line_repeated"),
        )
    )
    inv_copies = invoice.groupBy("invoiceid").agg(
        F.first("customerid").alias("customerid"), F.first("invoicedate").alias("invoicedate"), F.count(F.lit(1)).alias("_copies")
    )
    invoices = inv_copies.join(_keys(shopper, "customerid", "_cus"), F.col("customerid") == F.col("_cus"), "left").agg(
        _count_if(F.col("_cus_hit").isNull()).alias("invoice_unknown_customer"),
        _count_if(F.col("invoicedate").isNull()).alias("invoice_null_date"),
        F.sum(F.col("_copies") - 1).cast("long").alias("invoice_repeated"),
    )
    emp_keys = _keys(employee, "employeeid", "_emp")
    shoppers = shopper.join(emp_keys, F.col("supportrepid") == F.col("_emp"), "left").agg(
        _count_if(F.col("supportrepid").isNotNull() & F.col("_emp_hit").isNull()).alias("shopper_unknown_rep")
    )
    tracks = (
        track.join(_keys(album, "albumid", "_alb"), F.col("albumid") == F.col("_alb"), "left")
        .join(_keys(genre, "genreid", "_gen"), F.col("genreid") == F.col("_gen"), "left")
        .agg(
            _count_if(F.col("_alb_hit").isNull()).alias("track_unknown_album"),
            _count_if(F.col("_gen_hit").isNull()).alias("track_unknown_genre"),
        )
    )
    albums = album.join(_keys(artist, "artistid", "_art"), F.col("artistid") == F.col("_art"), "left").agg(
        _count_if(F.col("_art_hit").isNull()).alias("album_unknown_artist")
    )
    employees = (
        employee.join(emp_keys, F.col("reportsto") == F.col("_emp"), "left")
        .join(_keys(department, "department_id", "_dep"), F.col("departmentid") == F.col("_dep"), "left")
        .agg(
            _count_if(F.col("reportsto").isNotNull() & F.col("_emp_hit").isNull()).alias("employee_unknown_manager"),
            _count_if(F.col("departmentid").isNotNull() & F.col("_dep_hit").isNull()).alias("employee_unknown_department"),
        )
    )
    playlists = playlist_track.distinct().join(_keys(track, "trackid", "_trk"), F.col("trackid") == F.col("_trk"), "left").agg(
        _count_if(F.col("_trk_hit").isNull()).alias("playlist_unknown_track")
    )
    parts = [
        _stack(lines, ["line_without_invoice", "line_unknown_track", "line_bad_quantity", "line_repeated"]),
        _stack(invoices, ["invoice_unknown_customer", "invoice_null_date", "invoice_repeated"]),
        _stack(shoppers, ["shopper_unknown_rep"]),
        _stack(tracks, ["track_unknown_album", "track_unknown_genre"]),
        _stack(albums, ["album_unknown_artist"]),
        _stack(employees, ["employee_unknown_manager", "employee_unknown_department"]),
        _stack(playlists, ["playlist_unknown_track"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))


LINE_REJECT_REASONS = ("no_invoice", "no_track", "bad_quantity")


def classify_lines(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct invoice lines with ``reason``: the first failing check, or null when loadable."""
    lines = invoice_line.dropDuplicates(["invoicelineid"])
    checked = lines.join(_keys(invoice, "invoiceid", "_inv"), F.col("invoiceid") == F.col("_inv"), "left").join(
        _keys(track, "trackid", "_trk"), F.col("trackid") == F.col("_trk"), "left"
    )
    reason = (
        F.when(F.col("_inv_hit").isNull(), F.lit("no_invoice"))
        .when(F.col("_trk_hit").isNull(), F.lit("no_track"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
    )
    return checked.select(*invoice_line.columns, reason.alias("reason"))


def split_invoice_lines(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines as stored, rejected lines with their reason)."""
    classified = classify_lines(invoice_line, invoice, track)
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull())
    return accepted, rejected

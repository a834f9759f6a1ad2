"""File layout for searches by any one of several columns.

Parquet files carry the least and the largest value of each column, so a search skips files whose range
lacks the value. Sorting by one column makes these ranges narrow for that column alone. Here each column
is cut into ranges of about equally many rows, and the bits of the range numbers are interleaved: rows
with near codes lie near each other in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _range_number(column: Column, bounds: list) -> Column:
    """How many of the rising ``bounds`` the value reaches, by halving; 0 for null."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def interleaved_code(df: DataFrame, columns: dict[str, Column], bits: int) -> Column:
    """One number for each row from ``bits`` bits of each column's range number, highest bits first.

    Columns must be numbers. Their bounds are approximate quantiles, found in one pass; only these reach
    the driver. A value that holds many rows may take several bounds, which count once.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*(F.percentile_approx(c, shares, 10_000).alias(name) for name, c in columns.items())).first()
    numbers = [_range_number(c, sorted(set(found[name] or []))) for name, c in columns.items()]
    code = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for number in numbers:
            code = F.shiftleft(code, 1).bitwiseOR(F.shiftright(number, bit).bitwiseAND(1))
    return code


def clustered(df: DataFrame, columns: dict[str, Column], files: int, tiebreak: str) -> DataFrame:
    """``df`` in ``files`` partitions such that each holds narrow ranges of all given columns.

    Rows of one code may go to several partitions, in order of ``tiebreak``, so a frequent value doesn't
    make a large file.
    """
    # Two bits more than the files can tell apart, so that files end between ranges.
    bits = min(8, -(-(files - 1).bit_length() // len(columns)) + 2)
    coded = df.withColumn("_code", interleaved_code(df, columns, bits))
    return coded.repartitionByRange(files, "_code", tiebreak).sortWithinPartitions("_code", tiebreak).drop("_code")

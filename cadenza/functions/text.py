"""Text expressions, evaluated inside the JVM so they stay in whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters or decimal digits in any script, or a run of anything else.
_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
_WORD_START = r"^[\p{L}\p{Nd}]"


def word_capitalize(col: Column | str) -> Column:
    """Capitalize each word: every maximal run of letters and digits gets its first character
    upper-cased and the rest lower-cased; all other characters, spaces included, stay as they are.

    ``o'kelmor`` gives ``O'Kelmor``, ``ana-mira`` gives ``Ana-Mira``, ``3RD`` gives ``3rd``.
    Spark's ``initcap`` only splits on spaces, so the string is cut into runs and rejoined.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def email_domain(col: Column | str) -> Column:
    """Text after the first '@' up to the next '@' or the end; '' without '@'; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit("@"), F.lit(2))

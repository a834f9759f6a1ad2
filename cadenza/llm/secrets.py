"""Secrets in texts: known patterns, and strings whose characters look random.

Everything is built from Spark's own functions, so texts never leave the JVM.

Beside the patterns, strings of 20 characters and more are candidates. What the allow list matches is
cut out of them. A window slides over each part that is left while the counts of its characters, and
from them its Shannon entropy, are updated by the character that enters and the one that leaves. The
candidate is reported if a window reaches the entropy set for the part's class of characters. Time
grows with a string's length, whatever it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character class, its pattern, and the least entropy in bits per character; the first class that fits
# counts. A window of 20 random characters has about 3.4 bits if hexadecimal, 4.0 if letters of both
# cases, and 4.0 in the last class. Digits have 3.3 at most, so plain numbers are never reported.
# Paths and names are words and numbers in a row: no letter follows a digit, no capital a small letter.
CLASSES = (
    ("digits", r"^[0-9]+$", 3.4),
    ("hexadecimal", r"^[0-9a-fA-F]+$", 3.0),
    ("letters", r"^[A-Za-z]+$", 3.9),
    ("path", r"^(?!.*(?:[0-9][A-Za-z]|[a-z][A-Z]))", 4.25),
    ("any", r"", 3.7),
)
# Random-looking strings that are no secrets: UUIDs, dates and times, runs of the alphabet or digits,
# and words that mark an example.
ALLOWED = "|".join((
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])",
    r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-][0-9-]+Z?)?(?![0-9])",
    r"(?i:abcdefgh|01234567|12345678|example|sample|placeholder)",
))
# A text without any of these has neither kind of secret, and is done after one look.
_HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{20}"


def find(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches from left to right: start, end (exclusive, in code points) and the matched string.

    The pattern cuts the text into gaps and matches; their lengths add up to the positions. Matches
    whose group is shorter than ``least`` take their place but aren't returned.
    """
    p = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, p, F.lit(0)).alias("hit"), F.regexp_extract_all(text, p, F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start: bigint, end: bigint, hit: string>>)").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state.at + F.length(part.gap)
        end = begin + F.coalesce(F.length(part.hit), F.lit(0))
        match = F.struct(begin.alias("start"), end.alias("end"), part.hit.alias("hit"))
        found = F.when(F.length(part.value) >= max(least, 1), F.array_append(state.found, match)).otherwise(state.found)
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(parts, start, step, lambda state: state.found)


def top_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy of any window (up to 31 characters), in bits per character.

    With counts c, entropy is log2(n) - sum(c log2 c) / n. The sum changes by two terms at a step.
    The characters are those of CANDIDATE. Their counts take 5 bits each, 12 to a number.
    """
    first, last = ord("+"), ord("z")
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def unit(code: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), code % 12 * 5)

    def step(state: Column, x: Column) -> Column:
        def count(code: Column) -> Column:
            return F.call_function("shiftright", F.get(state.counts, F.floor(code / 12).cast("int")), code % 12 * 5).bitwiseAND(F.lit(31).cast("long")).cast("int")

        def place(n: Column, k: Column) -> Column:
            entering = F.when(F.floor(x.entering / 12) == k, unit(x.entering)).otherwise(F.lit(0).cast("long"))
            leaving = F.when(F.floor(x.leaving / 12) == k, unit(x.leaving)).otherwise(F.lit(0).cast("long"))
            return n + entering - leaving

        gone = count(x.leaving)
        stays = count(x.entering) - F.when(x.entering == x.leaving, 1).otherwise(0)
        total = state.total - F.coalesce(F.get(terms, gone) - F.get(terms, gone - 1), F.lit(0.0)) + F.get(terms, stays + 1) - F.get(terms, stays)
        least = F.when(x.i >= window - 1, F.least(state.least, total)).otherwise(state.least)
        return F.struct(F.transform(state.counts, place).alias("counts"), total.alias("total"), least.alias("least"))

    def steps(codes: Column) -> Column:
        return F.transform(codes, lambda c, i: F.struct(i.alias("i"), c.alias("entering"), F.get(codes, i - window).alias("leaving")))

    zeros = F.array_repeat(F.lit(0).cast("long"), (last - first) // 12 + 1)
    start = F.struct(zeros.alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - first)
    # As an array of one element, the codes are computed once for all steps.
    moves = F.transform(F.array(codes), steps)[0]
    return F.log2(F.lit(float(window))) - F.aggregate(moves, start, step, lambda s: s.least) / window


def looks_random(string: Column) -> Column:
    """Whether a window that the allow list doesn't touch reaches the entropy of its part's class."""

    def reaches(part: Column) -> Column:
        limit = F.lit(None).cast("double")
        for _, pattern, least in reversed(CLASSES):
            limit = F.when(part.rlike(pattern), least).otherwise(limit)
        return (F.length(part) >= WINDOW) & (top_entropy(part) >= limit)

    return F.exists(F.split(F.regexp_replace(string, ALLOWED, " "), " "), reaches)


def scan(docs: DataFrame) -> DataFrame:
    """Add secrets: an array of (start, order, kind, end) by start, then kind, for each text.

    Kinds are those of PATTERNS, then ``random`` for strings found by their entropy alone, which
    overlap none of the others. A null text has no secrets. Other columns stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.expr("cast(array() as array<struct<start: bigint, order: int, kind: string, end: bigint>>)")

    def named(found: Column, order: int, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(m.start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m.end.alias("end")))

    known = F.concat(*[named(find(text, p, g, n), i, kind) for i, (kind, p, g, n) in enumerate(PATTERNS)])
    hinted = text.rlike(_HINT)
    rows = docs.withColumns({"_known": F.when(hinted, known).otherwise(none), "_strings": F.when(hinted, F.filter(find(text, CANDIDATE), lambda m: looks_random(m.hit))).otherwise(F.expr("cast(array() as array<struct<start: bigint, end: bigint, hit: string>>)"))})
    new = F.filter("_strings", lambda m: ~F.exists("_known", lambda k: (k.start < m.end) & (m.start < k.end)))
    return rows.withColumn("secrets", F.array_sort(F.concat("_known", named(new, len(PATTERNS), "random")))).drop("_known", "_strings")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where they lie, and a checksum of the known kinds."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s.order < len(PATTERNS))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

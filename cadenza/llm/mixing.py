"""Mix sources to target sizes along a curriculum in which their weights change over time.

Each source has a target: so many of its words belong to the mix. A source's weight over training
time, from 0 to 1, is a rising or falling line. Its integral says how much of the target is due by
any time. Inverting it gives each document the time at which its turn comes, and sorting all
documents by that position gives the order of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# By the sources' order, repeating: weight, and slope of the weight over time (-1 to 1).
WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (-0.5, 0.0, 0.5)
SHARE = 1.5
MOST_PASSES = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """One row per source: source, source_size, target and slope, from (source, size) rows.

    Sources stand in code point order, null last, and share ``share`` times all words by weight. No
    target exceeds ``passes`` times its source; what that leaves over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    rows = totals.withColumn("place", place).select(
        "source",
        "source_size",
        *[F.element_at(F.array(*map(F.lit, v)), F.col("place") + 1).alias(n) for n, v in (("weight", WEIGHTS), ("slope", SLOPES))],
        (F.col("source_size") * passes).cast("double").alias("limit"),
    )
    # Sources reach their limits in the order of limit / weight. The level at which the first of
    # them no longer does is the mix's size by weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) * share - full) / others
    leveled = rows.withColumns({"level": level, "turn": F.row_number().over(by_limit)})
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct("turn", "level"))
    first = F.min(fits).over(everywhere)["level"]
    target = F.least("limit", F.coalesce(F.col("weight") * first, F.col("limit")))
    return leveled.select("source", "source_size", target.alias("target"), "slope")


def schedule(docs: DataFrame, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Add to each document its size and source_size in words, its source's target, taken (the words
    that the mix takes of it, repeats counted), and starts: for each pass the training position, or
    null where the document isn't needed, and the words taken.

    Within a source, documents stand in the order of a hash, so reruns agree. The last document of
    a source's share is taken in part. A source's running total is kept by the hash's leading bits, so
    that no task has a whole source; how many bits makes no difference to the result. A null text has no words, is taken with none and has no position.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64("doc_id", "text")
    rows = docs.withColumns({"size": word_count(F.col("text")), "_order": order}).withColumn("_part", F.shiftright("_order", 63 - parts.bit_length()))
    ranges = rows.groupBy("source", "_part").agg(F.sum("size").alias("_in_part"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_in_part").over(before), F.lit(0)))
    plan = targets(ranges.select("source", F.col("_in_part").alias("size")), share, passes)
    known = ranges.drop("_in_part").alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    # One key for the running total and the join, so that the texts are shuffled once. Null sources are equal.
    known = known.select(F.struct(F.col("r.source").alias("source"), F.col("_part").alias("_part")).alias("_place"), "_before", "source_size", "target", "slope")
    rows = rows.withColumn("_place", F.struct("source", "_part"))
    inside = Window.partitionBy("_place").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(known, "_place")

    def turn(i: int) -> Column:
        start = F.col("_before") + F.col("_inside") + F.col("source_size") * i
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        due = F.try_divide(start, F.col("target"))  # the integral of the weight is t + slope (t² - t)
        rest = 1 - F.col("slope")
        position = 2 * due / (rest + F.sqrt(rest * rest + 4 * F.col("slope") * due))
        return F.struct(F.when(words > 0, position).alias("position"), words.alias("words"))

    placed = placed.withColumn("starts", F.array(*map(turn, range(passes))))
    taken = F.aggregate("starts", F.lit(0).cast("long"), lambda total, s: total + s.words)
    return placed.withColumn("taken", taken).select(*docs.columns, "size", "source_size", "target", "taken", "starts")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.regexp_replace(F.array_join(F.slice(parts, F.lit(1), (count + lead).cast("int")), ""), r"[\x20\x09-\x0D]+$", "")


def mix(docs: DataFrame, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """The mix in training order, with the columns of ``docs``: documents taken twice come twice,
    and the last of each source ends where the source's share does."""
    return _turns(docs, share, passes).orderBy("_position", "doc_id").select(docs.columns)


def _turns(docs: DataFrame, share: float, passes: int) -> DataFrame:
    """Each text as the mix takes it, with its _position."""
    turns = schedule(docs, share, passes).withColumn("_turn", F.explode("starts")).where("_turn.words > 0")
    cut = F.when(F.col("_turn.words") < F.col("size"), first_words(F.col("text"), F.col("_turn.words"))).otherwise(F.col("text"))
    return turns.withColumns({"text": cut, "_position": F.col("_turn.position")}).select(*docs.columns, "_position")


def document_mix(spark, folder: str) -> DataFrame:
    """What the mix holds of each document, counted in its sorted texts, and when its first turn comes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    mixed = _turns(docs, SHARE, MOST_PASSES).orderBy("_position", "doc_id")
    counted = materialize(mixed.select("doc_id", "_position", word_count(F.col("text")).alias("words")), "mix")
    held = counted.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.min("_position").alias("position"))
    plan = schedule(docs).select("doc_id", "size", "source_size", "target")
    return plan.join(held, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).select(*plan.columns, "taken", "position")

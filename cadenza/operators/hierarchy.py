"""Reporting hierarchies stored as a parent pointer per row (an adjacency list).

Depth and top are found by pointer doubling: every round, each row jumps to its pointer's pointer
and adds its distance, so a chain of length d resolves in about log2(d) rounds of one join each.
Rows that never reach a top are on or below a loop. Each round's state is stored as a table in
the shared checkpoint folder, which cuts the lineage: a lost executor recomputes one round, not
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialize


def reporting_depth(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, top_id, depth): the top of each row's chain of parents and its distance below it.

    A row whose parent is null or matches no row is a top (depth 0). Rows on or below a loop get
    null top_id and depth.
    """
    ids = nodes.select(F.col(id_col).alias("id")).distinct()
    links = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = ids.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    state = links.join(known, "parent", "left").select(
        "id",
        F.when(F.col("_known").isNull(), F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("_known").isNull().alias("is_top"),
    )
    state = materialize(state, "hierarchy")
    # A row that names itself as its parent is a loop, not a top.
    tops = state.where("is_top").select(F.col("id").alias("top"))
    state = state.drop("is_top")
    n = state.count()
    span = 1
    while span < n:
        step = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"), F.col("dist").alias("_more"))
        jumped = state.join(step, "ptr").select(
            "id", F.col("_next").alias("ptr"), (F.col("dist") + F.col("_more")).alias("dist"),
            (F.col("_next") != F.col("ptr")).alias("_moved"),
        )
        jumped = materialize(jumped, "hierarchy")
        span *= 2
        moved = jumped.where("_moved").limit(1).count()
        state = jumped.drop("_moved")
        if moved == 0:
            break
    resolved = state.join(tops, state["ptr"] == tops["top"], "left")
    return resolved.select(
        F.col("id").alias("id"),
        F.col("top").alias("top_id"),
        F.when(F.col("top").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    )


def ancestor_pairs(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Distinct (id, ancestor) pairs: every row reachable by following parents one or more times.

    Grown one level per round (semi-naive): each round extends only the pairs found in the round
    before and keeps the new ones, so it stops after the longest chain, also on loops. Its size is
    rows times depth.
    """
    ids = nodes.select(F.col(id_col).alias("anc")).distinct()
    edges = materialize(
        nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("anc")).where(F.col("anc").isNotNull())
        .join(ids, "anc", "left_semi").distinct(),
        "hierarchy",
    )
    parent = edges.select(F.col("id").alias("anc"), F.col("anc").alias("_up"))
    found = edges
    frontier = edges
    while True:
        nxt = frontier.join(parent, "anc").select("id", F.col("_up").alias("anc")).distinct()
        new = materialize(nxt.join(found, ["id", "anc"], "left_anti"), "hierarchy")
        if new.limit(1).count() == 0:
            break
        found = materialize(found.unionByName(new), "hierarchy")
        frontier = new
    return found.select("id", "anc")

"""Labelled bins that close on the right, the first one including its lower edge."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_label(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``value`` by ``edges``: the first bin is ``[e0, e1]``, each later one ``(e_i, e_i+1]``.

    Values outside every bin, and nulls, get null. An infinite last edge leaves the top bin open.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (v >= F.lit(lo)) if i == 0 else (v > F.lit(lo))
        if not math.isinf(hi):
            cond = cond & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

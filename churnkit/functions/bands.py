"""Banding expressions for the derived analysis fields."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_band(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by right-closed intervals (e0, e1], (e1, e2], ... with e0 included.

    Values outside every interval, nulls and NaN give null (there is no
    ``otherwise``, and NaN, which compares above every number, is nulled first).
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    x = F.when(~F.isnan(c), c)
    out = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (x >= F.lit(lo)) if i == 0 else (x > F.lit(lo))
        cond = lower if math.isinf(hi) else lower & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def activity_label(c: Column, labels: Mapping[int, str]) -> Column:
    """Map a 0/1 flag to its label; other values and null give null."""
    out = None
    for value, label in labels.items():
        out = (F.when(c == value, F.lit(label)) if out is None
               else out.when(c == value, F.lit(label)))
    return out


def product_group(c: Column, top_from: int, top_label: str) -> Column:
    """``top_label`` for counts of ``top_from`` or more, else the integer as text."""
    return F.when(c >= top_from, F.lit(top_label)).when(
        c.isNotNull(), c.cast("bigint").cast("string"))

"""Half-open interval binning as named flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_names(prefix: str, edges: Sequence[int]) -> list[str]:
    """Feature names '<prefix><lo>_<hi>' of consecutive edges."""
    return [f"{prefix}{lo}_{hi}" for lo, hi in zip(edges[:-1], edges[1:])]


def bin_feature(value: Column, prefix: str, edges: Sequence[int]) -> Column:
    """Name of the bin [lo, hi) holding `value`, or null when out of range.

    Unlike MLlib's Bucketizer, the last interval is open and values outside
    the edges give null instead of an error.
    """
    names = bin_names(prefix, edges)
    expr = None
    for name, lo, hi in zip(names, edges[:-1], edges[1:]):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr

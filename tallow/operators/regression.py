"""Weighted least-squares slope as an aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def weighted_slope(df: DataFrame, keys: Sequence[str], x: Column | str, y: Column | str,
                   w: Column | str, out: str = "slope", exact: bool = False) -> DataFrame:
    """Slope of the weighted least-squares line of y on x per key.

    slope = (Sw*Swxy - Swx*Swy) / (Sw*Swxx - Swx^2).  Keys whose denominator is zero
    (fewer than two distinct x with weight) get no row.  With ``exact``, x, y and w must
    be integral: the five sums and their cross products are formed in 38-digit
    decimals, so the slope is the exact ratio rounded once and large counts cannot
    overflow.
    """
    xc, yc, wc = (F.col(c) if isinstance(c, str) else c for c in (x, y, w))
    if exact:
        xc, yc, wc = (c.cast(_EXACT) for c in (xc, yc, wc))
    sums = df.groupBy(*keys).agg(
        F.sum(wc).alias("_sw"), F.sum(wc * xc).alias("_swx"), F.sum(wc * yc).alias("_swy"),
        F.sum(wc * xc * xc).alias("_swxx"), F.sum(wc * xc * yc).alias("_swxy"))

    def term(c: str) -> Column:
        return F.col(c).cast(_EXACT) if exact else F.col(c).cast("double")

    num = term("_sw") * term("_swxy") - term("_swx") * term("_swy")
    den = term("_sw") * term("_swxx") - term("_swx") * term("_swx")
    slope = num.cast("double") / den.cast("double")
    return (sums.filter(den != 0).select(*keys, slope.alias(out)))

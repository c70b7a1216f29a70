"""Weights and scores of the trend regression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallow.functions.common import as_col


def round1(value: Column | str) -> Column:
    """Round half up to one decimal: floor(10 v + 0.5) / 10."""
    return F.floor(F.lit(10) * as_col(value) + F.lit(0.5)) / F.lit(10)


def recency_factor(x: Column | str, window_days: int = 1) -> Column:
    """Weight factor of a point by its position in the window.

    The position is x / (100 * window_days); up to 0.4 gives 1, up to 0.6 gives 4,
    up to 0.8 gives 8, beyond 16.  With a one-day window, slots 0 and 25 get 1,
    50 gets 4 and 75 gets 8.
    """
    position = as_col(x) / F.lit(100.0 * window_days)
    return (F.when(position <= 0.4, F.lit(1)).when(position <= 0.6, F.lit(4))
            .when(position <= 0.8, F.lit(8)).otherwise(F.lit(16)))


def weight_tenths(y: Column | str, mean: Column | str, sd: Column | str,
                  factor: Column | int = 1) -> Column:
    """Point weight round1(|sd / (y - mean)| * factor), as a whole number of tenths.

    Null when y equals the mean.  Carrying tenths as integers keeps the regression sums
    exact.
    """
    ratio = F.try_divide(as_col(sd), as_col(y) - as_col(mean))
    f = factor if isinstance(factor, Column) else F.lit(factor)
    return F.floor(F.lit(10) * (F.abs(ratio) * f) + F.lit(0.5))


def trend_score(slope: Column | str, sd: Column | str) -> Column:
    """Trend score: the slope scaled by the song's rounded standard deviation."""
    return as_col(slope) * as_col(sd)

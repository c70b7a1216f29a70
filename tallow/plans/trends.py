"""Trending charts: which songs are rising each day?

Plays are counted per song, date and quarter-day slot.  For each chart day a weighted
least-squares line is fitted through the song's buckets of the preceding window; its
slope, scaled by the song's rounded standard deviation, is the trend score, and the
best scores form the day's chart.

After one aggregation of the raw log, all work is keyed by song: the bucket table is
hash-partitioned on ``song_id`` once, and every later aggregate, window and join
reuses that partitioning.  The per-day top-n is a window group limit, trimmed map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.functions.timefmt import day_slot
from tallow.functions.trend import recency_factor, round1, trend_score, weight_tenths
from tallow.operators.ranking import top_n_per_group
from tallow.operators.regression import weighted_slope

MIN_POINTS = 3
CHART_SIZE = 100
_EXACT = "decimal(38,0)"


def slot_counts(plays: DataFrame, end_day: dt.date) -> DataFrame:
    """Plays per (song, date, slot) before ``end_day``; empty buckets have no row."""
    return (plays.filter(F.col("play_date") < F.lit(end_day))
                 .groupBy("song_id", "play_date", day_slot("hour").alias("slot"))
                 .agg(F.count(F.lit(1)).alias("plays")))


def song_baseline(buckets: DataFrame) -> DataFrame:
    """Per song: bucket count, mean plays per bucket and the sample standard deviation
    rounded to 0.1 (0 for a single bucket).

    The variance comes from exact integer sums, (n*S2 - S1^2) / (n(n-1)), kept in
    38-digit decimals so a song with billions of plays cannot overflow, and the rounding
    at half boundaries does not depend on summation order.
    """
    n, s1, s2 = F.col("buckets"), F.col("_s1"), F.col("_s2")
    plays = F.col("plays").cast(_EXACT)
    agg = buckets.groupBy("song_id").agg(F.count(F.lit(1)).alias("buckets"),
                                         F.sum(plays).alias("_s1"),
                                         F.sum(plays * plays).alias("_s2"))
    num = n.cast(_EXACT) * s2.cast(_EXACT) - s1.cast(_EXACT) * s1.cast(_EXACT)
    den = n.cast(_EXACT) * (n - 1).cast(_EXACT)
    sd = F.when(n > 1, round1(F.sqrt(num.cast("double") / den.cast("double")))).otherwise(F.lit(0.0))
    mean = s1.cast("double") / n.cast("double")
    return agg.select("song_id", "buckets", mean.alias("bucket_mean"), sd.alias("bucket_sd"))


def window_points(buckets: DataFrame, start: dt.date, end: dt.date, window_days: int = 1,
                  x_axis: str = "slot") -> DataFrame:
    """Each bucket once per chart day d in [start, end] whose window holds it
    (d - window_days <= date < d).

    With ``x_axis='slot'``, x = 100 * days into the window + slot; with ``'day'``, x is
    the day into the window (a compatibility mode, meaningful only for windows of two or
    more days).
    """
    chart_days = F.sequence(F.date_add("play_date", 1), F.date_add("play_date", window_days))
    pts = (buckets.withColumn("chart_day", F.explode(chart_days))
                  .filter(F.col("chart_day").between(F.lit(start), F.lit(end))))
    days_in = F.datediff("play_date", F.date_sub("chart_day", window_days))
    if x_axis not in ("slot", "day"):
        raise ValueError("x_axis must be 'slot' or 'day'")
    x = days_in * 100 + F.col("slot") if x_axis == "slot" else days_in
    return pts.select("song_id", "chart_day", x.alias("x"), F.col("plays").alias("y"))


def supported_days(points: DataFrame, start: dt.date, end: dt.date, on_sparse: str = "stop",
                   min_points: int = MIN_POINTS) -> DataFrame:
    """(song, chart_day) pairs with at least ``min_points`` non-empty buckets.

    With ``on_sparse='stop'`` the first chart day (in the whole [start, end] range)
    without enough points also ends all later days of the song; with ``'skip'`` only
    that day is skipped.
    """
    support = points.groupBy("song_id", "chart_day").agg(F.count(F.lit(1)).alias("_n"))
    ok = support.filter(F.col("_n") >= min_points).select("song_id", "chart_day")
    if on_sparse == "skip":
        return ok
    if on_sparse != "stop":
        raise ValueError("on_sparse must be 'stop' or 'skip'")
    grid = F.sequence(F.lit(start), F.lit(end))
    per_song = ok.groupBy("song_id").agg(F.collect_set("chart_day").alias("_ok"))
    first_gap = F.array_min(F.filter(grid, lambda d: ~F.array_contains(F.col("_ok"), d)))
    per_song = per_song.select("song_id", first_gap.alias("_stop"))
    return (ok.join(per_song, "song_id")
              .filter(F.col("_stop").isNull() | (F.col("chart_day") < F.col("_stop")))
              .select("song_id", "chart_day"))


def trend_scores(buckets: DataFrame, start: dt.date, end: dt.date, window_days: int = 1,
                 on_sparse: str = "stop", recency: bool = True, x_axis: str = "slot") -> DataFrame:
    """Slope and score of each song for each chart day it is supported on.

    Points whose plays equal the song mean, or whose weight rounds to 0, are dropped; a
    day left with fewer than two distinct x gives no row.  Weights are carried as
    integer tenths and the slope is formed from exact sums.
    """
    keyed = buckets.repartition("song_id")
    baseline = song_baseline(keyed)
    points = window_points(keyed, start, end, window_days, x_axis)
    days = supported_days(points, start, end, on_sparse)
    position = F.col("x") * 100 if x_axis == "day" else F.col("x")
    factor = recency_factor(position, window_days) if recency else F.lit(1)
    weighted = (points.join(days, ["song_id", "chart_day"])
                      .join(baseline.select("song_id", "bucket_mean", "bucket_sd"), "song_id")
                      .withColumn("w", weight_tenths("y", "bucket_mean", "bucket_sd", factor))
                      .filter(F.col("w").isNotNull() & (F.col("w") > 0)))
    slopes = weighted_slope(weighted, ["song_id", "chart_day", "bucket_sd"], "x", "y", "w", exact=True)
    return slopes.select("song_id", "chart_day", "slope",
                         trend_score("slope", "bucket_sd").alias("score"))


def daily_chart(scores: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """The ``n`` best songs per chart day by score rounded to 6 places, then song id.
    Negative scores are eligible; ``score`` stays unrounded."""
    order = [F.round("score", 6).desc(), F.col("song_id").asc()]
    ranked = top_n_per_group(scores, ["chart_day"], order, n, "rank")
    return ranked.select("chart_day", F.col("rank").cast("int").alias("rank"), "song_id", "score")


def daily_play_counts(plays: DataFrame) -> DataFrame:
    """Plays per song per day."""
    return plays.groupBy("song_id", "play_date").agg(F.count(F.lit(1)).alias("plays"))


def daily_listeners_approx(plays: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Approximate distinct listeners per song per day.

    Each group keeps a mergeable HLL sketch of 2^lg_config_k slots (about 1.2% relative
    error at 13), combined map-side, so a song with a huge audience costs one small
    sketch per task.  Small audiences are held as exact hash lists and come out exact.
    """
    listened = plays.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (listened.groupBy("song_id", "play_date").agg(sketch.alias("_sketch"))
                    .select("song_id", "play_date",
                            F.hll_sketch_estimate("_sketch").cast("long").alias("listeners")))

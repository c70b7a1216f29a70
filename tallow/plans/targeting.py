"""Notification targeting: who should hear about which artist, and did they click?

Listening rows are matched to artists through the song catalogue, encoded as feature
vectors and clustered into cohorts.  Each cohort's most played artists decide whom to
notify; click-through rates per notification measure the result, and the best
notifications' audiences are exported.

Cohort-level tables (counts per cohort and artist, top artists) are aggregates whose
size is bounded by cohorts x artists, so they are combined map-side and joined back,
never gathered per cohort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.functions.timefmt import COMPACT_DATE_FORMAT, date_epoch_seconds, to_date_strict
from tallow.operators.clusters import bisecting_k_means, cluster_numbers, k_means
from tallow.operators.ranking import frequency_indices, ordered_positions, rank_with_gaps, rows_at_group_max

SWEEP_KS = (2, 4, 6, 8, 10, 12, 14, 16)
TOP_NOTIFICATIONS = 5


def prepare_activity(activity: DataFrame) -> DataFrame:
    """userid, songid and ``date``: epoch seconds of the yyyyMMdd date as text (null
    when it does not parse)."""
    date = date_epoch_seconds("date_orig", COMPACT_DATE_FORMAT).cast("string")
    return activity.select(F.col("userid").cast("string"), F.col("songid").cast("string"),
                           date.alias("date"))


def song_catalogue(song_artists: DataFrame) -> DataFrame:
    """Distinct (songid, artistid) pairs with a known artist."""
    return song_artists.filter(F.col("artistid").isNotNull()).select("songid", "artistid").distinct()


def activity_with_artists(prepared: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Listening rows with their artists: a song with k artists gives k rows; rows with
    an unknown or null song vanish."""
    cat = catalogue
    return prepared.join(cat, "songid").select("userid", "songid", "date", "artistid")


def listener_features(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Each dated listening row with ``features`` = [user, artist, date] frequency
    indices as doubles (0 = most rows, ties by text).

    Returns the rows and the number of distinct values per encoded column.
    """
    dated = rows.filter(F.col("date").isNotNull())
    dated, labels = frequency_indices(dated, [("userid", "_u", None), ("artistid", "_a", None),
                                              ("date", "_d", None)])
    sizes = {r["column"]: r["count"] for r in labels.groupBy("column").count().collect()}
    feats = F.array(F.col("_u"), F.col("_a"), F.col("_d"))
    return dated.select("userid", "artistid", "date", feats.alias("features")), sizes


COORDINATES = ("_x0", "_x1", "_x2")


def _points(features: DataFrame) -> DataFrame:
    """The rows with a column for each of the three features, kept for many passes."""
    columns = [F.col("features")[i].alias(name) for i, name in enumerate(COORDINATES)]
    return features.select("userid", "artistid", "date", *columns).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_sweep(features: DataFrame, ks: Sequence[int] = SWEEP_KS, seed: int = 1) -> DataFrame:
    """Within-cluster squared error and centres of k-means for each k, to choose k.

    All models are fitted in the same passes over the vectors.
    """
    points = _points(features)
    try:
        rows = [(int(k), cost, centres.tolist()) for k, (cost, centres) in zip(ks, k_means(points.select(*COORDINATES), ks, seed))]
    finally:
        points.unpersist()
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("cost", T.DoubleType()),
                           T.StructField("centres", T.ArrayType(T.ArrayType(T.DoubleType())))])
    return features.sparkSession.createDataFrame(rows, schema)


def assign_cohorts(features: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Every listening row with ``cohort``, from bisecting k-means on its features.

    Rows are clustered, not users, so a user may fall in several cohorts.
    """
    points = _points(features)
    found = bisecting_k_means(points.select(*COORDINATES), k, seed)
    return points.select("userid", "artistid", "date", cluster_numbers(found, COORDINATES).alias("cohort"))


def cohort_artist_counts(assigned: DataFrame) -> DataFrame:
    """Listening rows per (cohort, artist)."""
    return assigned.groupBy("cohort", "artistid").agg(F.count(F.lit(1)).alias("plays"))


def cohort_top_artists(counts: DataFrame) -> DataFrame:
    """The most played artists of each cohort; ties are all kept."""
    return rows_at_group_max(counts, ["cohort"], "plays").select("cohort", "artistid", "plays")


def cohort_leaderboard(counts: DataFrame) -> DataFrame:
    """Artists of each cohort with position 1, 2, ... by plays, then artist id."""
    ranked = ordered_positions(counts, [F.col("plays").desc(), F.col("artistid").asc()],
                               group_cols=["cohort"], out="position")
    return ranked.select("cohort", "artistid", "plays", "position")


def cohort_audience(assigned: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct (userid, cohort, topartistid): each listener with the top artists of
    each of their cohorts."""
    users = assigned.select("userid", "cohort").distinct()
    tops = top.select("cohort", F.col("artistid").alias("topartistid"))
    return users.join(tops, "cohort").select("userid", "cohort", "topartistid").distinct()


def _targets(audience: DataFrame) -> DataFrame:
    return audience.select("userid", "topartistid").distinct()


def _targeted(rows: DataFrame, audience: DataFrame) -> DataFrame:
    """Rows whose (userid, artistid) is a targeted (user, top artist) pair."""
    pairs = _targets(audience).select(F.col("userid").alias("_tu"), F.col("topartistid").alias("_ta"))
    cond = (rows["userid"] == pairs["_tu"]) & (rows["artistid"] == pairs["_ta"])
    return rows.join(pairs, cond, "left_semi")


def _clickers(clicks: DataFrame) -> DataFrame:
    return clicks.filter(F.col("userid").isNotNull()).select("notificationid", "userid").distinct()


def click_through(audience: DataFrame, clicks: DataFrame, notification_artists: DataFrame,
                  denominator: str = "audience") -> DataFrame:
    """Click-through rate per (notification, artist) among users targeted for the artist.

    notified = distinct users targeted for the artist; clicked = those of them with a
    click on the notification (repeats once, null users ignored).

    ``denominator='matched'`` is a compatibility mode: audience rows are
    left-joined to the clicks on their artist's notifications and grouped by the
    clicked notification, so every clicked notification rates 1.0 and the rows without
    a click form one group with a null notification rated 0.0.
    """
    if denominator == "matched":
        return _matched_click_through(audience, clicks, notification_artists)
    if denominator != "audience":
        raise ValueError("denominator must be 'audience' or 'matched'")
    targets = _targets(audience)
    notified = targets.groupBy("topartistid").agg(F.count(F.lit(1)).alias("notified"))
    pairs = notification_artists.select("notificationid", "artistid").distinct()
    eligible = pairs.join(notified, pairs["artistid"] == notified["topartistid"]) \
                    .select("notificationid", "artistid", "notified")
    clicked = (_targeted(_clickers(clicks).join(pairs, "notificationid"), audience)
               .groupBy("notificationid", "artistid").agg(F.count(F.lit(1)).alias("clicked")))
    out = eligible.join(clicked, ["notificationid", "artistid"], "left") \
                  .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0)).cast("long"))
    return out.select("notificationid", "artistid", F.col("notified").cast("long").alias("notified"),
                      "clicked", (F.col("clicked") / F.col("notified")).alias("ctr"))


def _matched_click_through(audience: DataFrame, clicks: DataFrame,
                           notification_artists: DataFrame) -> DataFrame:
    clicked = (_clickers(clicks).join(notification_artists.select("notificationid", "artistid").distinct(),
                                      "notificationid")
               .select(F.col("notificationid"), F.col("artistid").alias("_ca"), F.col("userid").alias("_cu")))
    rows = audience.join(clicked, (audience["topartistid"] == clicked["_ca"])
                         & (audience["userid"] == clicked["_cu"]), "left")
    grouped = rows.groupBy("notificationid").agg(F.max("_ca").alias("artistid"),
                                                 F.count(F.lit(1)).alias("notified"),
                                                 F.count("_cu").alias("clicked"))
    return grouped.select("notificationid", "artistid", "notified", "clicked",
                          (F.col("clicked") / F.col("notified")).alias("ctr"))


def top_notifications(ctr: DataFrame, n: int = TOP_NOTIFICATIONS) -> DataFrame:
    """The ``n`` best rates, by ctr descending, then notification and artist id.

    The global ``orderBy().limit()`` runs as a per-partition top-n merged into n rows;
    only those n rows are then numbered.
    """
    from pyspark.sql import Window

    order = [F.col("ctr").desc(), F.col("notificationid").asc(), F.col("artistid").asc()]
    best = ctr.orderBy(*order).limit(n).select("notificationid", "artistid", "ctr")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "notificationid", "artistid", "ctr")


def audience_export(top: DataFrame, audience: DataFrame, clicks: DataFrame) -> DataFrame:
    """For each top notification, the targeted users of its artist who clicked it."""
    best = F.broadcast(top.select("notificationid", "artistid"))
    rows = _targeted(_clickers(clicks).join(best, "notificationid"), audience)
    return rows.select("notificationid", "userid", "artistid").distinct()


def artist_cluster_ids(audience: DataFrame) -> DataFrame:
    """clusterid = 1 + audience rows whose top artist sorts before this row's."""
    ranked = rank_with_gaps(audience.select("userid", "topartistid"), "topartistid", "clusterid")
    return ranked.select("userid", "topartistid", "clusterid")


def listener_artist_affinity(rows: DataFrame) -> DataFrame:
    """Plays per (user, artist) and their share of the user's rows."""
    from pyspark.sql import Window

    plays = rows.groupBy("userid", "artistid").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("userid"))
    return plays.withColumn("share", F.col("plays") / total)


def catalogue_coverage(activity: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Per activity date: rows, and rows whose song has a known artist."""
    known = song_catalogue(song_artists).select("songid").distinct().withColumn("_known", F.lit(True))
    dated = activity.select(to_date_strict("date_orig", COMPACT_DATE_FORMAT).alias("play_date"), "songid")
    return (dated.join(known, "songid", "left")
                 .groupBy("play_date")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count("_known").alias("matched")))

"""Who else might want to hear: artists with overlapping audiences, and whether fans click more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.operators.ranking import rows_at_group_max, top_n_per_group
from tallow.session import shared_dir

#: Listeners of more artists than this meet through their signatures instead of in pairs of artists.
MANY_ARTISTS = 500


def _shared_by_few(pairs: DataFrame, broad: DataFrame) -> DataFrame:
    """Per pair of artists: listeners of both, leaving out those of very many artists."""
    usual = pairs.join(broad, "userid", "left_anti")
    a, b = usual.select("userid", F.col("artistid").alias("a")), usual.select("userid", F.col("artistid").alias("b"))
    return a.join(b, "userid").filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("few"))


def related_artists(plays: DataFrame, top: int = 10, least: int = 2, many: int = MANY_ARTISTS) -> DataFrame:
    """For each artist, the ``top`` artists whose audiences overlap most with its own.

    ``plays`` has ``userid`` and ``artistid``; repeated rows change nothing.  The similarity is the
    share of common listeners among the listeners of either artist; pairs with fewer than ``least``
    common ones are left out.  Returns ``artistid, rank, related_artistid, shared, similarity``;
    equal similarities are ranked by artist id.

    A listener of more than ``many`` artists, such as a shared device, isn't expanded into all pairs of
    them.  The set of such listeners of an artist is its signature.  Two artists that have a usual listener
    in common add what their signatures share.  For all others only the signatures count: the more alike
    the better, then the fewer listeners the better, so of each signature only its ``top`` + 1 smallest
    artists can be among the best, and the result is still exact.
    """
    shared_dir(plays.sparkSession)
    pairs = plays.select("userid", "artistid").filter("userid is not null and artistid is not null").distinct().checkpoint()
    broad = pairs.groupBy("userid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many).select("userid")
    signatures = pairs.join(broad, "userid").groupBy("artistid").agg(F.sort_array(F.collect_set("userid")).alias("broad"))
    artists = (pairs.groupBy("artistid").agg(F.count(F.lit(1)).alias("size")).join(signatures, "artistid", "left")
                    .select("artistid", "size", F.coalesce("broad", F.array().cast("array<string>")).alias("broad")).checkpoint())

    def named(name: str) -> DataFrame:
        return artists.select(F.col("artistid").alias(name), F.col("size").alias(f"{name}_size"), F.col("broad").alias(f"{name}_broad"))

    few = (_shared_by_few(pairs, broad).join(named("a"), "a").join(named("b"), "b")
           .select("a", "b", "a_size", "b_size", (F.col("few") + F.size(F.array_intersect("a_broad", "b_broad"))).alias("shared")))
    both = few.unionByName(few.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_size").alias("a_size"),
                                      F.col("a_size").alias("b_size"), "shared"))

    smallest = top_n_per_group(artists.filter(F.size("broad") >= least), ["broad"], ["size", "artistid"], top + 1)
    kinds = smallest.select("broad").distinct()
    listed = kinds.select("broad", F.explode("broad").alias("userid"))
    alike = (listed.select(F.col("broad").alias("a_broad"), "userid").join(listed.select(F.col("broad").alias("b_broad"), "userid"), "userid")
                   .groupBy("a_broad", "b_broad").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= least))
    others = smallest.select(F.col("artistid").alias("b"), F.col("size").alias("b_size"), F.col("broad").alias("b_broad"))
    through_broad = (named("a").join(alike, "a_broad").join(others, "b_broad").filter("a != b")
                               .select("a", "b", "a_size", "b_size", "shared"))

    found = (both.unionByName(through_broad).filter(F.col("shared") >= least)
                 .groupBy("a", "b").agg(F.max("shared").alias("shared"), F.first("a_size").alias("a_size"), F.first("b_size").alias("b_size"))
                 .withColumn("similarity", F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))))
    best = top_n_per_group(found, ["a"], [F.desc("similarity"), F.col("b")], top)
    return best.select(F.col("a").alias("artistid"), F.col("rank").cast("int").alias("rank"), F.col("b").alias("related_artistid"),
                       F.col("shared").cast("long").alias("shared"), "similarity")


def notification_uplift(plays: DataFrame, clicks: DataFrame, notification_artists: DataFrame) -> DataFrame:
    """Click rates of an artist's fans and of all other listeners, per notification and artist.

    A listener is a fan of the artist that they play most, or of all such artists when tied.  Repeated
    clicks count once, and clicks of users who listen to nothing don't count.  A rate is null when its
    group is empty.  Most listeners aren't fans, so their clicks are the notification's clicks without
    those of the fans, and no table of non-fans is built.
    """
    listens = plays.filter("userid is not null").groupBy("userid", "artistid").agg(F.count(F.lit(1)).alias("plays"))
    fans = rows_at_group_max(listens, ["userid"], "plays").select("userid", "artistid")
    listeners = listens.select("userid").distinct()
    total = listeners.agg(F.count(F.lit(1)).alias("listeners"))
    clicked = clicks.select("notificationid", "userid").distinct().join(listeners, "userid")
    per_notification = clicked.groupBy("notificationid").agg(F.count(F.lit(1)).alias("all_clicks"))
    by_fans = (clicked.join(notification_artists, "notificationid").join(fans, ["userid", "artistid"])
                      .groupBy("notificationid", "artistid").agg(F.count(F.lit(1)).alias("fan_clicks")))
    sizes = fans.groupBy("artistid").agg(F.count(F.lit(1)).alias("fans"))
    counted = (notification_artists.select("notificationid", "artistid").join(sizes, "artistid", "left")
               .join(by_fans, ["notificationid", "artistid"], "left").join(per_notification, "notificationid", "left")
               .crossJoin(F.broadcast(total)).fillna(0, ["fans", "fan_clicks", "all_clicks"]))
    return (counted.withColumn("others", F.col("listeners") - F.col("fans")).withColumn("other_clicks", F.col("all_clicks") - F.col("fan_clicks"))
                   .select("notificationid", "artistid", "fans", "fan_clicks", "others", "other_clicks",
                           (F.col("fan_clicks") / F.nullif("fans", F.lit(0))).alias("fan_rate"),
                           (F.col("other_clicks") / F.nullif("others", F.lit(0))).alias("other_rate")))

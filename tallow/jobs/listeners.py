"""Listening activity and notification targeting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallow.plans import audiences as AU
from tallow.plans import targeting as TG
from tallow.session import scratch_path, shared_dir
from tallow.sources.files import HEADERLESS_COLUMNS, read_csv_named
from tallow.sources.sinks import export_by_key, export_table, write_csv_report
from tallow.tables import read_table

DEFAULT_COHORTS = 8


def _prepared(spark, tables_dir):
    return TG.prepare_activity(read_table(spark, tables_dir, "user_activity"))


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The job's four tables from headerless CSV files, in one folder each."""
    return {name: read_csv_named(spark, f"{folder}/{name}", columns) for name, columns in HEADERLESS_COLUMNS.items()}


def plays_with_artists(tables: dict[str, DataFrame]) -> DataFrame:
    """Listening rows with their artists, from ``user_activity`` and ``song_artists``."""
    return TG.activity_with_artists(TG.prepare_activity(tables["user_activity"]), TG.song_catalogue(tables["song_artists"]))


def _with_artists(spark, tables_dir):
    return plays_with_artists({name: read_table(spark, tables_dir, name) for name in ("user_activity", "song_artists")})


def prepare_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening rows with the date as epoch-second text."""
    return _prepared(spark, tables_dir)


def activity_with_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening rows with their artists."""
    return _with_artists(spark, tables_dir)


def listener_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[user, artist, date] frequency-index features of each dated listening row."""
    return TG.listener_features(_with_artists(spark, tables_dir))[0]


def listener_kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means cost and centres for k = 2, 4, ..., 16."""
    return TG.kmeans_sweep(listener_feature_vectors(spark, tables_dir))


def listener_cohorts(spark: SparkSession, tables_dir: str, k: int = DEFAULT_COHORTS) -> DataFrame:
    """Every dated listening row with its bisecting k-means cohort."""
    return TG.assign_cohorts(listener_feature_vectors(spark, tables_dir), k)


def listener_artist_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each listener's rows going to each artist."""
    return TG.listener_artist_affinity(_with_artists(spark, tables_dir))


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity day, rows and rows attributable to an artist."""
    return TG.catalogue_coverage(read_table(spark, tables_dir, "user_activity"),
                                 read_table(spark, tables_dir, "song_artists"))


def related_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each artist, the ten with the most similar audiences."""
    return AU.related_artists(_with_artists(spark, tables_dir))


def notification_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rates of an artist's fans and of other listeners, per notification."""
    return AU.notification_uplift(_with_artists(spark, tables_dir), read_table(spark, tables_dir, "notification_clicks"),
                                  read_table(spark, tables_dir, "notification_artists"))


def publish_targeting_reports(top: DataFrame, export: DataFrame, clusters: DataFrame,
                              output_path: str) -> dict[str, str]:
    """Write the top-notification report, the per-notification audience folders and the
    artist clusters under ``output_path``; returns the paths written."""
    return {
        "top_notifications": write_csv_report(top.select("notificationid", "ctr"),
                                              f"{output_path}/top_notifications.csv"),
        "audiences": export_by_key(export, "notificationid", f"{output_path}/audiences"),
        "clusters": export_table(clusters, f"{output_path}/artist_clusters"),
    }


def run_targeting(assigned: DataFrame, clicks: DataFrame, notification_artists: DataFrame,
                  output_path: str | None = None) -> dict[str, DataFrame]:
    """Targeting from cohort-assigned listening rows: top artists, audience, click
    rates, the top notifications, their audiences and the artist clusters."""
    counts = TG.cohort_artist_counts(assigned)
    top_artists = TG.cohort_top_artists(counts)
    audience = TG.cohort_audience(assigned, top_artists)
    if output_path is not None:
        # Three reports read the audience; keep it rather than recompute it per report.
        shared_dir(audience.sparkSession)
        audience = audience.checkpoint()
    ctr = TG.click_through(audience, clicks, notification_artists)
    top = TG.top_notifications(ctr)
    export = TG.audience_export(top, audience, clicks)
    clusters = TG.artist_cluster_ids(audience)
    if output_path is not None:
        publish_targeting_reports(top, export, clusters, output_path)
    return {"counts": counts, "top_artists": top_artists, "audience": audience, "ctr": ctr,
            "top": top, "export": export, "clusters": clusters}


def notification_targeting(spark: SparkSession, tables_dir: str, k: int = DEFAULT_COHORTS) -> DataFrame:
    """The whole targeting job with learned cohorts; returns the top notifications and
    publishes the reports."""
    assigned = listener_cohorts(spark, tables_dir, k)
    out = run_targeting(assigned, read_table(spark, tables_dir, "notification_clicks"),
                        read_table(spark, tables_dir, "notification_artists"),
                        scratch_path(spark, "targeting"))
    return out["top"]


_ACTIVITY_SQL = """
prepared AS (
  SELECT userid, songid,
         CASE WHEN regexp_full_match(date_orig, '[0-9]{8}')
              THEN CAST(CAST(epoch(try_strptime(date_orig, '%Y%m%d')) AS BIGINT) AS VARCHAR) END AS date
  FROM user_activity
),
catalogue AS (SELECT DISTINCT songid, artistid FROM song_artists WHERE artistid IS NOT NULL),
with_artists AS (
  SELECT p.userid, p.songid, p.date, c.artistid FROM prepared p JOIN catalogue c ON c.songid = p.songid
)"""

PREPARED_ACTIVITY_SQL = f"WITH {_ACTIVITY_SQL} SELECT * FROM prepared"

ACTIVITY_WITH_ARTISTS_SQL = f"WITH {_ACTIVITY_SQL} SELECT * FROM with_artists"

FEATURE_VECTORS_SQL = f"""WITH {_ACTIVITY_SQL},
dated AS (SELECT * FROM with_artists WHERE date IS NOT NULL),
u AS (SELECT userid, row_number() OVER (ORDER BY count(*) DESC, userid) - 1 AS i FROM dated GROUP BY userid),
a AS (SELECT artistid, row_number() OVER (ORDER BY count(*) DESC, artistid) - 1 AS i FROM dated GROUP BY artistid),
d AS (SELECT date, row_number() OVER (ORDER BY count(*) DESC, date) - 1 AS i FROM dated GROUP BY date)
SELECT x.userid, x.artistid, x.date, [CAST(u.i AS DOUBLE), CAST(a.i AS DOUBLE), CAST(d.i AS DOUBLE)] AS features
FROM dated x JOIN u USING (userid) JOIN a USING (artistid) JOIN d USING (date)"""

ARTIST_AFFINITY_SQL = f"""WITH {_ACTIVITY_SQL}
SELECT userid, artistid, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY userid) AS share
FROM with_artists GROUP BY userid, artistid"""

CATALOGUE_COVERAGE_SQL = """
SELECT CASE WHEN regexp_full_match(date_orig, '[0-9]{8}')
            THEN CAST(try_strptime(date_orig, '%Y%m%d') AS DATE) END AS play_date,
       count(*) AS rows,
       count(*) FILTER (WHERE songid IN (SELECT songid FROM song_artists WHERE artistid IS NOT NULL)) AS matched
FROM user_activity GROUP BY 1"""

RELATED_ARTISTS_SQL = f"""WITH {_ACTIVITY_SQL},
pairs AS (SELECT DISTINCT userid, artistid FROM with_artists),
sizes AS (SELECT artistid, count(*) AS size FROM pairs GROUP BY 1),
common AS (
  SELECT a.artistid, b.artistid AS related_artistid, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.userid = b.userid AND a.artistid <> b.artistid GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
  SELECT o.*, shared / (s.size + r.size - shared) AS similarity,
         CAST(row_number() OVER (PARTITION BY o.artistid ORDER BY shared / (s.size + r.size - shared) DESC, related_artistid) AS INTEGER) AS rank
  FROM common o JOIN sizes s ON s.artistid = o.artistid JOIN sizes r ON r.artistid = o.related_artistid
)
SELECT artistid, rank, related_artistid, shared, similarity FROM ranked WHERE rank <= 10"""

NOTIFICATION_UPLIFT_SQL = f"""WITH {_ACTIVITY_SQL},
plays AS (SELECT userid, artistid, count(*) AS n FROM with_artists GROUP BY ALL),
fans AS (SELECT userid, artistid FROM plays p WHERE n = (SELECT max(n) FROM plays q WHERE q.userid = p.userid)),
listeners AS (SELECT DISTINCT userid FROM plays),
clicked AS (SELECT DISTINCT notificationid, userid FROM notification_clicks WHERE userid IN (SELECT userid FROM listeners)),
counted AS (
  SELECT na.notificationid, na.artistid,
         (SELECT count(*) FROM fans f WHERE f.artistid = na.artistid) AS fans,
         (SELECT count(*) FROM clicked c JOIN fans f ON f.userid = c.userid
          WHERE c.notificationid = na.notificationid AND f.artistid = na.artistid) AS fan_clicks,
         (SELECT count(*) FROM clicked c WHERE c.notificationid = na.notificationid) AS clicks,
         (SELECT count(*) FROM listeners) AS listeners
  FROM notification_artists na
)
SELECT notificationid, artistid, fans, fan_clicks, listeners - fans AS others, clicks - fan_clicks AS other_clicks,
       CASE WHEN fans > 0 THEN fan_clicks / fans END AS fan_rate,
       CASE WHEN listeners > fans THEN (clicks - fan_clicks) / (listeners - fans) END AS other_rate
FROM counted"""

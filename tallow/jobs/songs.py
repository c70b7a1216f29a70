"""Song play log jobs: parsing, bucket counts, trend scores and the daily charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession

from tallow.plans import trends as TR
from tallow.session import scratch_path, shared_dir
from tallow.sources.files import read_lines
from tallow.sources.playlog import parse_play_log as parse_lines
from tallow.sources.sinks import write_chart
from tallow.tables import read_table, table_path

# The December 2018 chart week of the play log.
CHART_START = dt.date(2018, 12, 25)
CHART_END = dt.date(2018, 12, 31)


def _plays(spark: SparkSession, tables_dir: str, dropped: Observation | None = None) -> DataFrame:
    return parse_lines(read_table(spark, tables_dir, "play_log"), dropped)


def _buckets(spark, tables_dir):
    return TR.slot_counts(_plays(spark, tables_dir), CHART_END)


def parse_play_log(spark: SparkSession, tables_dir: str, dropped: Observation | None = None) -> DataFrame:
    """Song plays of the usable log lines; the dropped lines are counted into the
    ``dropped`` observation while the plays are computed."""
    return _plays(spark, tables_dir, dropped or Observation("play_log"))


def song_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song, date and quarter-day slot before the last chart day."""
    return _buckets(spark, tables_dir)


def song_play_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and rounded sample deviation of each song's bucket counts."""
    return TR.song_baseline(_buckets(spark, tables_dir))


def song_trend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend slope and score per song and chart day."""
    return TR.trend_scores(_buckets(spark, tables_dir), CHART_START, CHART_END)


def trending_chart(spark: SparkSession, log_path: str, output_path: str,
                   start: dt.date = CHART_START, end: dt.date = CHART_END,
                   n: int = TR.CHART_SIZE, on_sparse: str = "stop", log_format: str = "parquet") -> DataFrame:
    """The chart job: read a play log (a Parquet table with a ``line`` column, or text
    files with ``log_format='text'``), write the ``day<TAB>song`` report to the file
    ``output_path`` in place of an earlier one, and return the chart.

    The chart (at most n songs per day) is kept after the report is written, so
    returning it does not run the log pipeline again.
    """
    dropped = Observation("play_log")
    lines = read_lines(spark, log_path) if log_format == "text" else spark.read.parquet(log_path)
    plays = parse_lines(lines, dropped)
    chart = TR.daily_chart(TR.trend_scores(TR.slot_counts(plays, end), start, end,
                                           on_sparse=on_sparse), n)
    shared_dir(spark)
    chart = chart.checkpoint()
    write_chart(chart, output_path)
    return chart


def trending_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top-100 rising songs for 25 to 31 December, also written as a report."""
    return trending_chart(spark, table_path(tables_dir, "play_log"), scratch_path(spark, "chart"))


def trending_chart_skip_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the daily chart, but a sparse day only skips that day."""
    scores = TR.trend_scores(_buckets(spark, tables_dir), CHART_START, CHART_END, on_sparse="skip")
    return TR.daily_chart(scores)


def trending_song_chart_two_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top-100 rising songs, each day's trend fitted through the slots of the two
    preceding days (eight points at most) instead of one."""
    scores = TR.trend_scores(_buckets(spark, tables_dir), CHART_START, CHART_END, window_days=2)
    return TR.daily_chart(scores)


def song_daily_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song per day over the whole log."""
    return TR.daily_play_counts(_plays(spark, tables_dir))


def song_daily_listeners_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listeners per song per day."""
    return TR.daily_listeners_approx(_plays(spark, tables_dir))


_PLAYS_SQL = r"""
split_lines AS (SELECT string_split(line, ',') AS f FROM play_log),
plays AS (
  SELECT f[1] AS song_id, f[2] AS user_id, CAST(f[4] AS INTEGER) AS hour,
         CAST(strptime(f[5], '%Y-%m-%d') AS DATE) AS play_date
  FROM split_lines
  WHERE len(f) >= 5 AND f[1] <> ''
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS INTEGER) BETWEEN 0 AND 23
    AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(f[5], '%Y-%m-%d') IS NOT NULL
),
buckets AS (
  SELECT song_id, play_date,
         CASE WHEN hour <= 6 THEN 0 WHEN hour <= 12 THEN 25 WHEN hour <= 18 THEN 50 ELSE 75 END AS slot,
         count(*) AS plays
  FROM plays WHERE play_date < DATE '2018-12-31' GROUP BY ALL
),
baseline AS (
  SELECT song_id, count(*) AS buckets, sum(plays) / count(*) AS bucket_mean,
         CASE WHEN count(*) > 1 THEN floor(10 * sqrt(
              CAST(CAST(count(*) AS HUGEINT) * sum(CAST(plays AS HUGEINT) * plays)
                   - CAST(sum(plays) AS HUGEINT) * sum(plays) AS DOUBLE)
              / CAST(CAST(count(*) AS HUGEINT) * (count(*) - 1) AS DOUBLE)) + 0.5) / 10
              ELSE 0.0 END AS bucket_sd
  FROM buckets GROUP BY song_id
)"""



def _window_sql(window_days: int, tag: str = "") -> str:
    """CTEs of the points, support and eligible chart days for a trailing window."""
    points = "\n  UNION ALL\n".join(
        f"  SELECT song_id, play_date + {k} AS chart_day, {100 * (window_days - k)} + slot AS x, plays AS y\n"
        f"  FROM buckets WHERE play_date + {k} BETWEEN DATE '2018-12-25' AND DATE '2018-12-31'"
        for k in range(1, window_days + 1))
    return f"""
points{tag} AS (
{points}
),
support{tag} AS (SELECT song_id, chart_day, count(*) AS n FROM points{tag} GROUP BY ALL),
days{tag} AS (SELECT CAST(d AS DATE) AS chart_day
         FROM generate_series(TIMESTAMP '2018-12-25', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) t(d)),
grid{tag} AS (
  SELECT s.song_id, g.chart_day, coalesce(sp.n, 0) AS n
  FROM (SELECT DISTINCT song_id FROM support{tag}) s CROSS JOIN days{tag} g
  LEFT JOIN support{tag} sp ON sp.song_id = s.song_id AND sp.chart_day = g.chart_day
),
stops{tag} AS (SELECT song_id, min(chart_day) FILTER (WHERE n < 3) AS stop_day FROM grid{tag} GROUP BY song_id),
eligible_stop{tag} AS (
  SELECT sp.song_id, sp.chart_day FROM support{tag} sp JOIN stops{tag} USING (song_id)
  WHERE sp.n >= 3 AND (stop_day IS NULL OR sp.chart_day < stop_day)
),
eligible_skip{tag} AS (SELECT song_id, chart_day FROM support{tag} WHERE n >= 3)"""


def _scores_sql(eligible: str, tag: str = "", window_days: int = 1) -> str:
    return f"""
weighted_{eligible}{tag} AS (
  SELECT p.song_id, p.chart_day, p.x, p.y, b.bucket_sd,
         floor(10 * (abs(b.bucket_sd / (p.y - b.bucket_mean))
               * CASE WHEN p.x / {100.0 * window_days} <= 0.4 THEN 1 WHEN p.x / {100.0 * window_days} <= 0.6 THEN 4
                      WHEN p.x / {100.0 * window_days} <= 0.8 THEN 8 ELSE 16 END) + 0.5) AS w
  FROM points{tag} p JOIN {eligible}{tag} e USING (song_id, chart_day) JOIN baseline b USING (song_id)
  WHERE p.y <> b.bucket_mean
),
sums_{eligible}{tag} AS (
  SELECT song_id, chart_day, bucket_sd,
         CAST(sum(w) AS HUGEINT) AS sw, CAST(sum(w * x) AS HUGEINT) AS swx,
         CAST(sum(w * y) AS HUGEINT) AS swy, CAST(sum(w * x * x) AS HUGEINT) AS swxx,
         CAST(sum(w * x * y) AS HUGEINT) AS swxy
  FROM weighted_{eligible}{tag} WHERE w > 0 GROUP BY ALL
),
scores_{eligible}{tag} AS (
  SELECT song_id, chart_day,
         CAST(sw * swxy - swx * swy AS DOUBLE) / CAST(sw * swxx - swx * swx AS DOUBLE) AS slope,
         CAST(sw * swxy - swx * swy AS DOUBLE) / CAST(sw * swxx - swx * swx AS DOUBLE) * bucket_sd AS score
  FROM sums_{eligible}{tag} WHERE sw * swxx - swx * swx <> 0
)"""


_TREND_SQL = (f"{_PLAYS_SQL},{_window_sql(1)},{_scores_sql('eligible_stop')},{_scores_sql('eligible_skip')},"
              f"{_window_sql(2, '_2d')},{_scores_sql('eligible_stop', '_2d', 2)}")


def _chart_sql(scores: str) -> str:
    return f"""WITH {_TREND_SQL}
SELECT chart_day, rank, song_id, score FROM (
  SELECT chart_day, CAST(row_number() OVER (PARTITION BY chart_day
                         ORDER BY round(score, 6) DESC, song_id) AS INTEGER) AS rank, song_id, score
  FROM {scores}) WHERE rank <= 100"""


PLAYS_SQL = f"WITH {_PLAYS_SQL} SELECT * FROM plays"
SLOT_COUNTS_SQL = f"WITH {_PLAYS_SQL} SELECT * FROM buckets"
BASELINE_SQL = f"WITH {_PLAYS_SQL} SELECT * FROM baseline"
TREND_SCORES_SQL = f"WITH {_TREND_SQL} SELECT * FROM scores_eligible_stop"
TRENDING_CHART_SQL = _chart_sql("scores_eligible_stop")
TRENDING_CHART_SKIP_SQL = _chart_sql("scores_eligible_skip")
TRENDING_CHART_TWO_DAYS_SQL = _chart_sql("scores_eligible_stop_2d")
DAILY_PLAYS_SQL = f"WITH {_PLAYS_SQL} SELECT song_id, play_date, count(*) AS plays FROM plays GROUP BY ALL"

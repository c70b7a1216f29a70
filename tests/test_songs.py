import pytest

from tallow.jobs import songs
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job, sql", [
    (songs.parse_play_log, songs.PLAYS_SQL),
    (songs.song_slot_counts, songs.SLOT_COUNTS_SQL),
    (songs.song_play_baseline, songs.BASELINE_SQL),
    (songs.song_trend_scores, songs.TREND_SCORES_SQL),
    (songs.trending_song_chart, songs.TRENDING_CHART_SQL),
    (songs.trending_chart_skip_sparse, songs.TRENDING_CHART_SKIP_SQL),
    (songs.trending_song_chart_two_days, songs.TRENDING_CHART_TWO_DAYS_SQL),
    (songs.song_daily_play_counts, songs.DAILY_PLAYS_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_song_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_listener_estimates_within_error(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in spark_rows(songs.song_daily_listeners_approx(spark, sf01))}
    exact = {(r[0], r[1]): r[2] for r in duck_rows(
        f"WITH {songs._PLAYS_SQL} SELECT song_id, play_date, count(DISTINCT user_id) FROM plays "
        "WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL", sf01)}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert all(got[k] >= 1 for k in got)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_dropped_lines_are_counted(spark, sf01):
    from pyspark.sql import Observation

    from tests.conftest import duck_rows

    dropped = Observation("dropped_lines")
    kept = songs.parse_play_log(spark, sf01, dropped).count()
    total = duck_rows("SELECT count(*) FROM play_log", sf01)[0][0]
    assert dropped.get["dropped"] == total - kept


def test_two_day_chart_is_ranked(spark, sf01):
    rows = songs.trending_song_chart_two_days(spark, sf01).collect()
    assert rows
    by_day = {}
    for r in rows:
        by_day.setdefault(r.chart_day, []).append(r)
    for day, entries in by_day.items():
        entries.sort(key=lambda r: r.rank)
        assert [r.rank for r in entries] == list(range(1, len(entries) + 1)) and len(entries) <= 100
        scores = [round(r.score, 6) for r in entries]
        assert scores == sorted(scores, reverse=True)

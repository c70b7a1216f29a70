"""Plan checks: batch jobs stay on the JVM and read only the columns they need."""

import pytest

from tallow.jobs import cards, fraud, listeners, songs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cards.card_profiles, fraud.score_transactions_batch, fraud.daily_fraud_summary,
    songs.song_trend_scores, songs.trending_chart_skip_sparse, songs.song_daily_listeners_approx,
    listeners.activity_with_artists, listeners.listener_artist_affinity, listeners.catalogue_coverage,
])
def test_batch_plans_have_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_chart_top_n_is_trimmed_before_the_shuffle(spark, sf001):
    plan = songs.trending_chart_skip_sparse(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_recent_rows_are_trimmed_before_the_shuffle(spark, sf001):
    plan = cards.genuine_recent_transactions(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_profiles_read_only_needed_history_columns(spark, sf001):
    plan = _plan(cards.card_profiles(spark, sf001))
    history_scan = [line for line in plan.split("\n") if "card_transactions.parquet" in line][0]
    assert "pos_id" not in history_scan and "member_id" not in history_scan

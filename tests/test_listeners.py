import pytest

from tallow.jobs import listeners
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (listeners.prepare_activity, listeners.PREPARED_ACTIVITY_SQL),
    (listeners.activity_with_artists, listeners.ACTIVITY_WITH_ARTISTS_SQL),
    (listeners.listener_feature_vectors, listeners.FEATURE_VECTORS_SQL),
    (listeners.listener_artist_affinity, listeners.ARTIST_AFFINITY_SQL),
    (listeners.catalogue_coverage, listeners.CATALOGUE_COVERAGE_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_listener_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_kmeans_sweep_costs_fall(spark, sf001):
    sweep = listeners.listener_kmeans_sweep(spark, sf001).orderBy("k").collect()
    assert [r.k for r in sweep] == [2, 4, 6, 8, 10, 12, 14, 16]
    assert all(len(r.centres) == r.k for r in sweep)
    assert sweep[-1].cost <= sweep[0].cost


def test_cohorts_cover_every_dated_row(spark, sf001):
    rows = listeners.listener_feature_vectors(spark, sf001).count()
    cohorts = listeners.listener_cohorts(spark, sf001, k=4)
    assert cohorts.count() == rows
    assert {r.cohort for r in cohorts.select("cohort").distinct().collect()} <= set(range(4))


def test_targeting_job_reports_top_five(spark, sf001):
    top = listeners.notification_targeting(spark, sf001, k=4).collect()
    assert len(top) <= 5
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(0.0 <= r.ctr <= 1.0 for r in top)


def test_kmeans_cost_matches_brute_force(spark, sf001):
    import numpy as np

    features = listeners.listener_feature_vectors(spark, sf001)
    points = np.array([r.features for r in features.collect()])
    for row in listeners.listener_kmeans_sweep(spark, sf001).collect():
        centres = np.array(row.centres)
        dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        # The reported cost is measured before the last centre update, which can only
        # lower it; the brute-force cost with the final centres is therefore no larger.
        assert dist.sum() <= row.cost * (1 + 1e-9)
        assert dist.sum() == pytest.approx(row.cost, rel=1e-2)

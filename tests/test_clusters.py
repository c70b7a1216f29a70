"""Clustering of vectors that are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallow.operators.ranking import frequency_indices
from tallow.plans import targeting as TG


@pytest.fixture(scope="module")
def groups(spark):
    """Four groups of 500 vectors around (0, 0), (1000, 0), (0, 5000) and (1000, 5000)."""
    corner = F.col("id") % 4
    return spark.range(2000).select(((corner % 2) * 1000 + F.col("id") % 7).cast("double").alias("a"),
                                    (F.floor(corner / 2) * 5000 + F.col("id") % 5).cast("double").alias("b"))


def test_common_values_are_numbered_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("day"))
    numbered, _ = frequency_indices(rows, [("day", "n", None)])
    assert "BroadcastHashJoin" in (plan := numbered._jdf.queryExecution().executedPlan().toString()) and "SortMergeJoin" not in plan
    assert {(r.day, r.n) for r in numbered.distinct().collect()} == {("0", 0), ("1", 1), ("2", 2)}


def test_all_models_of_a_sweep_share_their_passes(spark):
    vector = F.array(F.col("id") % 97, F.col("id") % 31, F.col("id") % 11).cast("array<double>")
    features = spark.range(3000).select(F.lit("u").alias("userid"), F.lit("a").alias("artistid"), F.lit("d").alias("date"), vector.alias("features"))
    context = spark.sparkContext
    context.setJobGroup("sweep", "jobs of one sweep")
    try:
        costs = [r.cost for r in TG.kmeans_sweep(features).orderBy("k").collect()]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert costs[-1] < costs[0] and len(costs) == 8
    assert len(context.statusTracker().getJobIdsForGroup("sweep")) < 80

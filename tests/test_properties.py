"""Property checks of the upsert operators against plain Python versions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallow.operators.upsert import upsert_columns, upsert_rows

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3), st.integers(0, 50),
                          st.one_of(st.none(), st.text(alphabet="xyz", max_size=2))),
                max_size=12, unique_by=lambda r: (r[0], r[1], r[2]))
SCHEMA = "card string, t int, pos int, v string"


def _latest(base, updates):
    best = {}
    for side, part in ((0, base), (1, updates)):
        for card, t, pos, v in part:
            key = (card, t)
            if key not in best or (side, pos) > best[key][0]:
                best[key] = ((side, pos), v)
    return sorted((k[0], k[1], val[1]) for k, val in best.items())


@settings(max_examples=15, deadline=None)
@given(base=rows, updates=rows)
def test_upsert_rows_matches_python(spark, base, updates):
    b = spark.createDataFrame(base, SCHEMA)
    u = spark.createDataFrame(updates, SCHEMA)
    got = upsert_rows(b, u, ["card", "t"], "pos", "pos").select("card", "t", "v").collect()
    assert sorted((r.card, r.t, r.v) for r in got) == _latest(base, updates)


@settings(max_examples=10, deadline=None)
@given(base=st.dictionaries(st.sampled_from("abcd"), st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=4),
       updates=st.dictionaries(st.sampled_from("abcde"), st.one_of(st.none(), st.integers(0, 9)), max_size=4))
def test_upsert_columns_matches_python(spark, base, updates):
    b = spark.createDataFrame([(k, x, y) for k, (x, y) in base.items()], "card string, x int, y int")
    u = spark.createDataFrame([(k, v) for k, v in updates.items()], "card string, x int")
    got = {r.card: (r.x, r.y) for r in upsert_columns(b, u, ["card"], ["x"]).collect()}
    want = {k: (updates[k] if k in updates else x, y) for k, (x, y) in base.items()}
    want.update({k: (v, None) for k, v in updates.items() if k not in base})
    assert got == want


@settings(max_examples=8, deadline=None)
@given(data=st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(-100, 100)),
                     min_size=1, max_size=40, unique=True))
def test_ordered_positions_match_row_number(spark, data):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tallow.operators.ranking import ordered_positions

    df = spark.createDataFrame(data, "g string, v int")
    from tests.conftest import spark_rows

    got = ordered_positions(df, [F.col("v").desc()], group_cols=["g"], out="p")
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert spark_rows(got) == spark_rows(plain)


@settings(max_examples=8, deadline=None)
@given(data=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=40),
       block=st.integers(1, 16))
def test_previous_values_match_lag(spark, data, block):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tallow.operators.sequence import previous_values
    from tests.conftest import spark_rows

    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)], "seq long, k string, v int")
    eligible = F.col("v").isNotNull()
    got = previous_values(df, "k", "seq", ["v"], "p_", block, eligible).filter(eligible).select("seq", "p_v")
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.filter(eligible).select("seq", F.lag("v").over(w).alias("p_v"))
    assert spark_rows(got) == spark_rows(plain)


@settings(max_examples=8, deadline=None)
@given(points=st.lists(st.tuples(st.integers(0, 75), st.integers(0, 1000), st.integers(1, 500)),
                       min_size=2, max_size=8))
def test_weighted_slope_matches_least_squares(spark, points):
    import numpy as np
    import pytest

    from tallow.operators.regression import weighted_slope

    xs = {x for x, _, _ in points}
    df = spark.createDataFrame([("s", x, y, w) for x, y, w in points], "k string, x int, y long, w long")
    got = weighted_slope(df, ["k"], "x", "y", "w", exact=True).collect()
    if len(xs) < 2:
        assert got == []
        return
    x, y, w = (np.array(c, dtype=float) for c in zip(*points))
    slope = np.polyfit(x, y, 1, w=np.sqrt(w))[0]
    assert got[0].slope == pytest.approx(slope, rel=1e-9, abs=1e-9)

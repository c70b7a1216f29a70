"""Boundary cases on small tables built in the tests."""

import datetime as dt

import pytest

from tallow.functions import rules
from tallow.functions.geo import distance_km
from tallow.functions.messages import decode_fields, rejection_reason
from tallow.functions.timefmt import day_slot, to_epoch_seconds
from tallow.operators import metrics as M
from tallow.operators.ranking import rank_with_gaps
from tallow.operators.upsert import latest_per_key, upsert_columns
from tallow.plans import profiles as P
from tallow.plans import targeting as TG
from tallow.plans import trends as TR

STORED = "card_id string, transaction_dt long, member_id string, amount double, postcode string, pos_id string, status string"
MEMBERS = "card_id string, member_id string, member_joining_dt timestamp, card_purchase_dt string, country string, city string"


def test_profile_limit_of_ten_newest(spark):
    rows = [("c1", 1000 + i, "m1", float(10 * i), "00001", "p", "GENUINE") for i in range(1, 11)]
    rows += [("c1", 500, "m1", 99999.0, "00002", "p", "GENUINE"),      # older than the ten newest
             ("c1", 5000, "m1", 77777.0, "00003", "p", "FRAUD")]       # newest, but FRAUD
    stored = spark.createDataFrame(rows, STORED)
    members = spark.createDataFrame([("c1", "m1", dt.datetime(2010, 1, 1), "01/10", "X", "Y")], MEMBERS)
    scores = spark.createDataFrame([("m1", 300)], "member_id string, score int")
    p = P.card_profiles(stored, members, scores).collect()[0]
    assert p.ucl == pytest.approx(55 + 3 * 28.722813, abs=1e-6)
    assert (p.postcode, p.transaction_dt, p.score) == ("00001", 1010, 300)


def test_profile_edge_cards(spark):
    stored = spark.createDataFrame([("one", 1, "m", 250.0, "1", "p", "GENUINE"),
                                    ("fraud_only", 1, "m", 5.0, "1", "p", "FRAUD"),
                                    ("no_member", 1, "x", 7.0, "1", "p", "GENUINE")], STORED)
    members = spark.createDataFrame([("one", "m", None, None, None, None)], MEMBERS)
    scores = spark.createDataFrame([("m", None)], "member_id string, score int")
    got = {r.card_id: r for r in P.card_profiles(stored, members, scores).collect()}
    assert set(got) == {"one", "no_member"}
    assert got["one"].ucl == 250.0 and got["one"].score is None
    assert got["no_member"].member_id is None and got["no_member"].score is None


def test_latest_write_wins(spark):
    df = spark.createDataFrame([("c", 1, 1, "first"), ("c", 1, 2, "second"), ("c", 2, 0, "other")],
                               "card_id string, t long, line_no long, v string")
    got = {(r.card_id, r.t): r.v for r in latest_per_key(df, ["card_id", "t"], "line_no").collect()}
    assert got == {("c", 1): "second", ("c", 2): "other"}


def test_column_upsert(spark):
    base = spark.createDataFrame([("a", "p1", 1, 9.0), ("b", "p2", 2, 8.0)], "card_id string, postcode string, t long, ucl double")
    upd = spark.createDataFrame([("a", None, 5), ("z", "p9", 7)], "card_id string, postcode string, t long")
    got = {r.card_id: tuple(r) for r in upsert_columns(base, upd, ["card_id"], ["postcode", "t"]).collect()}
    assert got == {"a": ("a", None, 5, 9.0), "b": ("b", "p2", 2, 8.0), "z": ("z", "p9", 7, None)}


def test_distance_and_travel(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (12.5, 7.25, 12.5, 7.25), (None, 0.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    km = [r.km for r in df.select(distance_km("a", "b", "c", "d").alias("km")).collect()]
    assert km[0] == pytest.approx(111.189577, abs=1e-6) and km[1] == 0.0 and km[2] is None
    t = spark.createDataFrame([(111.189577, 0, 27), (111.189577, 0, 28), (0.0, 5, 5), (3.0, 5, 5)],
                              "km double, t1 long, t2 long")
    flags = [r.f for r in t.select(rules.impossible_travel("km", "t1", "t2").alias("f")).collect()]
    assert flags == [True, False, False, True]


def test_limit_score_and_verdict(spark):
    df = spark.createDataFrame([(100.0, 100.0, 200), (100.5, 100.0, 199), (None, 1.0, None)],
                               "amount double, ucl double, score int")
    out = df.select(rules.over_limit("amount", "ucl").alias("o"), rules.low_score("score").alias("l"))
    out = out.withColumn("v", rules.verdict("o", "l")).collect()
    assert [(r.o, r.l, r.v) for r in out] == [(False, False, "GENUINE"), (True, True, "FRAUD"),
                                             (None, None, "FRAUD")]


def test_message_decoding(spark):
    # Made-up messages covering each rejection reason and a bare-number card id.
    values = [None, '{"card_id":"01","amount":1', '{"card_id":"01","score":5}',
              '{"card_id":123,"amount":2.5,"transaction_dt":"01-02-2018 00:00:00"}',
              '{"card_id":"7","transaction_dt":"01/02-2018 00:00:00"}',
              '{"card_id":"8"} trailing', '{"card_id":"8"}{"card_id":"9"}', '[1]']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    tagged = df.select("seq", rejection_reason("value").alias("r"), *decode_fields("value")).collect()
    assert [r.r for r in tagged] == ["null", "malformed", "unknown_key", None, None,
                                     "malformed", "malformed", "malformed"]
    assert (tagged[3].card_id, tagged[3].amount, tagged[3].transaction_dt) == ("123", 2.5, 1517443200)
    assert tagged[4].amount is None and tagged[4].transaction_dt is None


def test_strict_times_and_slots(spark):
    df = spark.createDataFrame([("25-07-2016 04:52:07",), ("31-02-2017 10:00:00",), ("2017-03-05 10:00:00",),
                                ("",), ("25-07-20160 04:52:07",)], "s string")
    assert [r.t for r in df.select(to_epoch_seconds("s").alias("t")).collect()] == [1469422327, None, None, None, None]
    hours = spark.createDataFrame([(h,) for h in (0, 6, 7, 12, 13, 18, 19, 23)], "h int")
    assert [r.s for r in hours.select(day_slot("h").alias("s")).collect()] == [0, 0, 25, 25, 50, 50, 75, 75]


def _buckets(spark, rows):
    return spark.createDataFrame(rows, "song_id string, play_date date, slot int, plays long")


D24, D25, D26 = dt.date(2018, 12, 24), dt.date(2018, 12, 25), dt.date(2018, 12, 26)


def test_trend_slope_hand_case(spark):
    b = _buckets(spark, [("s", D24, x, y) for x, y in zip((0, 25, 50, 75), (2, 4, 8, 10))])
    got = TR.trend_scores(b, D25, D25).collect()[0]
    assert got.slope == pytest.approx(0.108303, abs=1e-6) and got.score == pytest.approx(0.400720, abs=1e-6)
    flat = TR.trend_scores(b, D25, D25, recency=False).collect()[0]
    assert flat.slope == pytest.approx(0.1168, abs=1e-6) and flat.score == pytest.approx(0.43216, abs=1e-6)
    rev = _buckets(spark, [("s", D24, x, y) for x, y in zip((0, 25, 50, 75), (10, 8, 4, 2))])
    neg = TR.trend_scores(rev, D25, D25, recency=False).collect()[0]
    assert neg.slope == pytest.approx(-0.1168, abs=1e-6)


def test_point_at_mean_is_dropped(spark):
    b = _buckets(spark, [("s", D24, x, y) for x, y in zip((0, 25, 50, 75), (1, 2, 4, 9))])
    got = TR.trend_scores(b, D25, D25, recency=False).collect()[0]
    assert got.slope == pytest.approx(0.108293, abs=1e-6)


def test_sparse_day_stop_or_skip(spark):
    rows = [("s", D24, 0, 3), ("s", D24, 25, 5)] + [("s", D25, x, y) for x, y in zip((0, 25, 50, 75), (1, 3, 6, 9))]
    b = _buckets(spark, rows)
    assert TR.trend_scores(b, D25, D26, on_sparse="stop").count() == 0
    assert [r.chart_day for r in TR.trend_scores(b, D25, D26, on_sparse="skip").collect()] == [D26]


def test_baseline_rounding(spark):
    b = _buckets(spark, [("s", D24, x, y) for x, y in zip((0, 25, 50, 75), (2, 4, 8, 10))] + [("t", D24, 0, 5)])
    got = {r.song_id: r for r in TR.song_baseline(b).collect()}
    assert (got["s"].bucket_mean, got["s"].bucket_sd) == (6.0, 3.7)
    assert got["t"].bucket_sd == 0.0


def test_top_artist_ties_and_cluster_ids(spark):
    counts = spark.createDataFrame([(0, "a", 3), (0, "b", 3), (0, "c", 1)], "cohort int, artistid string, plays long")
    assert sorted(r.artistid for r in TG.cohort_top_artists(counts).collect()) == ["a", "b"]
    aud = spark.createDataFrame([("u1", "a"), ("u2", "a"), ("u3", "a"), ("u4", "b"), ("u5", "c")],
                                "userid string, topartistid string")
    got = sorted((r.userid, r.rank) for r in rank_with_gaps(aud, "topartistid").collect())
    assert [g[1] for g in got] == [1, 1, 1, 4, 5]


def test_click_through_quarter(spark):
    aud = spark.createDataFrame([(u, 0, "a") for u in ("u1", "u2", "u3", "u4")],
                                "userid string, cohort int, topartistid string")
    clicks = spark.createDataFrame([("n1", "u1", "20181201"), ("n1", "u1", "20181202"), ("n1", None, "x")],
                                   "notificationid string, userid string, date_orig string")
    na = spark.createDataFrame([("n1", "a"), ("n2", "zz")], "notificationid string, artistid string")
    got = TG.click_through(aud, clicks, na).collect()
    assert [(r.notificationid, r.notified, r.clicked, r.ctr) for r in got] == [("n1", 4, 1, 0.25)]
    literal = {r.notificationid: r.ctr for r in TG.click_through(aud, clicks, na, "matched").collect()}
    assert literal == {"n1": 1.0, None: 0.0}


def test_metrics_hand_case(spark):
    preds = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("b", "b")], "gender string, prediction string")
    acc = M.accuracy(preds, "gender", "prediction").collect()[0]
    assert (acc.accuracy, acc.accuracy_pct) == (0.75, 75.0)
    per = {r.gender: r for r in M.class_metrics(preds, "gender", "prediction").collect()}
    assert per["a"].precision == 1.0 and per["b"].precision == pytest.approx(2 / 3)
    assert per["a"].recall == 0.5 and per["b"].recall == 1.0
    wide = {r.gender: (r.a, r.b) for r in M.confusion_matrix(preds, "gender", "prediction", ["a", "b"]).collect()}
    assert wide == {"a": (1, 1), "b": (0, 2)}
    w = M.weighted_metrics(M.class_metrics(preds, "gender", "prediction")).collect()[0]
    assert w.weighted_f1 == pytest.approx(0.733333, abs=1e-6)


def test_two_day_window_by_day(spark):
    D23 = dt.date(2018, 12, 23)
    rows = [("s", D23, x, y) for x, y in zip((0, 25, 50), (1, 2, 3))] + [("s", D24, x, y) for x, y in zip((0, 25, 50), (5, 6, 9))]
    b = _buckets(spark, rows)
    by_slot = TR.trend_scores(b, D25, D25, window_days=2, recency=False).collect()
    by_day = TR.trend_scores(b, D25, D25, window_days=2, recency=False, x_axis="day").collect()
    assert len(by_slot) == 1 and len(by_day) == 1
    assert by_day[0].slope > 0 and by_slot[0].slope > 0

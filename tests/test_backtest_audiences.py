"""The backtest of the fraud rules and the audience comparisons, against SQL and plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallow.jobs import fraud, listeners
from tallow.operators.sequence import recent_values
from tallow.plans.audiences import related_artists
from tallow.plans.backtest import judge_history
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (fraud.backtest_fraud_rules, fraud.RULE_OUTCOMES_SQL),
    (listeners.related_artists, listeners.RELATED_ARTISTS_SQL),
    (listeners.notification_uplift, listeners.NOTIFICATION_UPLIFT_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.fixture(scope="module")
def history():
    """One card holds a third of the rows; amounts and places are partly missing."""
    rng = random.Random(7)
    rows = []
    for card, n in [("busy", 200), ("one", 1), *((f"c{i}", rng.randrange(1, 60)) for i in range(13))]:
        for t in sorted(rng.sample(range(5000), n)):
            rows.append((card, t, rng.choice([None, 10.0, 20.0, rng.random() * 100]), rng.choice([None, "1", "2"]),
                         rng.choice(["GENUINE", "GENUINE", "FRAUD", "genuine", None])))
    return rows


@pytest.mark.parametrize("block", [1, 300, 1 << 20])
def test_what_was_known_before_each_row(spark, history, block):
    table = spark.createDataFrame(history, "card_id string, t long, amount double, postcode string, status string").repartition(4)
    got = recent_values(table, "card_id", "t", {"spent": (["amount"], 10, F.col("status") == "GENUINE"), "seen": (["t", "postcode"], 1, None)}, block)
    by_card = {}
    for card, t, amount, postcode, status in sorted(history, key=lambda r: r[:2]):
        earlier = by_card.setdefault(card, [])
        earlier.append((t, amount, postcode, status))
    for row in got.collect():
        earlier = [r for r in by_card[row.card_id] if r[0] < row.t]
        assert [s.amount for s in row.spent] == [r[1] for r in earlier if r[3] == "GENUINE"][-10:]
        assert [tuple(s) for s in row.seen] == [(r[0], r[2]) for r in earlier][-1:]


def test_rules_judge_by_earlier_rows_alone(spark):
    rows = [("a", 1000, 10.0, "1", "GENUINE"), ("a", 2000, 10.0, "1", "GENUINE"), ("a", 3000, 10.0, "2", "FRAUD"),
            ("a", 3001, 11.0, "1", "GENUINE"), ("a", 9000, None, "1", "GENUINE ")]
    judged = judge_history(
        spark.createDataFrame(rows, "card_id string, transaction_dt long, amount double, postcode string, status string"),
        spark.createDataFrame([("a", "m")], "card_id string, member_id string"), spark.createDataFrame([("m", 500)], "member_id string, score int"),
        spark.createDataFrame([("1", 0.0, 0.0), ("2", 0.0, 9.0)], "postcode string, lat double, lon double"))
    got = {r.transaction_dt: (r.over_limit, r.low_score, r.impossible_travel, r.verdict, r.status) for r in judged.collect()}
    assert got == {1000: (None, False, None, "FRAUD", "GENUINE"), 2000: (False, False, False, "GENUINE", "GENUINE"),
                   3000: (False, False, False, "GENUINE", "FRAUD"), 3001: (True, False, True, "FRAUD", "GENUINE")}


@pytest.mark.parametrize("many", [1, 3, 8, 500])
def test_related_artists_match_all_pairs(spark, many):
    rng = random.Random(many)
    plays = [(f"u{rng.randrange(60)}", f"a{rng.randrange(40)}") for _ in range(250)]
    plays += [(device, f"a{i}") for device in ("device", "kiosk", "shop") for i in range(40) if rng.random() < 0.8]
    plays += [(None, "a1"), ("u1", None), plays[0]]
    audience = {}
    for user, artist in plays:
        if user and artist:
            audience.setdefault(artist, set()).add(user)
    want = set()
    for a, mine in audience.items():
        scored = sorted((-len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in audience.items()
                        if a != b and len(mine & theirs) >= 2)
        want |= {(a, i, b, n, -s) for i, (s, b, n) in enumerate(scored[:10], 1)}
    got = related_artists(spark.createDataFrame(plays, "userid string, artistid string"), many=many)
    assert {tuple(r) for r in got.collect()} == want

import pytest

from tallow.jobs import cards
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql, columns", [
    (cards.load_card_history, cards.STORED_HISTORY_SQL,
     ["card_id", "transaction_dt", "member_id", "amount", "postcode", "pos_id", "status"]),
    (cards.quarantine_card_history, cards.UNPARSABLE_HISTORY_SQL, ["line_no", "card_id", "transaction_dt"]),
    (cards.genuine_recent_transactions, cards.RECENT_GENUINE_SQL,
     ["card_id", "transaction_dt", "member_id", "amount", "postcode", "pos_id", "status", "txrank"]),
    (cards.card_spend_stats, cards.SPEND_STATS_SQL, ["card_id", "moving_average", "std_dev"]),
    (cards.card_last_transaction, cards.LAST_TRANSACTION_SQL, ["card_id", "postcode", "transaction_dt"]),
    (cards.dedupe_card_members, cards.DISTINCT_MEMBERS_SQL, None),
    (cards.card_profiles, cards.CARD_PROFILES_SQL,
     ["card_id", "ucl", "postcode", "transaction_dt", "score", "member_id", "member_joining_dt",
      "card_purchase_dt", "country", "city"]),
    (cards.import_member_scores_snapshot, cards.MEMBER_SCORES_SQL, ["member_id", "score"]),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_card_jobs_match_sql(spark, request, folder, job, sql, columns):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables, columns)


def test_amount_quantiles_within_rank_error(spark, sf01):
    import math

    from tests.conftest import duck_rows

    got = {r.card_id: r for r in cards.card_amount_quantiles_approx(spark, sf01).collect()}
    amounts = {}
    for card_id, amount in duck_rows(
            f"WITH {cards._STORED_SQL} SELECT card_id, amount FROM stored "
            "WHERE status = 'GENUINE' AND amount IS NOT NULL", sf01):
        amounts.setdefault(card_id, []).append(amount)
    assert got.keys() == amounts.keys()
    for card_id, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[card_id]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if round(v, 6) == round(value, 6)]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_history_load_publishes_both_tables(spark, sf01):
    from tallow.plans import profiles as P
    from tallow.session import scratch_path
    from tallow.sources.history import read_history
    from tallow.sources.store import VersionedTable
    from tests.conftest import spark_rows

    root = scratch_path(spark, "load")
    raw = read_history(spark, f"{sf01}/card_transactions.parquet")
    stored = P.publish_history(raw, VersionedTable(spark, f"{root}/stored"), VersionedTable(spark, f"{root}/q"))
    quarantined = VersionedTable(spark, f"{root}/q").read()
    assert spark_rows(stored) == spark_rows(cards.load_card_history(spark, sf01))
    assert quarantined.count() + raw.filter("transaction_dt is not null").count() >= raw.count()
    reloaded = P.publish_history(raw, VersionedTable(spark, f"{root}/stored"), VersionedTable(spark, f"{root}/q"))
    assert spark_rows(reloaded) == spark_rows(stored)

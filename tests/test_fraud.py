import json

import pytest

from tallow.jobs import fraud
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (fraud.decode_transaction_messages, fraud.DECODED_MESSAGES_SQL),
    (fraud.quarantine_transaction_messages, fraud.REJECTED_MESSAGES_SQL),
    (fraud.latest_postcode_coordinates, fraud.LATEST_POSTCODES_SQL),
    (fraud.live_transactions_with_profile, fraud.ENRICHED_MESSAGES_SQL),
    (fraud.lookup_profile, fraud.PROFILE_LOOKUP_SQL),
    (fraud.previous_card_location, fraud.PREVIOUS_LOCATION_SQL),
    (fraud.transaction_travel_distance, fraud.TRAVEL_DISTANCE_SQL),
    (fraud.fraud_rule_flags, fraud.RULE_FLAGS_SQL),
    (fraud.score_transactions_batch, fraud.SCORED_TRANSACTIONS_SQL),
    (fraud.fraud_rule_counts, fraud.RULE_COUNTS_SQL),
    (fraud.daily_fraud_summary, fraud.DAILY_SUMMARY_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_fraud_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_verdict_json_round_trips(spark, sf01):
    got = {r.seq: json.loads(r.verdict_json) for r in fraud.encode_verdict_json(spark, sf01).collect()}
    scored = {r.seq: r for r in fraud.score_transactions_batch(spark, sf01).collect()}
    assert got.keys() == scored.keys()
    for seq, obj in got.items():
        row = scored[seq]
        for key in ("card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "status"):
            assert obj.get(key) == row[key]


@pytest.mark.parametrize("block", [1, 7, 100])
def test_previous_location_blocks_agree(spark, sf01, block):
    """Small blocks split every card over many blocks; results must not change."""
    from pyspark.sql import functions as F

    from tallow.jobs import cards
    from tallow.plans import fraud as FR

    decoded = FR.decoded_messages(spark.read.parquet(f"{sf01}/txn_messages.parquet"))
    enriched = FR.attach_profile(decoded, cards.card_profiles(spark, sf01))
    rows = (FR.with_previous_location(enriched, block)
              .filter(F.col("transaction_dt").isNotNull())
              .select("seq", "card_id", "prev_postcode", "prev_transaction_dt"))
    assert_same_rows(rows, fraud.PREVIOUS_LOCATION_SQL, sf01)

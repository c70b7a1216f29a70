"""Streaming jobs over the live transaction topic, and the profile refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallow.jobs import fraud as fraud_sql
from tallow.jobs.cards import card_profiles, profile_ctes_sql, stored_history
from tallow.plans import fraud as FR
from tallow.plans import profiles as P
from tallow.plans.refresh import ProfileStore, refresh_profiles
from tallow.operators.upsert import upsert_columns
from tallow.session import scratch_path
from tallow.sources.profiles import publish_profiles
from tallow.sources.store import VersionedTable
from tallow.streaming import scoring as S
from tallow.streaming import totals as TT
from tallow.streaming.source import PARTITIONED_SCHEMA, TOPIC_SCHEMA, file_transaction_stream
from tallow.tables import read_table, table_path


def run_scoring(spark: SparkSession, topic_path: str, profiles: DataFrame, coordinates: DataFrame,
                outputs: S.StreamOutputs, profile_version: int = 0, files_per_trigger: int | None = None,
                topic: S.Topic = S.ORDERED_TOPIC) -> None:
    """Score everything in the topic folder that the checkpoint has not seen."""
    schema = PARTITIONED_SCHEMA if topic.within else TOPIC_SCHEMA
    raw = file_transaction_stream(spark, topic_path, files_per_trigger, schema=schema)
    S.run_available(S.start_scoring(raw, profiles, coordinates, outputs, profile_version, available_now=True, topic=topic))


def _scored_run(spark, tables_dir, messages: str = "txn_messages", topic: S.Topic = S.ORDERED_TOPIC) -> S.StreamOutputs:
    root = scratch_path(spark, "scoring")
    table = VersionedTable(spark, f"{root}/profiles")
    publish_profiles(card_profiles(spark, tables_dir), table)
    coords = FR.latest_postcodes(read_table(spark, tables_dir, "postcodes"))
    outputs = S.StreamOutputs(root)
    run_scoring(spark, table_path(tables_dir, messages), table.read(), coords, outputs, table.versions()[-1], topic=topic)
    return outputs


def score_transaction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows saved by the scoring stream over the whole topic."""
    return S.read_scored(spark, _scored_run(spark, tables_dir))


def score_partitioned_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows of a topic with several partitions, each card followed in its partition's order."""
    outputs = _scored_run(spark, tables_dir, "txn_topic", S.PARTITIONED_TOPIC)
    return S.read_scored(spark, outputs, S.PARTITIONED_TOPIC)


def stream_append_scored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with the stream's scored rows written over it by key."""
    return S.history_with_stream(spark, stored_history(spark, tables_dir), _scored_run(spark, tables_dir))


def _last_location(spark, tables_dir) -> DataFrame:
    root = scratch_path(spark, "last_location")
    raw = file_transaction_stream(spark, table_path(tables_dir, "txn_messages"))
    S.run_available(TT.start_last_location(raw, root, available_now=True))
    return TT.read_last_location(spark, root)


def stream_card_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-card last postcode and time after the whole live stream."""
    return _last_location(spark, tables_dir)


def stream_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, decoded, rejected and timed over the whole live stream."""
    root = scratch_path(spark, "message_counts")
    raw = file_transaction_stream(spark, table_path(tables_dir, "txn_messages"))
    S.run_available(TT.start_message_counts(raw, root, available_now=True))
    return TT.read_message_counts(spark, root)


def upsert_profile_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card profiles with last postcode and time overwritten from the stream state."""
    state = _last_location(spark, tables_dir).select(
        "card_id", F.col("last_postcode").alias("postcode"),
        F.col("last_transaction_dt").alias("transaction_dt"))
    return upsert_columns(card_profiles(spark, tables_dir), state, ["card_id"], ["postcode", "transaction_dt"])


def refresh_card_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled refresh into a fresh store; returns the published profiles."""
    store = ProfileStore(spark, scratch_path(spark, "profile_store"))
    refresh_profiles(stored_history(spark, tables_dir), read_table(spark, tables_dir, "card_members"),
                     read_table(spark, tables_dir, "member_scores"), store)
    return store.profiles.read().select(*P.PROFILE_COLUMNS)


def refresh_profiles_with_live_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the live topic, then publish the profiles of the history with the saved transactions in it."""
    history = S.history_with_stream(spark, stored_history(spark, tables_dir), _scored_run(spark, tables_dir))
    table = VersionedTable(spark, scratch_path(spark, "live_profiles"))
    publish_profiles(P.card_profiles(history, read_table(spark, tables_dir, "card_members"),
                                     read_table(spark, tables_dir, "member_scores")), table)
    return table.read().select(*P.PROFILE_COLUMNS)


LAST_LOCATION_SQL = f"""WITH {fraud_sql._DECODE_SQL}
SELECT card_id, arg_max(postcode, seq) AS last_postcode, arg_max(transaction_dt, seq) AS last_transaction_dt
FROM decoded WHERE transaction_dt IS NOT NULL AND card_id IS NOT NULL GROUP BY card_id"""

MESSAGE_COUNTS_SQL = f"""WITH {fraud_sql._DECODE_SQL}
SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS decoded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM decoded WHERE transaction_dt IS NOT NULL) AS timed
FROM tagged"""

# Messages numbered through the partitions, which are far apart; cards are followed within each.
_TOPIC_SCORE_SQL = (fraud_sql._SCORE_SQL.replace("FROM txn_messages", "FROM numbered")
                    .replace("PARTITION BY card_id ORDER BY seq", "PARTITION BY card_id, seq // 1000000000000 ORDER BY seq"))
SCORED_TOPIC_SQL = f"""WITH numbered AS (
  SELECT *, topic_partition::BIGINT * 1000000000000 + row_number() OVER (ORDER BY topic_offset, message_id) AS seq FROM txn_topic
),
{_TOPIC_SCORE_SQL}
SELECT n.message_id, n.topic_partition, n.topic_offset, s.card_id, s.member_id, s.amount, s.pos_id, s.postcode, s.transaction_dt,
       s.over_limit, s.low_score, s.impossible_travel, s.status
FROM scored s JOIN numbered n USING (seq)"""

_APPENDED_SQL = f"""{fraud_sql._SCORE_SQL},
writes AS (
  SELECT card_id, transaction_dt, member_id, amount, postcode, pos_id, status, 0 AS side, 0 AS pos FROM stored
  UNION ALL
  SELECT card_id, transaction_dt, member_id, amount, postcode, pos_id, status, 1, seq FROM scored
  WHERE transaction_dt IS NOT NULL AND card_id IS NOT NULL
),
appended AS (
  SELECT card_id, transaction_dt, member_id, amount, postcode, pos_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id, transaction_dt ORDER BY side DESC, pos DESC) AS rn
    FROM writes) WHERE rn = 1
)"""

APPENDED_HISTORY_SQL = f"WITH {_APPENDED_SQL} SELECT * FROM appended"

LIVE_PROFILES_SQL = f"""WITH {_APPENDED_SQL},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) AS place
                 FROM appended WHERE status = 'GENUINE') WHERE place <= 10
)
SELECT n.card_id, avg(amount) + 3 * stddev_pop(amount) AS ucl, arg_max(postcode, transaction_dt) FILTER (WHERE place = 1) AS postcode,
       max(transaction_dt) AS transaction_dt, any_value(ms.score) AS score, any_value(m.member_id) AS member_id,
       any_value(m.member_joining_dt) AS member_joining_dt, any_value(m.card_purchase_dt) AS card_purchase_dt,
       any_value(m.country) AS country, any_value(m.city) AS city
FROM newest n LEFT JOIN members m ON m.card_id = n.card_id LEFT JOIN member_scores ms ON ms.member_id = m.member_id
GROUP BY n.card_id"""

UPSERTED_PROFILES_SQL = f"""WITH {fraud_sql._SCORE_SQL},
state AS (
  SELECT card_id, arg_max(postcode, seq) AS last_postcode, arg_max(transaction_dt, seq) AS last_dt
  FROM decoded WHERE transaction_dt IS NOT NULL AND card_id IS NOT NULL GROUP BY card_id
)
SELECT coalesce(p.card_id, s.card_id) AS card_id, p.ucl,
       CASE WHEN s.card_id IS NOT NULL THEN s.last_postcode ELSE p.postcode END AS postcode,
       CASE WHEN s.card_id IS NOT NULL THEN s.last_dt ELSE p.transaction_dt END AS transaction_dt,
       p.score, p.member_id, p.member_joining_dt, p.card_purchase_dt, p.country, p.city
FROM profiles p FULL OUTER JOIN state s ON s.card_id = p.card_id"""

# A first refresh imports only card holder rows with a joining time (the import mark).
REFRESHED_PROFILES_SQL = f"""WITH {profile_ctes_sql("member_joining_dt IS NOT NULL")}
SELECT * FROM profiles"""

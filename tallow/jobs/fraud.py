"""Batch fraud scoring jobs over the live transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallow.jobs.cards import card_profiles, profile_ctes_sql, stored_history
from tallow.plans import fraud as FR
from tallow.plans.backtest import judge_history, rule_outcomes
from tallow.session import scratch_path
from tallow.sources.store import VersionedTable
from tallow.tables import read_table


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "txn_messages")


def _enriched(spark, tables_dir) -> DataFrame:
    decoded = FR.decoded_messages(_messages(spark, tables_dir))
    return FR.attach_profile(decoded, card_profiles(spark, tables_dir))


def _coordinates(spark, tables_dir) -> DataFrame:
    return FR.latest_postcodes(read_table(spark, tables_dir, "postcodes"))


def scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scoring columns of every decoded live transaction."""
    return FR.score_transactions(FR.decoded_messages(_messages(spark, tables_dir)),
                                 card_profiles(spark, tables_dir), _coordinates(spark, tables_dir))


def decode_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions of the decodable live messages; the others are published to a
    quarantine table."""
    quarantine = VersionedTable(spark, scratch_path(spark, "message_quarantine"))
    return FR.decode_and_set_aside(_messages(spark, tables_dir), quarantine)


def quarantine_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live messages that cannot be decoded, with the reason."""
    return FR.rejected_messages(_messages(spark, tables_dir))


def latest_postcode_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One coordinate row per postcode, the last line winning."""
    return _coordinates(spark, tables_dir)


def live_transactions_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded live transactions with their card profile attributes."""
    return _enriched(spark, tables_dir).select(
        "seq", "card_id", "amount", "postcode", "transaction_dt", "ucl", "score",
        "profile_postcode", "profile_transaction_dt")


def lookup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every card that occurs in the live transactions, if it has one."""
    return FR.lookup_profile(card_profiles(spark, tables_dir), FR.decoded_messages(_messages(spark, tables_dir)))


def previous_card_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous known postcode and time of each timed live transaction."""
    rows = FR.with_previous_location(_enriched(spark, tables_dir))
    return (rows.filter(F.col("transaction_dt").isNotNull())
                .select("seq", "card_id", "prev_postcode", "prev_transaction_dt"))


def transaction_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and time gap from the card's previous location."""
    rows = FR.with_travel(FR.with_previous_location(_enriched(spark, tables_dir)),
                          _coordinates(spark, tables_dir))
    return rows.filter(F.col("transaction_dt").isNotNull()).select("seq", "card_id", "km", "gap_seconds")


def fraud_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three rule flags of every decoded live transaction."""
    return scored_transactions(spark, tables_dir).select("seq", "card_id", *FR.FLAG_COLUMNS)


def score_transactions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GENUINE or FRAUD verdict of every decoded live transaction."""
    return scored_transactions(spark, tables_dir).select(*FR.SCORED_COLUMNS)


def fraud_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of scored, flagged, unevaluable and FRAUD transactions."""
    return FR.rule_counts(scored_transactions(spark, tables_dir))


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction day: volume, value and FRAUD share."""
    return FR.daily_summary(scored_transactions(spark, tables_dir))


def encode_verdict_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored transaction as a JSON text with its verdict."""
    return FR.verdict_json(scored_transactions(spark, tables_dir))


def backtest_fraud_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rules would have judged the stored history, against its recorded statuses."""
    return rule_outcomes(judge_history(
        stored_history(spark, tables_dir, ("amount", "postcode", "status")), read_table(spark, tables_dir, "card_members"),
        read_table(spark, tables_dir, "member_scores"), _coordinates(spark, tables_dir)))


_TIME_OK = r"regexp_full_match(v->>'transaction_dt', '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')"

_DECODE_SQL = rf"""
tagged AS (
  SELECT seq, value AS v,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN len(list_filter(json_keys(value), lambda k: k NOT IN
              ('card_id', 'member_id', 'amount', 'pos_id', 'postcode', 'transaction_dt'))) > 0
           THEN 'unknown_key'
    END AS reason
  FROM txn_messages
),
decoded AS (
  SELECT seq, v->>'card_id' AS card_id, v->>'member_id' AS member_id,
         CASE WHEN json_type(v, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(v, '$.amount') AS DOUBLE) END AS amount,
         v->>'pos_id' AS pos_id, v->>'postcode' AS postcode,
         CASE WHEN {_TIME_OK}
              THEN CAST(epoch(try_strptime(v->>'transaction_dt', '%d-%m-%Y %H:%M:%S')) AS BIGINT)
         END AS transaction_dt
  FROM (SELECT seq, reason, CASE WHEN reason IS NULL THEN v END AS v FROM tagged) WHERE reason IS NULL
)"""

DECODED_MESSAGES_SQL = f"WITH {_DECODE_SQL} SELECT * FROM decoded"

REJECTED_MESSAGES_SQL = f"WITH {_DECODE_SQL} SELECT seq, v AS value, reason FROM tagged WHERE reason IS NOT NULL"

LATEST_POSTCODES_SQL = """
SELECT postcode, lat, lon, city, state_name, post_id FROM (
  SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY line_no DESC) AS rn FROM postcodes)
WHERE rn = 1"""

_SCORE_SQL = rf"""{profile_ctes_sql()},
{_DECODE_SQL},
enriched AS (
  SELECT d.*, p.ucl, p.score, p.postcode AS profile_postcode, p.transaction_dt AS profile_transaction_dt
  FROM decoded d LEFT JOIN profiles p ON p.card_id = d.card_id
),
prev AS (
  SELECT *,
    CASE WHEN card_id IS NULL THEN NULL
         WHEN row_number() OVER w = 1 THEN profile_postcode
         ELSE lag(postcode) OVER w END AS prev_postcode,
    CASE WHEN card_id IS NULL THEN NULL
         WHEN row_number() OVER w = 1 THEN profile_transaction_dt
         ELSE lag(transaction_dt) OVER w END AS prev_transaction_dt
  FROM enriched WHERE transaction_dt IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY seq)
),
located AS (
  SELECT * FROM prev
  UNION ALL BY NAME
  SELECT *, CAST(NULL AS VARCHAR) AS prev_postcode, CAST(NULL AS BIGINT) AS prev_transaction_dt
  FROM enriched WHERE transaction_dt IS NULL
),
coords AS ({LATEST_POSTCODES_SQL}),
travel AS (
  SELECT l.*,
    CASE WHEN a.lat IS NULL OR a.lon IS NULL OR b.lat IS NULL OR b.lon IS NULL THEN NULL
         WHEN a.lat = b.lat AND a.lon = b.lon THEN 0.0
         ELSE degrees(acos(least(greatest(
                sin(radians(a.lat)) * sin(radians(b.lat))
                + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon) - radians(b.lon)),
              -1.0), 1.0))) * 60 * 1.1515 * 1.609344 END AS km,
    abs(l.transaction_dt - l.prev_transaction_dt) AS gap_seconds
  FROM located l
  LEFT JOIN coords a ON a.postcode = l.postcode
  LEFT JOIN coords b ON b.postcode = l.prev_postcode
),
flagged AS (
  SELECT *, amount > ucl AS over_limit, score < 200 AS low_score,
         km > 4 * gap_seconds AS impossible_travel
  FROM travel
),
scored AS (
  SELECT *, CASE WHEN coalesce(over_limit, true) OR coalesce(low_score, true)
                      OR coalesce(impossible_travel, true) THEN 'FRAUD' ELSE 'GENUINE' END AS status
  FROM flagged
)"""

ENRICHED_MESSAGES_SQL = f"""WITH {_SCORE_SQL}
SELECT seq, card_id, amount, postcode, transaction_dt, ucl, score, profile_postcode, profile_transaction_dt
FROM enriched"""

PROFILE_LOOKUP_SQL = f"""WITH {_DECODE_SQL}, {profile_ctes_sql()}
SELECT c.card_id, p.card_id IS NOT NULL AS found, p.ucl, p.score, p.postcode, p.transaction_dt
FROM (SELECT DISTINCT card_id FROM decoded WHERE card_id IS NOT NULL) c LEFT JOIN profiles p USING (card_id)"""

PREVIOUS_LOCATION_SQL = f"""WITH {_SCORE_SQL}
SELECT seq, card_id, prev_postcode, prev_transaction_dt FROM prev"""

TRAVEL_DISTANCE_SQL = f"""WITH {_SCORE_SQL}
SELECT seq, card_id, km, gap_seconds FROM travel WHERE transaction_dt IS NOT NULL"""

RULE_FLAGS_SQL = f"""WITH {_SCORE_SQL}
SELECT seq, card_id, over_limit, low_score, impossible_travel FROM scored"""

SCORED_TRANSACTIONS_SQL = f"""WITH {_SCORE_SQL}
SELECT seq, card_id, member_id, amount, pos_id, postcode, transaction_dt,
       over_limit, low_score, impossible_travel, status FROM scored"""

RULE_COUNTS_SQL = f"""WITH {_SCORE_SQL}
SELECT count(*) AS scored, count(*) FILTER (WHERE over_limit) AS over_limit,
       count(*) FILTER (WHERE low_score) AS low_score,
       count(*) FILTER (WHERE impossible_travel) AS impossible_travel,
       count(*) FILTER (WHERE over_limit IS NULL OR low_score IS NULL OR impossible_travel IS NULL)
         AS unevaluable,
       count(*) FILTER (WHERE status = 'FRAUD') AS fraud
FROM scored"""

DAILY_SUMMARY_SQL = f"""WITH {_SCORE_SQL}
SELECT CAST(to_timestamp(transaction_dt) AT TIME ZONE 'UTC' AS DATE) AS txn_date,
       count(*) AS transactions, count(*) FILTER (WHERE status = 'FRAUD') AS fraud,
       coalesce(sum(amount), 0.0) AS amount_total,
       coalesce(sum(amount) FILTER (WHERE status = 'FRAUD'), 0.0) AS fraud_amount
FROM scored GROUP BY 1"""


_RULES = ("over_limit", "low_score", "impossible_travel", "verdict")

RULE_OUTCOMES_SQL = f"""WITH {profile_ctes_sql()}, coords AS ({LATEST_POSTCODES_SQL}),
limits AS (
  SELECT card_id, transaction_dt, avg(amount) OVER w + 3 * stddev_pop(amount) OVER w AS ucl FROM stored WHERE status = 'GENUINE'
  WINDOW w AS (PARTITION BY card_id ORDER BY transaction_dt ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
placed AS (
  SELECT *, lag(postcode) OVER w AS prev_postcode, lag(transaction_dt) OVER w AS prev_dt FROM stored
  WINDOW w AS (PARTITION BY card_id ORDER BY transaction_dt)
),
known AS (
  SELECT p.*, l.ucl, ms.score, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM placed p ASOF LEFT JOIN limits l ON p.card_id = l.card_id AND p.transaction_dt > l.transaction_dt
  LEFT JOIN members m ON m.card_id = p.card_id LEFT JOIN member_scores ms ON ms.member_id = m.member_id
  LEFT JOIN coords a ON a.postcode = p.postcode LEFT JOIN coords b ON b.postcode = p.prev_postcode
  WHERE p.status IN ('GENUINE', 'FRAUD')
),
flags AS (
  SELECT status, amount > ucl * (1 + 1e-9) AS over_limit, score < 200 AS low_score,
         CASE WHEN lat1 IS NULL OR lat2 IS NULL THEN NULL WHEN lat1 = lat2 AND lon1 = lon2 THEN 0.0
              ELSE degrees(acos(least(greatest(sin(radians(lat1)) * sin(radians(lat2))
                   + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1) - radians(lon2)), -1.0), 1.0)))
                   * 60 * 1.1515 * 1.609344 END > 4 * (transaction_dt - prev_dt) AS impossible_travel
  FROM known
),
judged AS (SELECT *, coalesce(over_limit, true) OR coalesce(low_score, true) OR coalesce(impossible_travel, true) AS verdict FROM flags)
""" + " UNION ALL ".join(f"""
SELECT '{rule}' AS rule, count(*) FILTER (WHERE {rule} AND status = 'FRAUD') AS flagged_fraud,
       count(*) FILTER (WHERE NOT {rule} AND status = 'FRAUD') AS passed_fraud,
       count(*) FILTER (WHERE {rule} IS NULL AND status = 'FRAUD') AS unknown_fraud,
       count(*) FILTER (WHERE {rule} AND status = 'GENUINE') AS flagged_genuine,
       count(*) FILTER (WHERE NOT {rule} AND status = 'GENUINE') AS passed_genuine,
       count(*) FILTER (WHERE {rule} IS NULL AND status = 'GENUINE') AS unknown_genuine
FROM judged""" for rule in _RULES)

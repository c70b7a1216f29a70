"""Card history loading and card profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallow.plans import profiles as P
from tallow.session import scratch_path
from tallow.sources.history import read_history
from tallow.sources.store import VersionedTable, import_snapshot
from tallow.tables import read_table, table_path


def stored_history(spark: SparkSession, tables_dir: str, columns=P.STORED_COLUMNS) -> DataFrame:
    """The stored transactions of the history file, with the given columns and the key."""
    return P.stored_transactions(read_history(spark, table_path(tables_dir, "card_transactions")), columns)


def load_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transaction table keyed by (card_id, epoch second), latest line winning;
    published with the unparsable lines set aside, and read back."""
    root = scratch_path(spark, "history")
    raw = read_history(spark, table_path(tables_dir, "card_transactions"))
    return P.publish_history(raw, VersionedTable(spark, f"{root}/stored"),
                             VersionedTable(spark, f"{root}/quarantine"))


def quarantine_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines whose time is missing or does not parse."""
    return P.quarantined_history(read_history(spark, table_path(tables_dir, "card_transactions")))


def genuine_recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's ten newest GENUINE stored transactions with txrank."""
    return P.recent_genuine(stored_history(spark, tables_dir)).select(*P.STORED_COLUMNS, "txrank")


def card_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each card's recent genuine amounts."""
    return P.spend_stats(P.recent_genuine(stored_history(spark, tables_dir, P.PROFILE_INPUT_COLUMNS)))


def card_last_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcode and time of each card's newest GENUINE stored transaction."""
    return P.last_transaction(P.recent_genuine(stored_history(spark, tables_dir, P.PROFILE_INPUT_COLUMNS)))


def dedupe_card_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card holder row per card."""
    return P.distinct_members(read_table(spark, tables_dir, "card_members"))


def card_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud profile of every card with GENUINE history."""
    return P.card_profiles(stored_history(spark, tables_dir, P.PROFILE_INPUT_COLUMNS),
                           read_table(spark, tables_dir, "card_members"),
                           read_table(spark, tables_dir, "member_scores"))


def card_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each card's genuine amounts."""
    return P.amount_quantiles(stored_history(spark, tables_dir, ("amount", "status")))


def import_member_scores_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the score snapshot as the new member score table, and read it back."""
    table = VersionedTable(spark, scratch_path(spark, "member_scores"))
    import_snapshot(read_table(spark, tables_dir, "member_scores"), table)
    return table.read()


_STORED_SQL = r"""
parsed AS (
  SELECT line_no, card_id, member_id, amount, postcode, pos_id, status,
         CAST(epoch(try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S')) AS BIGINT) AS transaction_dt
  FROM card_transactions
  WHERE regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
stored AS (
  SELECT card_id, transaction_dt, member_id, amount, postcode, pos_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id, transaction_dt ORDER BY line_no DESC) AS rn
    FROM parsed WHERE transaction_dt IS NOT NULL) WHERE rn = 1
),
recent AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) AS INTEGER) AS txrank
    FROM stored WHERE status = 'GENUINE') WHERE txrank <= 10
)"""

STORED_HISTORY_SQL = f"WITH {_STORED_SQL} SELECT * FROM stored"

UNPARSABLE_HISTORY_SQL = r"""
SELECT line_no, card_id, transaction_dt FROM card_transactions
WHERE transaction_dt IS NULL
   OR NOT regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') IS NULL
"""

RECENT_GENUINE_SQL = f"WITH {_STORED_SQL} SELECT * FROM recent"

SPEND_STATS_SQL = f"""WITH {_STORED_SQL}
SELECT card_id, avg(amount) AS moving_average, stddev_pop(amount) AS std_dev
FROM recent GROUP BY card_id"""

LAST_TRANSACTION_SQL = f"""WITH {_STORED_SQL}
SELECT card_id, postcode, transaction_dt FROM recent WHERE txrank = 1"""

DISTINCT_MEMBERS_SQL = "SELECT DISTINCT * FROM card_members"

def profile_ctes_sql(members_where: str = "TRUE") -> str:
    """CTEs ending in ``profiles``: card profiles from the stored history, with the member
    rows that satisfy ``members_where``."""
    return f"""{_STORED_SQL},
stats AS (SELECT card_id, avg(amount) + 3 * stddev_pop(amount) AS ucl FROM recent GROUP BY card_id),
last AS (SELECT card_id, postcode, transaction_dt FROM recent WHERE txrank = 1),
members AS (SELECT DISTINCT * FROM card_members WHERE {members_where}),
profiles AS (
  SELECT s.card_id, s.ucl, l.postcode, l.transaction_dt, ms.score, m.member_id, m.member_joining_dt,
         m.card_purchase_dt, m.country, m.city
  FROM stats s JOIN last l USING (card_id)
  LEFT JOIN members m ON m.card_id = s.card_id
  LEFT JOIN member_scores ms ON ms.member_id = m.member_id
)"""


CARD_PROFILES_SQL = f"WITH {profile_ctes_sql()} SELECT * FROM profiles"

MEMBER_SCORES_SQL = "SELECT member_id, score FROM member_scores"

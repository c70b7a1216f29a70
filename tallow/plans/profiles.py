"""Card profiles: what is normal spending for each card, and where was it last used.

The plan keeps the latest write per (card, second), ranks each card's GENUINE rows
newest first, and from the ten newest derives the spend statistics and last location
in one aggregate that reuses the ranking's shuffle on ``card_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.functions.rules import GENUINE, control_limit
from tallow.functions.timefmt import to_epoch_seconds
from tallow.operators.ranking import top_n_per_group
from tallow.operators.upsert import latest_per_key

STORED_COLUMNS = ("card_id", "transaction_dt", "member_id", "amount", "postcode", "pos_id", "status")
TRANSACTION_KEY = ("card_id", "transaction_dt")
MEMBER_COLUMNS = ("member_id", "member_joining_dt", "card_purchase_dt", "country", "city")
PROFILE_COLUMNS = ("card_id", "ucl", "postcode", "transaction_dt", "score", *MEMBER_COLUMNS)
RECENT_DEPTH = 10


# Stored columns the profile plan reads.
PROFILE_INPUT_COLUMNS = ("card_id", "transaction_dt", "amount", "postcode", "status")


def stored_transactions(raw: DataFrame, columns=STORED_COLUMNS) -> DataFrame:
    """The stored transaction table: one row per (card_id, epoch second).

    Times are parsed strictly as ``dd-MM-yyyy HH:mm:ss`` UTC; unparsable lines are left
    out (see ``quarantined_history``).  Among lines sharing a key the largest
    ``line_no`` wins with all its values, so repeated lines collapse.  ``columns``
    limits the stored columns produced (the key is always kept), so a consumer that
    needs a few columns reads only those from the file.
    """
    keep = [c for c in STORED_COLUMNS if c in columns or c in TRANSACTION_KEY]
    parsed = (raw.withColumn("transaction_dt", to_epoch_seconds("transaction_dt"))
                 .filter(F.col("transaction_dt").isNotNull())
                 .select("line_no", *keep))
    return latest_per_key(parsed, TRANSACTION_KEY, "line_no").select(*keep)


def quarantined_history(raw: DataFrame) -> DataFrame:
    """History lines that cannot be stored because their time is null or does not parse."""
    return (raw.filter(to_epoch_seconds("transaction_dt").isNull())
               .select("line_no", "card_id", "transaction_dt"))


def publish_history(raw: DataFrame, stored_table, quarantine_table) -> DataFrame:
    """Load the history file: publish the stored table and the lines set aside.

    The stored table is range-partitioned and sorted by (card_id, transaction_dt), so
    its files hold card ranges and a lookup by card skips most of them, while a very busy
    card spreads over several.  Returns the
    published stored table.
    """
    stored = stored_transactions(raw)
    clustered = stored.repartitionByRange(*TRANSACTION_KEY).sortWithinPartitions(*TRANSACTION_KEY)
    stored_table.publish(clustered)
    quarantine_table.publish(quarantined_history(raw))
    return stored_table.read()


def genuine_only(txns: DataFrame, status_col: str = "status") -> DataFrame:
    """Rows whose status is exactly GENUINE (case and spaces matter)."""
    return txns.filter(F.col(status_col) == F.lit(GENUINE))


def recent_genuine(stored: DataFrame, n: int = RECENT_DEPTH) -> DataFrame:
    """Each card's ``n`` newest GENUINE rows with ``txrank`` 1 for the newest."""
    ranked = top_n_per_group(genuine_only(stored), ["card_id"], [F.col("transaction_dt").desc()],
                             n, "txrank")
    return ranked.withColumn("txrank", F.col("txrank").cast("int"))


def spend_stats(recent: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each card's recent amounts."""
    return recent.groupBy("card_id").agg(F.avg("amount").alias("moving_average"),
                                         F.stddev_pop("amount").alias("std_dev"))


def last_transaction(recent: DataFrame) -> DataFrame:
    """Postcode and time of each card's newest recent row."""
    return recent.filter(F.col("txrank") == 1).select("card_id", "postcode", "transaction_dt")


def distinct_members(members: DataFrame) -> DataFrame:
    """One card holder row per card; rows sharing a card are copies from re-imports."""
    return members.dropDuplicates(["card_id"])


def card_profiles(stored: DataFrame, members: DataFrame, scores: DataFrame,
                  depth: int = RECENT_DEPTH, sigmas: float = 3) -> DataFrame:
    """One profile per card with GENUINE history: control limit, last location, score
    and member details.  Cards without a member row get null member columns and score;
    the score is matched on the member row's ``member_id``."""
    recent = recent_genuine(stored, depth)
    per_card = recent.groupBy("card_id").agg(
        control_limit(F.avg("amount"), F.stddev_pop("amount"), sigmas).alias("ucl"),
        F.max_by("postcode", "transaction_dt").alias("postcode"),
        F.max("transaction_dt").alias("transaction_dt"))
    member_rows = distinct_members(members).select("card_id", *MEMBER_COLUMNS)
    score_rows = scores.select("member_id", "score")
    profiles = (per_card.join(member_rows, "card_id", "left")
                        .join(score_rows, "member_id", "left"))
    return profiles.select(*PROFILE_COLUMNS)


def amount_quantiles(stored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of each card's GENUINE amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per card, so a card with
    many rows is combined map-side; ranks are off by at most n / accuracy.
    """
    rows = genuine_only(stored).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (rows.groupBy("card_id")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("card_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))

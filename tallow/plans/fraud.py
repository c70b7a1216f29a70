"""Fraud scoring: is an incoming transaction GENUINE or FRAUD?

Three rules judge each live transaction against its card's profile: the amount is
over the control limit, the member score is low, or the card could not have travelled
from its previous location in the time since.  The previous location is the card's
preceding live message in arrival order (``seq``), or the profile's last location for
the card's first message.  The same expressions score the batch and the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.functions import rules
from tallow.functions.geo import distance_km
from tallow.functions.messages import MESSAGE_FIELDS, decode_fields, encode_verdict, rejection_reason
from tallow.functions.timefmt import utc_date
from tallow.operators.sequence import DEFAULT_BLOCK, previous_values
from tallow.operators.upsert import latest_per_key

TRANSACTION_COLUMNS = ("seq", *MESSAGE_FIELDS)
FLAG_COLUMNS = ("over_limit", "low_score", "impossible_travel")
SCORED_COLUMNS = (*TRANSACTION_COLUMNS, *FLAG_COLUMNS, "status")
POSTCODE_COLUMNS = ("postcode", "lat", "lon", "city", "state_name", "post_id")


def tag_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Messages with their ``reason`` for rejection (null when decodable)."""
    return messages.withColumn("reason", rejection_reason("value", strict))


def decoded_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Typed transactions of the decodable messages, one per ``seq``."""
    tagged = tag_messages(messages, strict)
    return tagged.filter(F.col("reason").isNull()).select("seq", *decode_fields("value"))


def rejected_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Messages that cannot be decoded, with the reason for each."""
    return tag_messages(messages, strict).filter(F.col("reason").isNotNull()).select("seq", "value", "reason")


def decode_and_set_aside(messages: DataFrame, quarantine_table, strict: bool = True) -> DataFrame:
    """Publish the undecodable messages with their reasons; return the decoded ones."""
    quarantine_table.publish(rejected_messages(messages, strict))
    return decoded_messages(messages, strict)


def latest_postcodes(postcodes: DataFrame) -> DataFrame:
    """One coordinate row per postcode: its line with the largest ``line_no``."""
    return latest_per_key(postcodes.select("line_no", *POSTCODE_COLUMNS), ["postcode"], "line_no") \
        .select(*POSTCODE_COLUMNS)


def attach_profile(decoded: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the card profile's ucl, score and last postcode and time (null without one).

    The profile table grows with the number of cards, so the join is left to the
    planner rather than forced to a broadcast.
    """
    prof = profiles.select("card_id", "ucl", "score", F.col("postcode").alias("profile_postcode"),
                           F.col("transaction_dt").alias("profile_transaction_dt"))
    return decoded.join(prof, "card_id", "left")


def lookup_profile(profiles: DataFrame, card_ids: DataFrame) -> DataFrame:
    """Limit, score and last location of each given card, once however often it is asked for.

    ``found`` says whether the card has a profile; one without has nulls elsewhere.  Null
    card ids are ignored.
    """
    cols = profiles.select("card_id", F.lit(True).alias("found"), "ucl", "score", "postcode", "transaction_dt")
    asked = card_ids.select("card_id").filter(F.col("card_id").isNotNull()).distinct()
    return asked.join(cols, "card_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))


def with_previous_location(enriched: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prev_postcode`` and ``prev_transaction_dt`` to every row.

    Rows with a valid time take the card's nearest earlier such row by ``seq``, or the
    profile location for the card's first one; rows without a valid time get nulls and
    never become a previous location.
    """
    timed = F.col("transaction_dt").isNotNull()
    prior = previous_values(enriched, "card_id", "seq", ["postcode", "transaction_dt"], "_p_", block,
                            eligible=timed)
    known = F.col("card_id").isNotNull() & timed
    return prior.select(
        *enriched.columns,
        F.when(known & F.col("_p__found"), F.col("_p_postcode"))
         .when(known, F.col("profile_postcode")).alias("prev_postcode"),
        F.when(known & F.col("_p__found"), F.col("_p_transaction_dt"))
         .when(known, F.col("profile_transaction_dt")).alias("prev_transaction_dt"))


def with_travel(rows: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add ``km`` between the postcode and the previous postcode, and ``gap_seconds``."""
    coords = coordinates.select("postcode", "lat", "lon")
    here = coords.select(F.col("postcode").alias("_here"), F.col("lat").alias("_lat1"),
                         F.col("lon").alias("_lon1"))
    there = coords.select(F.col("postcode").alias("_there"), F.col("lat").alias("_lat2"),
                          F.col("lon").alias("_lon2"))
    joined = (rows.join(here, rows["postcode"] == here["_here"], "left")
                  .join(there, rows["prev_postcode"] == there["_there"], "left"))
    km = distance_km("_lat1", "_lon1", "_lat2", "_lon2")
    gap = F.abs(F.col("transaction_dt") - F.col("prev_transaction_dt"))
    return (joined.withColumn("km", km).withColumn("gap_seconds", gap)
                  .drop("_here", "_lat1", "_lon1", "_there", "_lat2", "_lon2"))


def with_flags(rows: DataFrame) -> DataFrame:
    """Add the three rule flags and the verdict ``status``."""
    out = (rows.withColumn("over_limit", rules.over_limit("amount", "ucl"))
               .withColumn("low_score", rules.low_score("score"))
               .withColumn("impossible_travel",
                           rules.impossible_travel("km", "transaction_dt", "prev_transaction_dt")))
    return out.withColumn("status", rules.verdict(*FLAG_COLUMNS))


def score_transactions(decoded: DataFrame, profiles: DataFrame, coordinates: DataFrame,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every decoded transaction with its profile, previous location, distance, flags
    and verdict."""
    enriched = attach_profile(decoded, profiles)
    return with_flags(with_travel(with_previous_location(enriched, block), coordinates))


def rule_counts(scored: DataFrame) -> DataFrame:
    """One row: rows scored, flagged by each rule, unevaluable and judged FRAUD."""
    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    unevaluable = F.col(FLAG_COLUMNS[0]).isNull()
    for c in FLAG_COLUMNS[1:]:
        unevaluable = unevaluable | F.col(c).isNull()
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        *[count_if(F.col(c)).alias(c) for c in FLAG_COLUMNS],
        count_if(unevaluable).alias("unevaluable"),
        count_if(F.col("status") == rules.FRAUD).alias("fraud"))


def daily_summary(scored: DataFrame) -> DataFrame:
    """Per UTC transaction date: volume and value, and how much was judged FRAUD."""
    fraud = F.col("status") == rules.FRAUD
    return (scored.groupBy(utc_date("transaction_dt").alias("txn_date"))
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.count(F.when(fraud, F.lit(1))).alias("fraud"),
                       F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_total"),
                       F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount")))


def verdict_json(scored: DataFrame) -> DataFrame:
    """Each scored transaction rendered as one JSON object with its status."""
    return scored.select("seq", encode_verdict(*MESSAGE_FIELDS, "status").alias("verdict_json"))

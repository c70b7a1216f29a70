"""Backtest of the fraud rules: what would they have said about the recorded history?

Every stored transaction is judged by what was known just before it: the limit from the
card's ten newest GENUINE amounts until then, the place of its preceding transaction, and
the member's score.  The flags are then counted against the recorded status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallow.functions.rules import FRAUD, GENUINE, control_limit
from tallow.operators.sequence import DEFAULT_BLOCK, recent_values
from tallow.plans.fraud import FLAG_COLUMNS, with_flags, with_travel
from tallow.plans.profiles import RECENT_DEPTH, distinct_members

#: A limit is a rounded sum, so an amount that is over it by no more than this share passes.
LIMIT_TOLERANCE = 1e-9


def _limit(amounts: Column, sigmas: float) -> Column:
    """The control limit of a list of amounts, null when there are none."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    n = F.nullif(F.size(amounts), F.lit(0))
    mean = total(amounts) / n
    spread = F.sqrt(total(F.transform(amounts, lambda x: (x - mean) * (x - mean))) / n)
    return control_limit(mean, spread, sigmas)


def judge_history(stored: DataFrame, members: DataFrame, scores: DataFrame, coordinates: DataFrame,
                  depth: int = RECENT_DEPTH, sigmas: float = 3, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The stored transactions recorded as GENUINE or FRAUD, with the flags and verdict the rules give them.

    ``verdict`` holds what the rules say, ``status`` what was recorded.  Rows of any status
    count as a card's previous place; only GENUINE ones shape its limit.
    """
    known = recent_values(stored.select("card_id", "transaction_dt", "amount", "postcode", "status"), "card_id", "transaction_dt", {
        "spent": (["amount"], depth, F.col("status") == GENUINE), "seen": (["postcode", "transaction_dt"], 1, None)}, block)
    amounts = F.filter(F.col("spent.amount"), lambda x: x.isNotNull())
    card_scores = (distinct_members(members).select("card_id", "member_id").join(scores.select("member_id", "score"), "member_id")
                                            .select("card_id", "score"))
    judged = (known.filter(F.col("status").isin(GENUINE, FRAUD)).withColumn("amounts", amounts)
                   .select("card_id", "transaction_dt", "amount", "postcode", F.col("status").alias("recorded"),
                           (_limit(F.col("amounts"), sigmas) * (1 + LIMIT_TOLERANCE)).alias("ucl"),
                           F.get("seen", F.lit(0))["postcode"].alias("prev_postcode"),
                           F.get("seen", F.lit(0))["transaction_dt"].alias("prev_transaction_dt"))
                   .join(card_scores, "card_id", "left"))
    flagged = with_flags(with_travel(judged, coordinates))
    return flagged.select("card_id", "transaction_dt", *FLAG_COLUMNS, F.col("status").alias("verdict"), F.col("recorded").alias("status"))


def rule_outcomes(judged: DataFrame) -> DataFrame:
    """Per rule, and for the verdict: how many recorded frauds and genuine transactions it flags, passes or can't judge."""
    flags = {c: F.col(c) for c in FLAG_COLUMNS} | {"verdict": F.col("verdict") == FRAUD}
    outcomes = {"flagged": lambda flag: flag, "passed": lambda flag: ~flag, "unknown": lambda flag: flag.isNull()}
    names = [(f"{outcome}_{status.lower()}", outcome, status) for status in (FRAUD, GENUINE) for outcome in outcomes]
    counts = judged.agg(*[F.count(F.when(outcomes[outcome](flag) & (F.col("status") == status), 1)).alias(f"{rule}_{name}")
                          for rule, flag in flags.items() for name, outcome, status in names])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), *[F.col(f"{rule}_{name}").alias(name) for name, _, _ in names])
                     for rule in flags])
    return counts.select(F.inline(rows))

"""The three fraud rules and the verdict that combines them.

Each rule is a nullable boolean: null means the rule could not be evaluated (a value
it needs is missing), and the verdict counts that against the transaction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallow.functions.common import as_col

CONTROL_SIGMAS = 3
MINIMUM_SCORE = 200
MAX_KM_PER_SECOND = 4

GENUINE = "GENUINE"
FRAUD = "FRAUD"


def control_limit(mean: Column | str, sd: Column | str, sigmas: float = CONTROL_SIGMAS) -> Column:
    """Upper control limit of spend: mean + sigmas * standard deviation."""
    return as_col(mean) + F.lit(sigmas) * as_col(sd)


def over_limit(amount: Column | str, ucl: Column | str) -> Column:
    """True when the amount exceeds the limit; equality passes."""
    return as_col(amount) > as_col(ucl)


def low_score(score: Column | str, minimum: int = MINIMUM_SCORE) -> Column:
    """True when the member score is below the minimum."""
    return as_col(score) < F.lit(minimum)


def impossible_travel(km: Column | str, t1: Column | str, t2: Column | str,
                      max_km_per_second: float = MAX_KM_PER_SECOND) -> Column:
    """True when covering ``km`` in the absolute time gap needs more than the top speed.

    Written as a product, so a zero gap flags any positive distance and passes a zero
    distance, without dividing by zero.
    """
    gap = F.abs(as_col(t1) - as_col(t2))
    return as_col(km) > F.lit(max_km_per_second) * gap


def verdict(*flags: Column | str) -> Column:
    """FRAUD when any flag is true or null, else GENUINE."""
    against = None
    for flag in flags:
        term = F.coalesce(as_col(flag), F.lit(True))
        against = term if against is None else (against | term)
    return F.when(against, F.lit(FRAUD)).otherwise(F.lit(GENUINE))

"""Per-card location state of the live stream.

Each card's state is the postcode and time of its latest message with a valid time,
whatever that message's verdict, and the profile version it was seeded from.  A
card's first message, or its first after a new profile version is published, takes
the profile's last location instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The state function runs in executor Python workers; shipping this module's code with
# the function means executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("transaction_dt", T.LongType()),
    T.StructField("version", T.LongType()),
])
LOCATION_FIELDS = [T.StructField("prev_postcode", T.StringType()), T.StructField("prev_transaction_dt", T.LongType()),
                   T.StructField("from_profile", T.BooleanType())]
#: Messages without a card have no state; they are spread over so many groups.
SPREAD = 64


def _advance(card, batches: Iterator[pd.DataFrame], state, order: list[str], version: int) -> Iterator[pd.DataFrame]:
    chunks = list(batches)
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    pdf = pdf.sort_values(order, kind="stable", ignore_index=True)
    n = len(pdf)
    prev_postcode = np.full(n, None, dtype=object)
    prev_dt = np.full(n, np.nan)
    from_profile = np.zeros(n, dtype=bool)
    times = pdf["transaction_dt"].to_numpy(dtype="float64", na_value=np.nan)
    timed = np.flatnonzero(~np.isnan(times))
    if card is not None and len(timed):
        first = timed[0]
        held = state.get if state.exists else None
        if held is not None and held[2] == version:
            prev_postcode[first] = held[0]
            prev_dt[first] = held[1]
        else:
            from_profile[first] = True
        postcodes = pdf["postcode"].to_numpy(dtype=object)[timed]
        prev_postcode[timed[1:]] = postcodes[:-1]
        prev_dt[timed[1:]] = times[timed[:-1]]
        last_postcode = postcodes[-1]
        state.update((None if pd.isna(last_postcode) else last_postcode, int(times[timed[-1]]), version))
    pdf["prev_postcode"] = prev_postcode
    pdf["prev_transaction_dt"] = prev_dt
    pdf["from_profile"] = from_profile
    yield pdf


def stream_previous_location(decoded: DataFrame, order: Sequence[str] = ("seq",), within: Sequence[str] = (),
                             version: int = 0) -> DataFrame:
    """Add ``prev_postcode``, ``prev_transaction_dt`` and ``from_profile`` to each streamed row.

    ``decoded`` needs ``card_id``, ``postcode`` and ``transaction_dt``.  A card is followed
    separately for each value of ``within``, in ascending ``order``; later micro-batches must not
    bring earlier messages of a card.  ``from_profile`` marks a card's first message under
    the profile ``version``: its previous location is that of the profile, and the two other
    columns are null.  All rows are kept.  A micro-batch's messages of one card are held in
    memory together, so the trigger's size bounds them.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    keys, place = list(order), len(within)

    def advance(key, batches, state):
        return _advance(key[place], batches, state, keys, version)

    spread = F.when(F.col("card_id").isNull(), F.pmod(F.xxhash64(*order), F.lit(SPREAD))).otherwise(F.lit(0))
    spaced = decoded.withColumn("spread", spread)
    return spaced.groupBy(*within, "card_id", "spread").applyInPandasWithState(
        advance, T.StructType(spaced.schema.fields + LOCATION_FIELDS), STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout).drop("spread")

"""JSON codec of live transaction messages and of scored verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.functions.common import as_col
from tallow.functions.timefmt import to_epoch_seconds

# The six fields a transaction message may carry.
MESSAGE_FIELDS = ("card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("pos_id", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("transaction_dt", T.StringType()),
])


REASON_NULL = "null"
REASON_MALFORMED = "malformed"
REASON_UNKNOWN_KEY = "unknown_key"


def _parsed(value: Column) -> Column:
    return F.from_json(value, MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _single_json_value(value: Column) -> Column:
    """True when the text is exactly one JSON value in double quotes.

    In brackets it must be an array of one element, and of two with another one after it,
    which rejects trailing text, a closing bracket too many and concatenated objects.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    broken = F.from_json(value, "_broken string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_broken"})
    return alone & followed & broken.getField("_broken").isNull()


def rejection_reason(value: Column | str, strict: bool = True) -> Column:
    """Why a message cannot be decoded, or null when it can.

    ``null`` for a null value, ``malformed`` for text that is not one complete JSON
    object, ``unknown_key`` for an object with a key outside the six message fields
    (only when ``strict``).  The first matching reason applies.
    """
    v = as_col(value)
    keys = F.json_object_keys(v)
    reason = (F.when(v.isNull(), F.lit(REASON_NULL))
              .when(keys.isNull() | ~F.coalesce(_single_json_value(v), F.lit(False)),
                    F.lit(REASON_MALFORMED)))
    if strict:
        allowed = F.array(*[F.lit(f) for f in MESSAGE_FIELDS])
        reason = reason.when(F.size(F.array_except(keys, allowed)) > 0, F.lit(REASON_UNKNOWN_KEY))
    return reason


def decode_fields(value: Column | str) -> list[Column]:
    """The six typed transaction columns of a message.

    Ids stay text (a bare JSON number becomes its digits), a missing amount is null,
    and the time becomes epoch seconds or null.
    """
    parsed = _parsed(as_col(value))
    cols = [parsed.getField(f).alias(f) for f in MESSAGE_FIELDS if f != "transaction_dt"]
    cols.append(to_epoch_seconds(parsed.getField("transaction_dt")).alias("transaction_dt"))
    return cols


def encode_verdict(*cols: str) -> Column:
    """One JSON object of the given columns; nulls are left out, non-ASCII kept as is."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))

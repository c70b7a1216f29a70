"""Strict, time-zone independent parsing of the text dates found in the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallow.functions.common import as_col

# Layout of transaction times in the history file and in live messages.
TRANSACTION_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
# Layout of activity and click dates.
COMPACT_DATE_FORMAT = "yyyyMMdd"
# Layout of dates in the play log.
ISO_DATE_FORMAT = "yyyy-MM-dd"

SECONDS_PER_DAY = 86400

# Exact text shapes of the layouts above; a value must match its shape before it is
# parsed, so wider years or extra padding never slip through the parser.
LAYOUT_SHAPES = {
    TRANSACTION_TIME_FORMAT: "^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    COMPACT_DATE_FORMAT: "^[0-9]{8}$",
    ISO_DATE_FORMAT: "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _shaped(text: Column, fmt: str) -> Column:
    shape = LAYOUT_SHAPES.get(fmt)
    return text if shape is None else F.when(text.rlike(shape), text)


def to_epoch_seconds(text: Column | str, fmt: str = TRANSACTION_TIME_FORMAT) -> Column:
    """Whole epoch seconds of ``text`` read strictly in ``fmt`` as a UTC wall-clock time.

    Null when the text is null, empty, in another layout, padded, or names an
    impossible date.  An explicit ``+0000`` offset makes the result independent of the
    session time zone.
    """
    stamped = F.concat(_shaped(as_col(text), fmt), F.lit(" +0000"))
    return F.unix_seconds(F.try_to_timestamp(stamped, F.lit(fmt + " Z")))


def to_date_strict(text: Column | str, fmt: str = ISO_DATE_FORMAT) -> Column:
    """Calendar date of ``text`` read strictly in ``fmt``; null when it does not parse."""
    return F.try_to_date(_shaped(as_col(text), fmt), fmt)


def date_epoch_seconds(text: Column | str, fmt: str = COMPACT_DATE_FORMAT) -> Column:
    """Epoch seconds of midnight UTC of the date in ``text``; null when it does not parse."""
    return F.unix_date(to_date_strict(text, fmt)).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-second value."""
    seconds = as_col(epoch_seconds)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def transaction_key(card_id: Column | str, epoch_seconds: Column | str) -> Column:
    """Composite text key ``card~epoch`` of a stored transaction."""
    return F.concat_ws("~", as_col(card_id), as_col(epoch_seconds).cast("string"))


def day_slot(hour: Column | str) -> Column:
    """Quarter-day slot of an hour: 0-6 -> 0, 7-12 -> 25, 13-18 -> 50, 19-23 -> 75."""
    h = as_col(hour)
    return (F.when(h <= 6, F.lit(0)).when(h <= 12, F.lit(25))
            .when(h <= 18, F.lit(50)).otherwise(F.lit(75)))

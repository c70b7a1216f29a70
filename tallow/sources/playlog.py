"""The raw song stream log: comma-separated ``song,user,epoch,hour,yyyy-MM-dd`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallow.functions.timefmt import ISO_DATE_FORMAT, to_date_strict

PLAY_COLUMNS = ("song_id", "user_id", "hour", "play_date")


def tag_play_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line on commas (no trimming) and flag whether it is a usable play.

    A line is usable when it has at least five fields, a non-empty song id, an hour of
    digits only from 0 to 23 and a real ``yyyy-MM-dd`` date; fields after the fifth are
    ignored.
    """
    split = lines.select(F.split(F.col(line_col), ",", -1).alias("_f"))
    fields = F.col("_f")
    hour_text = F.get(fields, 3)
    hour = F.when(hour_text.rlike("^[0-9]+$"), hour_text.try_cast("int"))
    play_date = to_date_strict(F.get(fields, 4), ISO_DATE_FORMAT)
    tagged = split.select(F.get(fields, 0).alias("song_id"), F.get(fields, 1).alias("user_id"),
                          hour.alias("hour"), play_date.alias("play_date"),
                          F.size(fields).alias("_fields"))
    usable = ((F.col("_fields") >= 5) & (F.col("song_id") != "")
              & F.col("hour").between(0, 23) & F.col("play_date").isNotNull())
    return tagged.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("_fields")


def parse_play_log(lines: DataFrame, dropped: Observation | None = None,
                   line_col: str = "line") -> DataFrame:
    """Song plays of the usable lines; repeated lines are separate plays.

    With an ``Observation``, the number of dropped lines is recorded as ``dropped``
    while the plays are computed, without a second pass.
    """
    tagged = tag_play_lines(lines, line_col)
    if dropped is not None:
        tagged = tagged.observe(dropped, F.count(F.when(~F.col("usable"), F.lit(1))).alias("dropped"))
    return tagged.filter("usable").select(*PLAY_COLUMNS)

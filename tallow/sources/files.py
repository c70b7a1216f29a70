"""Readers of the raw text files the jobs start from.

CSV values may be quoted; inside quotes, commas, line breaks and doubled quotes belong to the value.
Nothing between two commas is null, and ``""`` is an empty text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for null while a file is parsed; Spark would take empty texts for null otherwise.
_NULL = "\u0001null\u0001"


def _csv_reader(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    return (spark.read.schema(schema).option("multiLine", "true").option("escape", '"').option("nullValue", _NULL)
                 .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header line, read with declared types.

    Records with too few or too many fields, or with a value that isn't of its type, are dropped and
    change nothing else.  As values may hold line breaks, a file is read by one task; large tables
    should come in many files.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = _csv_reader(spark, texts).option("header", "true").option("mode", "DROPMALFORMED").csv(path)
    # checked here, because the parser looks only at the columns that a query asks for
    valid = [F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull() for f in schema if f.dataType != T.StringType()]
    return raw.filter(reduce(and_, valid, F.lit(True))).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Headerless CSV files read as all-text columns named by position.

    Ids keep their leading zeros because nothing is inferred.
    """
    return _csv_reader(spark, T.StructType([T.StructField(n, T.StringType()) for n in names])).option("header", "false").csv(path)


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Raw text lines of a file or folder, one row per line."""
    return spark.read.text(path).select(F.col("value").alias(line_col))


# Column names of the headerless listening and notification files.
HEADERLESS_COLUMNS = {
    "user_activity": ("userid", "timestamp", "songid", "date_orig"),
    "song_artists": ("songid", "artistid"),
    "notification_clicks": ("notificationid", "userid", "date_orig"),
    "notification_artists": ("notificationid", "artistid"),
}
# Column names of the headerless postcode file, without the line number.
POSTCODE_COLUMNS = ("postcode", "lat", "lon", "city", "state_name", "post_id")
# Columns of the labelled posts. Colours are text, although many look like numbers.
LABELLED_POSTS_SCHEMA = T.StructType([T.StructField(name, kind()) for name, kind in (
    ("unit_id", T.LongType), ("golden", T.BooleanType), ("unit_state", T.StringType), ("trusted_judgments", T.IntegerType),
    ("gender", T.StringType), ("gender_confidence", T.DoubleType), ("gender_gold", T.StringType), ("name", T.StringType),
    ("description", T.StringType), ("fav_number", T.IntegerType), ("link_color", T.StringType), ("sidebar_color", T.StringType),
    ("retweet_count", T.IntegerType), ("text", T.StringType), ("tweet_count", T.IntegerType), ("tweet_created", T.StringType),
    ("tweet_location", T.StringType), ("user_timezone", T.StringType))])


def read_postcodes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six-field postcode file with a ``line_no`` giving each line's position.

    Positions follow the file order: Spark reads a single file's splits in order and
    numbers rows within each split.
    """
    raw = read_csv_named(spark, path, POSTCODE_COLUMNS)
    numbered = raw.withColumn("line_no", F.monotonically_increasing_id())
    return numbered.select("line_no", "postcode", F.col("lat").try_cast("double").alias("lat"),
                           F.col("lon").try_cast("double").alias("lon"), "city", "state_name", "post_id")

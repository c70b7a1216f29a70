"""The transaction history file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the history file.
HISTORY_FIELDS = ("card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status")

RAW_HISTORY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(f, T.DoubleType() if f == "amount" else T.StringType()) for f in HISTORY_FIELDS])

TEXT_HISTORY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.StringType())] + [T.StructField(f, T.StringType()) for f in HISTORY_FIELDS])


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw history with a declared schema; nothing is inferred.

    CSV input is read with an all-text schema (ids and postcodes keep leading zeros,
    times stay text); only ``line_no`` and ``amount`` are then cast, with a failed cast
    giving null.
    """
    if fmt == "csv":
        raw = (spark.read.schema(TEXT_HISTORY_SCHEMA).option("header", "true")
                    .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                    .csv(path))
        return raw.select(F.col("line_no").try_cast("long").alias("line_no"),
                          *[F.col(f).try_cast("double").alias(f) if f == "amount" else F.col(f)
                            for f in HISTORY_FIELDS])
    return spark.read.schema(RAW_HISTORY_SCHEMA).format(fmt).load(path)

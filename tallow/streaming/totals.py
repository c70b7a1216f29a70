"""Streaming aggregates over the live topic: per-card last location and message totals.

Both keep their running values in checkpointed state.  The last-location query emits
only the cards a micro-batch changed (update mode) into idempotent batch folders, and
readers take each card's newest emitted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.functions.messages import decode_fields, rejection_reason
from tallow.operators.upsert import latest_per_key
from tallow.streaming.batches import BatchFolder
from tallow.streaming.scoring import decode_stream

LAST_LOCATION_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()), T.StructField("last_postcode", T.StringType()),
    T.StructField("last_transaction_dt", T.LongType()), T.StructField("last_seq", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("messages", T.LongType()), T.StructField("decoded", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("timed", T.LongType()),
])


def _run(df: DataFrame, mode: str, folder: BatchFolder, checkpoint: str, available_now: bool):
    writer = (df.writeStream.outputMode(mode)
              .foreachBatch(lambda batch, batch_id: folder.write(batch, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_last_location(raw: DataFrame, root: str, available_now: bool = False):
    """Per card, the postcode and time of its timed message with the largest seq."""
    decoded = decode_stream(raw).filter(F.col("transaction_dt").isNotNull() & F.col("card_id").isNotNull())
    latest = F.max_by(F.struct("postcode", "transaction_dt", "seq"), "seq")
    agg = (decoded.groupBy("card_id").agg(latest.alias("_last"))
                  .select("card_id", F.col("_last.postcode").alias("last_postcode"),
                          F.col("_last.transaction_dt").alias("last_transaction_dt"),
                          F.col("_last.seq").alias("last_seq")))
    folder = BatchFolder(raw.sparkSession, f"{root}/updates")
    return _run(agg, "update", folder, f"{root}/checkpoint", available_now)


def read_last_location(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchFolder(spark, f"{root}/updates").read(LAST_LOCATION_SCHEMA)
    latest = latest_per_key(rows, ["card_id"], F.struct("batch_id", "last_seq"))
    return latest.select("card_id", "last_postcode", "last_transaction_dt")


def start_message_counts(raw: DataFrame, root: str, available_now: bool = False):
    """Running totals: messages read, decoded, rejected and decoded with a valid time."""
    tagged = raw.withColumn("_ok", rejection_reason("value").isNull())
    fields = tagged.select("_ok", *decode_fields("value"))
    agg = fields.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("decoded"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("_ok") & F.col("transaction_dt").isNotNull(), F.lit(1))).alias("timed"))
    folder = BatchFolder(raw.sparkSession, f"{root}/totals")
    return _run(agg, "complete", folder, f"{root}/checkpoint", available_now)


def read_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """The totals of the newest batch (an empty topic gives zeros)."""
    rows = BatchFolder(spark, f"{root}/totals").read(COUNTS_SCHEMA)
    newest = rows.agg(F.max_by(F.struct(*[f.name for f in COUNTS_SCHEMA.fields]), "batch_id").alias("t"))
    return newest.select(*[F.coalesce(F.col(f"t.{f.name}"), F.lit(0)).cast("long").alias(f.name)
                           for f in COUNTS_SCHEMA.fields])

"""Continuous fraud scoring of the live topic.

The stream decodes messages and advances each card's location state.  Every micro-batch then
looks up the profiles of its own cards, scores with the same rule expressions as the batch
plan, and is saved idempotently: scored rows, history updates, verdict JSON lines and the
number of messages.  Offsets and state are checkpointed, so a restarted query neither
loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.functions.messages import MESSAGE_FIELDS, decode_fields, encode_verdict, rejection_reason
from tallow.operators.upsert import upsert_rows
from tallow.plans import fraud as FR
from tallow.plans.profiles import STORED_COLUMNS, TRANSACTION_KEY
from tallow.sources.profiles import profiles_of
from tallow.streaming.batches import BatchFolder
from tallow.streaming.source import TRIGGER_INTERVAL
from tallow.streaming.state import stream_previous_location


@dataclass(frozen=True)
class Topic:
    """How the messages of a topic are told apart and ordered."""

    #: Columns that name a message and are copied to the results.
    ids: tuple[str, ...] = ("seq",)
    #: An earlier message has smaller values.
    order: tuple[str, ...] = ("seq",)
    #: The order holds only between messages that are equal in these columns.
    within: tuple[str, ...] = ()


ORDERED_TOPIC = Topic()
PARTITIONED_TOPIC = Topic(("message_id", "topic_partition", "topic_offset"), ("topic_offset", "message_id"), ("topic_partition",))

_ID_TYPES = {"topic_partition": T.IntegerType()}
_SCORED_TYPES = {"amount": T.DoubleType(), "transaction_dt": T.LongType(), **{c: T.BooleanType() for c in FR.FLAG_COLUMNS}}


def scored_schema(topic: Topic = ORDERED_TOPIC) -> T.StructType:
    ids = [T.StructField(c, _ID_TYPES.get(c, T.LongType())) for c in topic.ids]
    return T.StructType(ids + [T.StructField(c, _SCORED_TYPES.get(c, T.StringType()))
                               for c in (*MESSAGE_FIELDS, *FR.FLAG_COLUMNS, "status")])


HISTORY_UPDATE_SCHEMA = T.StructType([T.StructField(c, _SCORED_TYPES.get(c, T.StringType())) for c in STORED_COLUMNS]
                                     + [T.StructField("seq", T.LongType())])
COUNTS_SCHEMA = T.StructType([T.StructField("read", T.LongType()), T.StructField("decoded", T.LongType())])


def tagged_stream(raw: DataFrame, topic: Topic = ORDERED_TOPIC) -> DataFrame:
    """All messages of a stream with their transaction, or the ``reason`` why they have none."""
    reason = rejection_reason("value")
    known = F.when(reason.isNull(), F.col("value"))
    return raw.select(*topic.ids, *decode_fields(known), reason.alias("reason"))


def decode_stream(raw: DataFrame) -> DataFrame:
    """Decoded transactions of a ``(seq, value)`` stream; bad messages are dropped."""
    return tagged_stream(raw).filter("reason is null").drop("reason")


def score_located(located: DataFrame, profiles: DataFrame, coordinates: DataFrame, topic: Topic = ORDERED_TOPIC) -> DataFrame:
    """Score messages that have their previous location, or take it from their card's profile."""
    enriched = FR.attach_profile(located, profiles)
    for c in ("postcode", "transaction_dt"):
        enriched = enriched.withColumn(f"prev_{c}", F.when(F.col("from_profile"), F.col(f"profile_{c}")).otherwise(F.col(f"prev_{c}")))
    return FR.with_flags(FR.with_travel(enriched, coordinates)).select(*scored_schema(topic).names)


@dataclass
class StreamOutputs:
    """Folders a scoring stream writes under one root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def history_updates(self) -> str:
        return f"{self.root}/history_updates"

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"


def _sink(spark: SparkSession, out: StreamOutputs, profiles: DataFrame, coordinates: DataFrame, topic: Topic):
    scored_dir, history_dir = BatchFolder(spark, out.scored), BatchFolder(spark, out.history_updates)
    verdict_dir, counts_dir = BatchFolder(spark, out.verdicts, fmt="text"), BatchFolder(spark, out.counts)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        good = batch.filter("reason is null")
        scored = score_located(good, profiles_of(good, profiles), coordinates, topic).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored_dir.write(scored, batch_id)
            timed = scored.filter(F.col("transaction_dt").isNotNull() & F.col("card_id").isNotNull())
            history_dir.write(timed.select(*STORED_COLUMNS, F.col(topic.order[0]).alias("seq")), batch_id)
            verdict_dir.write(scored.select(encode_verdict(*MESSAGE_FIELDS, "status").alias("value")), batch_id)
            counts_dir.write(batch.agg(F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("reason").isNull(), 1)).alias("decoded")), batch_id)
        finally:
            scored.unpersist()
            batch.unpersist()

    return save


def start_scoring(raw: DataFrame, profiles: DataFrame, coordinates: DataFrame, out: StreamOutputs,
                  profile_version: int = 0, available_now: bool = False, topic: Topic = ORDERED_TOPIC):
    """Start the scoring query; ``available_now`` processes what is there and stops.

    ``raw`` has the topic's id columns and ``value``.  Of profiles published by card
    (`tallow.sources.profiles`), a micro-batch reads only the files that can hold its cards.
    """
    located = stream_previous_location(tagged_stream(raw, topic), topic.order, topic.within, profile_version)
    writer = (located.writeStream.foreachBatch(_sink(raw.sparkSession, out, profiles, coordinates, topic))
                     .option("checkpointLocation", out.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.start()


def run_available(query) -> None:
    """Wait for an ``available_now`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batch_counts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Messages ``read`` and ``decoded`` in every micro-batch since the stream first started, by ``batch_id``."""
    return BatchFolder(spark, out.counts).read(COUNTS_SCHEMA)


def read_scored(spark: SparkSession, out: StreamOutputs, topic: Topic = ORDERED_TOPIC) -> DataFrame:
    """All scored rows the stream has saved (one committed attempt per batch)."""
    return BatchFolder(spark, out.scored).read(scored_schema(topic)).drop("batch_id")


def read_history_updates(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return BatchFolder(spark, out.history_updates).read(HISTORY_UPDATE_SCHEMA)


def history_with_stream(spark: SparkSession, stored: DataFrame, out: StreamOutputs) -> DataFrame:
    """The stored history with every row the stream saved written over it by key:
    stream rows come after all stored rows, and the larger seq wins among them."""
    updates = read_history_updates(spark, out).select(*STORED_COLUMNS, "seq")
    merged = upsert_rows(stored.select(*STORED_COLUMNS), updates, TRANSACTION_KEY,
                         F.lit(0).cast("long"), F.col("seq"))
    return merged.select(*STORED_COLUMNS)


def read_verdicts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return BatchFolder(spark, out.verdicts, fmt="text").read(T.StructType([T.StructField("value", T.StringType())]))


def switch_profile_version(query, raw: DataFrame, profiles: DataFrame, coordinates: DataFrame,
                           out: StreamOutputs, version: int, available_now: bool = False, topic: Topic = ORDERED_TOPIC):
    """Move a scoring stream onto a newly published profile version.

    The running query finishes what it has read and stops; a new query resumes from the
    same checkpoint with the new profile table.  Each card's state remembers the
    version it was seeded from, so a card's next message is measured from the new
    profile's last location, and later messages from the stream state again.
    """
    if query is not None and query.isActive:
        query.processAllAvailable()
        query.stop()
    return start_scoring(raw, profiles, coordinates, out, version, available_now, topic)

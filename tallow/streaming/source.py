"""The live transaction topic as a stream of ``(seq, value)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared layout of a topic dump: arrival order, message text and broker time.
TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# The same for a topic of several partitions, whose offsets order messages only within one.
PARTITIONED_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TRIGGER_INTERVAL = "1 second"


def message_number(partition: str, offset: str) -> Column:
    """A number that no other message of the topic has, ascending within each partition.

    Holds up to 65,536 partitions and 2^47 messages in each.
    """
    return F.shiftleft(F.col(offset).cast("long"), 16) + F.col(partition)


def kafka_transaction_stream(spark: SparkSession, servers: str, topic: str,
                             options: dict[str, str] | None = None) -> DataFrame:
    """Read every partition of a topic from its earliest offset.

    ``seq`` and ``message_id`` number the messages (`message_number`); ``topic_partition`` and
    ``topic_offset`` say where each is.  Offsets order messages only within a topic partition, so
    producers must key messages by card for per-card order to hold.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    number = message_number("partition", "offset")
    return reader.load().select(number.alias("seq"), number.alias("message_id"), F.col("partition").alias("topic_partition"),
                                F.col("offset").alias("topic_offset"), F.col("value").cast("string").alias("value"))


def file_transaction_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                            fmt: str = "parquet", schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """Read topic dump files as they appear, oldest first, with the declared schema.

    With ``files_per_trigger``, a newer file must not hold earlier messages of a card than an
    older one.
    ``path`` is a folder (or glob of folders); a single file is read by watching its
    folder for that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.load(path).drop("arrived_at")

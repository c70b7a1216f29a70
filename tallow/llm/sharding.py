"""Cut documents into shards of nearly equal size without parting equal texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallow.session import shared_dir

#: Texts are gathered into so many groups by hash; a group is never cut.  The driver and
#: the tasks hold one number per group.
GROUPS = 1 << 16
#: Bytes counted for each document besides its text.
ROW_BYTES = 16


def _fill(sums: np.ndarray, start: int, capacity: int) -> int:
    """The end of the longest run of groups from ``start`` that fits the capacity."""
    return int(np.searchsorted(sums, sums[start] + capacity, side="right")) - 1


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Cut ordered groups into ``shards`` runs so that the largest run is as small as possible.

    Binary search finds the smallest capacity with which greedy filling gets by with the
    given number of shards.  Among the cuts that keep to it, each one taken is the nearest
    to an equal share of what is left.  Returns ``shards + 1`` bounds; runs can be empty.
    """
    sums = np.r_[0, np.cumsum(sizes.astype(np.int64))]
    low = max(int(sizes.max(initial=0)), -(-int(sums[-1]) // shards))
    high = int(sums[-1])
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _fill(sums, at, middle)
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    # the first group from which the rest fits the remaining shards
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(sums, sums[earliest[-1]] - low, side="left")))
    bounds = [0]
    for left in range(shards - 1, 0, -1):
        target = sums[bounds[-1]] + (sums[-1] - sums[bounds[-1]]) / (left + 1)
        near = int(np.searchsorted(sums, target))
        if near and target - sums[near - 1] < sums[near] - target:
            near -= 1
        bounds.append(min(max(near, earliest[left], bounds[-1]), _fill(sums, bounds[-1], low)))
    return np.array([*bounds, len(sizes)])


def assign_shards(documents: DataFrame, shards: int, groups: int = GROUPS) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    A document's size is the UTF-8 length of ``text`` (0 if null) plus 16.  Texts are
    ordered by hash and equal texts stay together.  Returns one row per input row:
    ``doc_id``, ``size``, ``text_crc32`` (a null text counts as empty), ``shard`` from 0 to
    ``shards - 1`` and ``slot`` from 0.

    The text is read once, into a narrow checkpointed table.  Slots are numbered in many
    small blocks of a shard, so neither a shard nor a large group of copies meets in one task.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("part"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")).checkpoint()
    sums = rows.groupBy("part").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(groups, dtype=np.int64)
    sizes[sums["part"]] = sums["size"]
    shard = np.searchsorted(minimax_cuts(sizes, shards), np.arange(groups), side="right") - 1
    lookup = spark.createDataFrame(pd.DataFrame({"part": np.arange(groups), "shard": shard}), "part int, shard int")
    placed = rows.join(F.broadcast(lookup), "part")
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inner = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("inner", inner).join(starts, ["shard", "block"])
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inner") - 1).alias("slot")))

"""Ranking operators that stay parallel however the keys are distributed.

Spark's windows gather each partition key in one task; a window with no key gathers
everything.  The operators here rank through a range-partitioned sort instead: each
sorted partition is numbered locally, and small per-partition totals turn local
numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallow.session import shared_dir


#: Distinct values of a column up to which every task gets all of them.
FEW_VALUES = 100_000


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered from 1.

    The order must be total.  Spark plans the filter as a window group limit, which
    also trims each group map-side before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rows_at_group_max(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` equals the largest value of their group; ties all kept.

    The per-group maximum is a combinable aggregate joined back, so a large group is
    never gathered by one task.
    """
    best = df.groupBy(*group_cols).agg(F.max(value_col).alias("_best"))
    return (df.join(best, list(group_cols))
              .filter(F.col(value_col) == F.col("_best")).drop("_best"))


def running_total(df: DataFrame, order_cols: Sequence[Column | str], value: Column,
                  group_cols: Sequence[str] = (), out: str = "running_total",
                  inclusive: bool = True) -> DataFrame:
    """Add the running sum of ``value`` in the given order, restarting per group.

    The order must be total.  Rows are range-partitioned by (group, order) and the sorted
    partitions are checkpointed, so both passes over them see the same partitioning
    even after a lost executor.  Partial sums per (partition, group) are small: one row
    per partition a group touches.
    """
    shared_dir(df.sparkSession)
    keys = [*_cols(group_cols), *_cols(order_cols)]
    ranged = (df.withColumn("_value", value).orderBy(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    within = Window.partitionBy("_pid", *group_cols).orderBy(*_cols(order_cols))
    frame = within.rowsBetween(Window.unboundedPreceding,
                               Window.currentRow if inclusive else -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_value").over(frame), F.lit(0)))
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("_value").alias("_part"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part").over(earlier), F.lit(0))).drop("_part")
    cond = [local["_pid"] == offsets["_pid"]] + [local[g].eqNullSafe(offsets[g]) for g in group_cols]
    joined = local.join(offsets, cond).select(local["*"], offsets["_offset"])
    return (joined.withColumn(out, F.col("_offset") + F.col("_local"))
                  .drop("_value", "_pid", "_local", "_offset"))


def ordered_positions(df: DataFrame, order_cols: Sequence[Column | str],
                      group_cols: Sequence[str] = (), out: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in the given total order, per group, without a
    single-task window.

    Rows are range-partitioned and sorted by (group, order); each row's place inside
    its sorted partition comes from ``monotonically_increasing_id`` taken right after
    the sort, and the result is checkpointed so every later pass sees the same
    numbering.  A small table of per-(partition, group) counts and first ids turns
    those places into positions, so the sorted rows are never shuffled again.
    """
    shared_dir(df.sparkSession)
    keys = [*_cols(group_cols), *_cols(order_cols)]
    ranged = (df.orderBy(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_idx", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    parts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    cond = [ranged["_pid"] == offsets["_pid"]] + [ranged[g].eqNullSafe(offsets[g]) for g in group_cols]
    joined = ranged.join(offsets, cond).select(ranged["*"], offsets["_first"], offsets["_offset"])
    position = F.col("_offset") + (F.col("_idx") - F.col("_first")) + 1
    return joined.withColumn(out, position.cast("int")).drop("_pid", "_idx", "_first", "_offset")


def rank_with_gaps(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` over ``col`` ascending for the whole table: 1 + the number of rows
    with a smaller value, so equal values share a rank and ranks have gaps."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    starts = running_total(counts, [F.col(col).asc()], F.col("_n"), out="_before", inclusive=False)
    starts = starts.select(col, (F.col("_before") + 1).cast("int").alias(out))
    return df.join(starts, col).select(*df.columns, out)


def frequency_index(df: DataFrame, col: str, out: str, cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Number the distinct non-null values of ``col`` 0, 1, 2, ... by descending row
    count, ties by ascending value.

    Returns ``(df with out, labels)``: ``out`` is a double index (null for null
    values); when ``cap`` is given, indices at or above it become ``cap``.  ``labels``
    holds one row per distinct value with its uncapped index.  The dictionary is a
    distributed table joined back, never a driver-side list.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_freq"))
    labels = ordered_positions(counts, [F.col("_freq").desc(), F.col(col).asc()], out="_pos")
    labels = labels.select(col, (F.col("_pos") - 1).cast("long").alias("index"), F.col("_freq").alias("rows"))
    index = F.col("index") if cap is None else F.least(F.col("index"), F.lit(cap))
    lookup = labels.select(col, index.cast("double").alias(out))
    return df.join(lookup, col, "left").select(*df.columns, out), labels


def frequency_indices(df: DataFrame, specs: Sequence[tuple[str, str, int | None]]
                      ) -> tuple[DataFrame, DataFrame]:
    """``frequency_index`` for several text columns with one ranking pass.

    ``specs`` holds ``(column, out, cap)`` triples.  The values of all columns are
    counted in one pass over the rows and numbered per column together, so one sort and one
    checkpoint serve all columns.  Returns the rows with every ``out`` column and the
    label table ``(column, value, index, rows)``.  The rows aren't shuffled for a column with
    few values, such as dates, so a common value doesn't land in one task.
    """
    values = F.array(*[F.struct(F.lit(col).alias("column"), F.col(col).cast("string").alias("value")) for col, _, _ in specs])
    stacked = (df.select(F.inline(values)).filter(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    ranked = ordered_positions(stacked, [F.col("rows").desc(), F.col("value").asc()],
                               group_cols=["column"], out="_pos")
    labels = ranked.select("column", "value", (F.col("_pos") - 1).cast("long").alias("index"), "rows")
    sizes = {r["column"]: r["count"] for r in ranked.groupBy("column").count().collect()}
    out = df
    for col, name, cap in specs:
        index = F.col("index") if cap is None else F.least(F.col("index"), F.lit(cap))
        lookup = labels.filter(F.col("column") == col).select(F.col("value").alias("_v"),
                                                               index.cast("double").alias(name))
        if sizes.get(col, 0) <= FEW_VALUES:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[col].cast("string") == lookup["_v"], "left").drop("_v")
    return out, labels

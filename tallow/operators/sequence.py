"""Previous row per key in arrival order, safe for keys that hold a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key are handled in blocks of this many consecutive order values, so one
# key never has to fit in one task.
DEFAULT_BLOCK = 1 << 20


def previous_values(df: DataFrame, key: str, order: str, cols: Sequence[str],
                    prefix: str = "prev_", block: int = DEFAULT_BLOCK,
                    eligible: Column | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the values of the same key's nearest
    earlier eligible row by ``order`` (an integral column, unique per key).

    Also adds ``prefix + '_found'``: true when such a row exists (its values may still
    be null).  Rows failing ``eligible`` are kept but never serve as a previous row.

    Rows are hashed on (key, block of ``order``) and windowed per block; the first rows
    of a block take the last eligible row of the key's earlier blocks, from a table with
    one row per (key, block).  Both branches read the same shuffle output.
    """
    found = f"{prefix}_found"
    packed = F.struct(*[F.col(c) for c in cols])
    candidate = packed if eligible is None else F.when(eligible, packed)
    b = (df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
           .withColumn("_cand", candidate)
           .repartition(key, "_blk"))
    w = Window.partitionBy(key, "_blk").orderBy(order)
    b = (b.withColumn("_prev", F.last("_cand", ignorenulls=True)
                      .over(w.rowsBetween(Window.unboundedPreceding, -1)))
          .withColumn("_block_last", F.last("_cand", ignorenulls=True)
                      .over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
          .withColumn("_rn", F.row_number().over(w)))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (b.filter(F.col("_rn") == 1)
              .select(key, "_blk", F.last("_block_last", ignorenulls=True).over(earlier).alias("_carry")))
    joined = b.join(carry, [key, "_blk"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn(found, prev.isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, prev.getField(c))
    return out.drop("_blk", "_cand", "_prev", "_block_last", "_rn", "_carry")


def recent_values(df: DataFrame, key: str, order: str, asks: dict[str, tuple[Sequence[str], int, Column | None]],
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add to every row what was known just before it: lists of the same key's latest earlier rows.

    ``asks`` maps a new column to ``(columns, n, eligible)``: a list, newest last, of structs
    with the values of ``columns`` in the ``n`` nearest earlier rows by ``order`` that satisfy
    ``eligible`` (all rows if None).  Fewer rows give a shorter or empty list.  ``order`` is an
    integral column without repeats within a key.

    As in `previous_values`, a key's rows are handled in blocks, so that a key with a large
    share of all rows is spread over many tasks; a table with one row per (key, block) carries
    the lists into the next blocks.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block))).repartition(key, "_blk")
    rows = Window.partitionBy(key, "_blk").orderBy(order)
    blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_rn", F.row_number().over(rows))
    for name, (cols, n, eligible) in asks.items():
        b = b.withColumn("_ok", F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False)))
        alike = Window.partitionBy(key, "_blk", "_ok").orderBy(order).rowsBetween(1 - n, 0)
        b = (b.withColumn("_upto", F.when(F.col("_ok"), F.collect_list(F.struct(*cols)).over(alike)))
              .withColumn(f"_{name}", F.last("_upto", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn(f"_{name}_end", F.last("_upto", ignorenulls=True).over(
                  rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .drop("_ok", "_upto"))
    carry = b.filter(F.col("_rn") == 1).select(key, "_blk", *[f"_{name}_end" for name in asks])
    for name, (_, n, _) in asks.items():
        end = F.col(f"_{name}_end")
        filled = Window.partitionBy(key, end.isNull()).orderBy("_blk").rowsBetween(1 - n, 0)
        carry = (carry.withColumn("_upto", F.when(end.isNotNull(), F.flatten(F.collect_list(end).over(filled))))
                      .withColumn(f"_{name}_carry", F.last("_upto", ignorenulls=True).over(blocks)).drop("_upto"))
    out = b.join(carry.drop(*[f"_{name}_end" for name in asks]), [key, "_blk"], "left")
    for name, (_, n, _) in asks.items():
        both = F.concat(F.coalesce(f"_{name}_carry", F.array()), F.coalesce(f"_{name}", F.array()))
        out = out.withColumn(name, both).withColumn(name, F.slice(name, F.greatest(F.size(name) - n, F.lit(0)) + 1, n))
    return out.select(*df.columns, *asks)

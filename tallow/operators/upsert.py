"""Keyed-table upserts: latest write wins per key, or overwrite of chosen columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all its values kept.

    Written as a ``max_by`` aggregate, so it combines map-side and a key with many
    writes never gathers them in one place.  Order values must be unique per key.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    latest = df.groupBy(*keys).agg(F.max_by(packed, order_col).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in values]) \
                 .select(*df.columns)


def upsert_rows(base: DataFrame, updates: DataFrame, keys: Sequence[str],
                base_order: Column | str, update_order: Column | str) -> DataFrame:
    """Apply ``updates`` on top of ``base``: one row per key, updates after all base rows.

    Within each side the larger order value wins.  Columns are matched by name.
    """
    def tagged(df, side, order):
        order_col = F.col(order) if isinstance(order, str) else order
        return df.withColumn("_write", F.struct(F.lit(side).alias("side"), order_col.alias("pos")))

    merged = tagged(base, 0, base_order).unionByName(
        tagged(updates, 1, update_order).select(*base.columns, "_write"))
    return latest_per_key(merged, keys, "_write").drop("_write")


def upsert_columns(base: DataFrame, updates: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of ``base`` from ``updates`` per key, keeping other columns.

    A key in ``updates`` sets those columns even to null; a key only in ``updates`` is
    inserted with the other columns null; keys only in ``base`` are unchanged.
    """
    upd = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                         F.lit(True).alias("_hit"))
    joined = base.join(upd, list(keys), "full_outer")
    out = []
    for c in base.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)

"""Card profiles in files by card, so that a few cards can be looked up without reading them all."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallow.sources.store import VersionedTable

#: Profiles in one folder of files. A lookup reads so many for each card at most.
CARDS_PER_GROUP = 1 << 16
#: Folders of a published version: how many groups of cards there are, and the number of one.
GROUP_COLUMNS = ("card_groups", "card_group")


def _group(card: str, groups: Column) -> Column:
    return F.pmod(F.xxhash64(card), groups).cast("int")


def publish_profiles(profiles: DataFrame, table: VersionedTable, cards_per_group: int = CARDS_PER_GROUP) -> str:
    """Publish profiles as the table's next version, in folders of about ``cards_per_group`` cards each."""
    kept = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = F.lit(max(1, -(-kept.count() // cards_per_group)))
        grouped = kept.withColumn("card_groups", groups.cast("int")).withColumn("card_group", _group("card_id", groups))
        return table.publish(grouped.repartition("card_group"), partition_by=GROUP_COLUMNS)
    finally:
        kept.unpersist()


def profiles_of(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profiles among which those of ``cards`` are: only the folders that can hold one.

    The numbers of the folders go through the driver, at most one for each group.  Profiles
    that aren't laid out in groups are returned as they are.
    """
    if not set(GROUP_COLUMNS) <= set(profiles.columns):
        return profiles
    layout = profiles.select("card_groups").first()
    if layout is None:
        return profiles
    wanted = cards.filter("card_id is not null").select(_group("card_id", F.lit(layout[0])).alias("g")).distinct()
    return profiles.filter(F.col("card_group").isin([r.g for r in wanted.collect()]))

"""The scheduled profile refresh: import new card holders, take the score snapshot,
rebuild every card profile from the stored history and publish it as a new version.

Each step raises on failure, and the profile table only switches to the new version
when its write commits, so a failed run leaves the previous version published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallow.plans.profiles import card_profiles
from tallow.sources.profiles import publish_profiles
from tallow.sources.store import VersionedTable, import_incremental, import_snapshot, path_exists

MEMBER_CHECK_COLUMN = "member_joining_dt"


@dataclass
class ProfileStore:
    """Tables a refresh maintains under one root folder."""

    spark: SparkSession
    root: str

    @property
    def members_path(self) -> str:
        return f"{self.root}/card_members"

    @property
    def scores(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/member_scores")

    @property
    def profiles(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/card_profiles")

    def members(self) -> DataFrame:
        return self.spark.read.parquet(self.members_path)


def refresh_profiles(stored_history: DataFrame, member_source: DataFrame, score_source: DataFrame,
                     store: ProfileStore) -> str:
    """Run one refresh and return the path of the published profile version."""
    import_incremental(member_source, store.members_path, MEMBER_CHECK_COLUMN)
    if not path_exists(store.spark, store.members_path):
        raise RuntimeError("card holder import produced no table")
    import_snapshot(score_source, store.scores)
    profiles = card_profiles(stored_history, store.members(), store.scores.read())
    return publish_profiles(profiles, store.profiles)

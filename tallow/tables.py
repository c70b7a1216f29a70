"""Reading the named input tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the four jobs.
INPUT_TABLES = (
    "card_transactions", "card_members", "member_scores", "postcodes", "txn_messages",
    "play_log", "user_activity", "song_artists", "notification_artists",
    "notification_clicks", "labelled_posts",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Parquet keeps the declared column types, so nothing is inferred."""
    return spark.read.parquet(table_path(tables_dir, name))

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallow.jobs import cards, fraud
from tallow.jobs import stream as ST
from tallow.plans import fraud as FR
from tallow.session import scratch_path
from tallow.sources.profiles import profiles_of, publish_profiles
from tallow.sources.store import VersionedTable
from tallow.streaming import scoring as S
from tests.conftest import assert_same_rows, spark_rows


def _split_topic(spark, tables, parts):
    """Copy the topic into ``parts`` files by seq range, oldest modification time first."""
    folder = scratch_path(spark, "topic")
    msgs = spark.read.parquet(f"{tables}/txn_messages.parquet")
    bounds = msgs.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = msgs.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))
    return folder


def test_stream_equals_batch_whole_topic(spark, sf01):
    assert_same_rows(ST.score_transaction_stream(spark, sf01), fraud.SCORED_TRANSACTIONS_SQL, sf01)


def test_stream_equals_batch_across_batches_and_restart(spark, sf01):
    folder = _split_topic(spark, sf01, 4)
    root = scratch_path(spark, "restart")
    table = VersionedTable(spark, f"{root}/profiles")
    publish_profiles(cards.card_profiles(spark, sf01), table, cards_per_group=50)
    profiles, version = table.read(), table.versions()[-1]
    coords = FR.latest_postcodes(spark.read.parquet(f"{sf01}/postcodes.parquet"))
    outputs = S.StreamOutputs(root)
    ST.run_scoring(spark, f"{folder}/part-00[01]", profiles, coords, outputs, version, 1)
    assert S.read_batch_counts(spark, outputs).count() == 2
    ST.run_scoring(spark, f"{folder}/part-00[0-3]", profiles, coords, outputs, version, 1)
    counts = S.read_batch_counts(spark, outputs).collect()
    assert len(counts) == 4 and sum(c.read for c in counts) == spark.read.parquet(f"{sf01}/txn_messages.parquet").count()
    assert sum(c.decoded for c in counts) == S.read_scored(spark, outputs).count()
    assert_same_rows(S.read_scored(spark, outputs), fraud.SCORED_TRANSACTIONS_SQL, sf01)


def _topic_files(spark, tables, folder, per_partition, interleaved):
    """Cut every partition of the topic into files in offset order, which arrive in one of two orders."""
    rows = spark.read.parquet(f"{tables}/txn_topic.parquet")
    parts = sorted(r[0] for r in rows.select("topic_partition").distinct().collect())
    pieces = [(p, i) for i in range(per_partition) for p in parts] if interleaved else [(p, i) for p in reversed(parts) for i in range(per_partition)]
    placed = rows.withColumn("piece", F.ntile(per_partition).over(Window.partitionBy("topic_partition").orderBy("topic_offset"))).persist()
    for age, (p, i) in enumerate(pieces):
        path = f"{folder}/part-{age:03d}"
        (placed.filter((F.col("topic_partition") == p) & (F.col("piece") == i + 1)).drop("piece")
               .orderBy(F.rand(age)).coalesce(1).write.parquet(path))
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (time.time() - 1000 + age,) * 2)


@pytest.mark.parametrize("interleaved, files_per_trigger", [(True, 1), (False, 5)])
def test_partitions_can_be_read_in_any_order_and_pace(spark, sf001, interleaved, files_per_trigger):
    folder, outputs = scratch_path(spark, "topic"), S.StreamOutputs(scratch_path(spark, "topic-out"))
    _topic_files(spark, sf001, folder, 2, interleaved)
    coords = FR.latest_postcodes(spark.read.parquet(f"{sf001}/postcodes.parquet"))
    for seen in ("part-00[0-4]", "part-0*"):  # stopped after five files, then started again
        ST.run_scoring(spark, f"{folder}/{seen}", cards.card_profiles(spark, sf001), coords, outputs, 1, files_per_trigger, S.PARTITIONED_TOPIC)
    assert S.read_batch_counts(spark, outputs).count() >= 3
    assert_same_rows(S.read_scored(spark, outputs, S.PARTITIONED_TOPIC), ST.SCORED_TOPIC_SQL, sf001)


def test_counts_of_more_batches_than_the_query_remembers(spark):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    folder, outputs = scratch_path(spark, "many"), S.StreamOutputs(scratch_path(spark, "many-out"))
    spark.range(6).select(F.col("id").alias("seq"), F.lit("no json").alias("value"), F.lit(None).cast("timestamp").alias("arrived_at")) \
         .repartitionByRange(6, "seq").write.parquet(folder)
    profiles = spark.createDataFrame([], "card_id string, ucl double, postcode string, transaction_dt long, score int")
    coords = spark.createDataFrame([], "postcode string, lat double, lon double")
    ST.run_scoring(spark, folder, profiles, coords, outputs, 1, files_per_trigger=1)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    counts = S.read_batch_counts(spark, outputs).collect()
    assert len(counts) == 6 and sum(c.read for c in counts) == 6 and not any(c.decoded for c in counts)


def test_a_lookup_reads_only_the_files_of_its_cards(spark):
    table = VersionedTable(spark, scratch_path(spark, "grouped"))
    profiles = spark.range(1000).select(F.col("id").cast("string").alias("card_id"), F.lit(1.0).alias("ucl"))
    publish_profiles(profiles, table, cards_per_group=10)
    asked = spark.createDataFrame([("17",), ("17",), (None,), ("unknown",)], "card_id string")
    found = profiles_of(asked, table.read())
    assert found.filter("card_id = '17'").count() == 1
    assert found.count() < 60 and len(found.inputFiles()) == 100
    assert "PartitionFilters: [card_group" in found._jdf.queryExecution().toString()
    assert profiles_of(asked, profiles).count() == 1000


def test_replayed_batch_is_not_written_twice(spark, sf01):
    from tallow.streaming.batches import BatchFolder

    folder = BatchFolder(spark, scratch_path(spark, "batches"))
    df = spark.range(5).withColumnRenamed("id", "x")
    assert folder.write(df, 0)
    assert not folder.write(df, 0)
    assert folder.read("x long").count() == 5


@pytest.mark.parametrize("job, sql", [
    (ST.stream_card_last_location, ST.LAST_LOCATION_SQL),
    (ST.stream_message_counts, ST.MESSAGE_COUNTS_SQL),
    (ST.stream_append_scored_history, ST.APPENDED_HISTORY_SQL),
    (ST.upsert_profile_last_location, ST.UPSERTED_PROFILES_SQL),
    (ST.refresh_card_profiles, ST.REFRESHED_PROFILES_SQL),
    (ST.score_partitioned_topic, ST.SCORED_TOPIC_SQL),
    (ST.refresh_profiles_with_live_history, ST.LIVE_PROFILES_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stream_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_second_refresh_publishes_same_rows(spark, sf01):
    from tallow.plans.refresh import ProfileStore, refresh_profiles

    store = ProfileStore(spark, scratch_path(spark, "store"))
    stored = cards.stored_history(spark, sf01)
    members = spark.read.parquet(f"{sf01}/card_members.parquet")
    scores = spark.read.parquet(f"{sf01}/member_scores.parquet")
    refresh_profiles(stored, members, scores, store)
    first = spark_rows(store.profiles.read())
    refresh_profiles(stored, members, scores, store)
    assert store.profiles.versions() == [1, 2]
    assert spark_rows(store.profiles.read()) == first


def test_failed_refresh_keeps_previous_version(spark, sf01):
    from tallow.plans.refresh import ProfileStore, refresh_profiles

    store = ProfileStore(spark, scratch_path(spark, "store"))
    stored = cards.stored_history(spark, sf01)
    members = spark.read.parquet(f"{sf01}/card_members.parquet")
    scores = spark.read.parquet(f"{sf01}/member_scores.parquet")
    refresh_profiles(stored, members, scores, store)
    broken = scores.withColumn("score", F.raise_error(F.lit("snapshot failed")))
    with pytest.raises(Exception):
        refresh_profiles(stored, members, broken, store)
    assert store.profiles.versions() == [1]


def test_state_moves_to_fraud_event(spark):
    """A FRAUD message still becomes the card's last location for its next message."""
    # Made-up messages for one card: the first is far over the limit.
    folder = scratch_path(spark, "fraud-then-next")
    msgs = [(1, '{"card_id":"c1","member_id":"m1","amount":99999.0,"pos_id":"p","postcode":"00001",'
                '"transaction_dt":"01-02-2018 00:00:00"}'),
            (2, '{"card_id":"c1","member_id":"m1","amount":10.0,"pos_id":"p","postcode":"00002",'
                '"transaction_dt":"01-02-2018 10:00:00"}')]
    for i, row in enumerate(msgs):
        path = f"{folder}/part-{i}"
        spark.createDataFrame([(*row, None)], "seq long, value string, arrived_at timestamp") \
             .coalesce(1).write.parquet(path)
        stamp = time.time() - 100 + i
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))
    # Travel from the profile's place (10 s before the second message) would be impossible.
    profiles = spark.createDataFrame([("c1", 100.0, "00009", 1517479190, 500)],
                                     "card_id string, ucl double, postcode string, transaction_dt long, score int")
    coords = spark.createDataFrame([("00001", 0.0, 0.0), ("00002", 0.0, 1.0), ("00009", 10.0, 10.0)],
                                   "postcode string, lat double, lon double")
    outputs = S.StreamOutputs(scratch_path(spark, "fraud-then-next-out"))
    ST.run_scoring(spark, f"{folder}/*", profiles, coords, outputs, 1, files_per_trigger=1)
    assert S.read_batch_counts(spark, outputs).count() == 2
    got = {r.seq: r for r in S.read_scored(spark, outputs).collect()}
    assert got[1].status == "FRAUD" and got[1].over_limit
    assert got[2].impossible_travel is False and got[2].status == "GENUINE"


def test_messages_of_all_partitions_have_their_own_number(spark):
    from tallow.streaming.source import message_number

    rows = spark.createDataFrame([(p, o) for p in (0, 1, 40) for o in (0, 1, 1 << 40)], "partition int, offset long")
    numbers = [r.seq for r in rows.orderBy("partition", "offset").select(message_number("partition", "offset").alias("seq")).collect()]
    assert len(set(numbers)) == 9
    assert all(numbers[i:i + 3] == sorted(numbers[i:i + 3]) for i in (0, 3, 6))


def test_known_and_unknown_cards_are_looked_up_once(spark):
    from tallow.plans.fraud import lookup_profile

    profiles = spark.createDataFrame([("01", None, 10.0, "12345", 5)],
                                     "card_id string, score int, ucl double, postcode string, transaction_dt long")
    asked = spark.createDataFrame([("01",), ("01",), ("1",), (None,)], "card_id string")
    got = {tuple(r) for r in lookup_profile(profiles, asked).collect()}
    assert got == {("01", True, 10.0, None, "12345", 5), ("1", False, None, None, None, None)}


def test_streamed_transactions_join_the_history(spark, tmp_path):
    from tallow.plans.profiles import stored_transactions
    from tallow.streaming.batches import BatchFolder

    out = S.StreamOutputs(str(tmp_path / "out"))
    raw = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/card_transactions.parquet")
    stored = stored_transactions(raw)
    count = stored.count()
    assert S.history_with_stream(spark, stored, out).count() == count
    row = stored.limit(1).withColumn("card_id", F.lit("new card")).withColumn("seq", F.lit(1).cast("long"))
    again = stored.limit(1).withColumn("seq", F.lit(2).cast("long"))
    updates = row.union(again).select(*[F.col(f.name).cast(f.dataType) for f in S.HISTORY_UPDATE_SCHEMA])
    BatchFolder(spark, out.history_updates).write(updates, 0)
    merged = S.history_with_stream(spark, stored, out)
    assert merged.count() == count + 1
    assert merged.filter("card_id = 'new card'").count() == 1

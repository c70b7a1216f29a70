"""Command-line entry points: ``python -m tallow <command> ...``."""

from __future__ import annotations

import argparse
import logging

from tallow.session import build_session


def _refresh(spark, args):
    from tallow.plans.profiles import stored_transactions
    from tallow.plans.refresh import ProfileStore, refresh_profiles
    from tallow.sources.history import read_history
    from tallow.streaming.scoring import StreamOutputs, history_with_stream

    store = ProfileStore(spark, args.store)
    history = stored_transactions(read_history(spark, args.history, args.history_format))
    if args.stream:
        history = history_with_stream(spark, history, StreamOutputs(args.stream))
    path = refresh_profiles(history, spark.read.parquet(args.members), spark.read.parquet(args.scores), store)
    print(path)


def _chart(spark, args):
    from tallow.jobs.songs import trending_chart

    trending_chart(spark, args.log, args.out, on_sparse=args.on_sparse).show(args.show, truncate=False)


def _stream(spark, args):
    from tallow.plans.fraud import latest_postcodes
    from tallow.sources.store import VersionedTable
    from tallow.streaming import scoring as S
    from tallow.streaming.source import PARTITIONED_SCHEMA, TOPIC_SCHEMA, file_transaction_stream, kafka_transaction_stream

    table = VersionedTable(spark, args.profiles)
    topic = S.PARTITIONED_TOPIC if args.partitioned else S.ORDERED_TOPIC
    raw = (kafka_transaction_stream(spark, args.kafka_servers, args.topic) if args.kafka_servers
           else file_transaction_stream(spark, args.topic, schema=PARTITIONED_SCHEMA if args.partitioned else TOPIC_SCHEMA))
    query = S.start_scoring(raw, table.read(), latest_postcodes(spark.read.parquet(args.postcodes)),
                            S.StreamOutputs(args.out), table.versions()[-1], available_now=args.once, topic=topic)
    query.awaitTermination()


def _classify(spark, args):
    from tallow.jobs.posts import classify_post_authors

    classify_post_authors(spark, args.tables, report=print).show(truncate=False)


def _targeting(spark, args):
    from tallow.jobs.listeners import plays_with_artists, raw_tables, run_targeting
    from tallow.plans.targeting import assign_cohorts, kmeans_sweep, listener_features
    from tallow.sources.files import HEADERLESS_COLUMNS
    from tallow.tables import read_table

    tables = raw_tables(spark, args.tables) if args.raw else {name: read_table(spark, args.tables, name) for name in HEADERLESS_COLUMNS}
    features = listener_features(plays_with_artists(tables))[0]
    if args.find_k:
        kmeans_sweep(features).select("k", "cost").show()
        return
    out = run_targeting(assign_cohorts(features, args.k), tables["notification_clicks"], tables["notification_artists"], args.out)
    out["top"].show(truncate=False)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tallow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh-profiles", help="import, snapshot, rebuild and publish card profiles")
    p.add_argument("--history", required=True)
    p.add_argument("--history-format", default="parquet")
    p.add_argument("--members", required=True)
    p.add_argument("--scores", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--stream", default=None, help="output folder of score-stream, whose transactions count as history")
    p.set_defaults(run=_refresh)

    p = sub.add_parser("trending-chart", help="publish the daily trending chart")
    p.add_argument("--log", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--on-sparse", default="stop", choices=("stop", "skip"))
    p.add_argument("--show", type=int, default=20)
    p.set_defaults(run=_chart)

    p = sub.add_parser("score-stream", help="score the live topic continuously")
    p.add_argument("--topic", required=True, help="topic name (with --kafka-servers) or dump folder")
    p.add_argument("--kafka-servers", default=None)
    p.add_argument("--partitioned", action="store_true", help="follow each card within its topic partition, by offset")
    p.add_argument("--profiles", required=True, help="root of the published profile versions")
    p.add_argument("--postcodes", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.set_defaults(run=_stream)

    p = sub.add_parser("classify", help="train and evaluate the post author models")
    p.add_argument("--tables", required=True)
    p.set_defaults(run=_classify)

    p = sub.add_parser("targeting", help="cluster listeners and report notification click-through")
    p.add_argument("--tables", required=True)
    p.add_argument("--raw", action="store_true", help="the folder holds headerless CSV files, in one folder for each table")
    p.add_argument("--out", default=None)
    p.add_argument("--k", type=int, default=8)
    p.add_argument("--find-k", action="store_true", help="only run the k-means sweep")
    p.set_defaults(run=_targeting)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"tallow-{args.command}", args.master)
    args.run(spark, args)


if __name__ == "__main__":
    main()

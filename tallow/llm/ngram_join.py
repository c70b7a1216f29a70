"""Exact Jaccard self-join of documents on their word n-grams, and its link classes.

Two documents link when their sets of n-grams overlap enough.  If all n-grams are put in
one global order, linked documents must share an n-gram among the first few of each, its
prefix.  That holds for every order, so a candidate pair must pass under several orders
before its whole sets are compared.  The first order puts n-grams that very many
documents contain last, which keeps common passages out of the prefixes; the choice of
order never changes the result, only the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallow.llm.components import connected_components
from tallow.llm.sending import received, send
from tallow.llm.words import Words, in_chunks, mix, run_hashes, split_words
from tallow.session import shared_dir

#: Orders that a candidate pair must pass besides the first one.
MORE_ORDERS = (2, 3)
#: An n-gram counts as common from this many documents on, as far as tasks see it repeat.
COMMON = 10
#: At most so many common n-grams are moved to the end of the first order (8 bytes each).
MOST_COMMON = 1 << 20
#: Bits of the filter that tells tasks whose whole sets are needed.
FILTER_BITS = 1 << 26


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, ascending: ``(hashes, bounds)``.

    A text with fewer than ``n`` words, but at least one, has its whole word sequence as
    its only n-gram.
    """
    hashes, inside = run_hashes(words, n)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = [mix(np.bitwise_xor.reduce(mix(words.hashes[words.first[i]:words.first[i + 1]]
                                               + np.arange(words.counts[i], dtype=np.uint64)))[None],
                     int(words.counts[i])) for i in short]
        hashes, owner = np.concatenate([hashes[inside], *whole]), np.concatenate([owner[inside], short])
    else:
        hashes, owner = hashes[inside], owner[inside]
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(words.counts) + 1))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes, 7), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]], 9)


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first n-grams of a set must hold one that each linked set has as well."""
    return np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)


def _survey(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, n_shingles, node) of all documents and (token, n_docs) of repeated n-grams."""
    for batch in batches:
        repeated = []
        for chunk in in_chunks(batch):
            hashes, bounds = ngram_sets(split_words(chunk.column("text"), lower=True), n)
            keys = set_keys(hashes, bounds)
            _, first = np.unique(keys, return_index=True)
            fresh = np.zeros(len(keys), dtype=bool)
            fresh[first] = True
            repeated.append(hashes[np.repeat(fresh, np.diff(bounds))])
            rows = len(keys)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(keys.view(np.int64)),
                 pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64())],
                ["doc_id", "n_shingles", "node", "token", "n_docs"])
        values = np.sort(np.concatenate(repeated)) if repeated else np.zeros(0, np.uint64)
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
        counts = np.diff(np.r_[starts, len(values)])
        often = counts >= 2
        rows = int(often.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(rows, pa.int64())] * 3 + [pa.array(values[starts][often].view(np.int64)),
                                                pa.array(counts[often], pa.int64())],
            ["doc_id", "n_shingles", "node", "token", "n_docs"])


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, percent: int, common) -> Iterator[pa.RecordBatch]:
    """The prefix n-grams of each different set under the first order, once per task.

    Where a prefix reaches the common n-grams, it holds all others of the set: ``rare`` is their
    number, and ``plain`` marks them.  Elsewhere ``rare`` is null and none is marked.
    """
    last, seen = common.value, set()
    for batch in batches:
        for chunk in in_chunks(batch):
            hashes, bounds = ngram_sets(split_words(chunk.column("text"), lower=True), n)
            sizes, keys = np.diff(bounds), set_keys(hashes, bounds)
            fresh = np.zeros(len(keys), dtype=bool)
            for i, key in enumerate(keys.tolist()):
                if sizes[i] and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            mine = np.repeat(fresh, sizes)
            hashes, owner = hashes[mine], np.repeat(np.arange(len(keys)), sizes)[mine]
            often = np.zeros(len(hashes), dtype=bool)
            if len(last) and len(hashes):
                often = last[np.minimum(np.searchsorted(last, hashes), len(last) - 1)] == hashes
                order = np.argsort(owner * 2 + often, kind="stable")
                hashes, often = hashes[order], often[order]
            sizes, keys = sizes[fresh], keys[fresh]
            starts = np.cumsum(sizes) - sizes
            prefix = prefix_sizes(sizes, percent)
            wanted = np.arange(len(hashes)) - np.repeat(starts, sizes) < np.repeat(prefix, sizes)
            rare = np.diff(np.r_[0, np.cumsum(~often)][np.r_[starts, len(often)]])
            cut_short = np.repeat(rare >= prefix, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[wanted].view(np.int64)), pa.array(np.repeat(keys, sizes)[wanted].view(np.int64)),
                 pa.array(np.repeat(sizes, sizes)[wanted], pa.int32()), pa.array(np.repeat(rare, sizes)[wanted], pa.int32(), mask=cut_short[wanted]),
                 pa.array((~often & ~cut_short)[wanted])], ["token", "node", "size", "rare", "plain"])


def _whole_sets(batches: Iterator[pa.RecordBatch], n: int, wanted) -> Iterator[pa.RecordBatch]:
    """The whole n-gram sets of the wanted texts, as 8-byte values in the second order."""
    wanted = received(wanted)
    for batch in batches:
        place = batch.column("doc_id").to_numpy() % FILTER_BITS
        batch = batch.filter(pa.array((wanted[place >> 3] >> (place & 7)) & 1 == 1))
        for chunk in in_chunks(batch):
            hashes, bounds = ngram_sets(split_words(chunk.column("text"), lower=True), n)
            keys = set_keys(hashes, bounds)
            owner = np.repeat(np.arange(len(keys)), np.diff(bounds))
            order = np.argsort(mix(hashes, MORE_ORDERS[0]))
            order = order[np.argsort(owner[order], kind="stable")]
            data = pa.Array.from_buffers(pa.large_binary(), len(keys), [
                None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(hashes[order])])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), data.cast(pa.binary())],
                                             ["node", "tokens"])


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, each in the second order, link: prefixes first, then the whole sets."""
    small, large = sorted((len(a), len(b)))
    if small * 100 < percent * large:
        return False
    cut = prefix_sizes(np.array([len(a), len(b)]), percent)
    if not len(np.intersect1d(a[:cut[0]], b[:cut[1]], assume_unique=True)):
        return False
    for seed in MORE_ORDERS[1:]:
        heads = [x[np.argpartition(mix(x, seed), k - 1)[:k]] for x, k in ((a, cut[0]), (b, cut[1]))]
        if not len(np.intersect1d(*heads, assume_unique=True)):
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (small + large - shared)


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("a_tokens"), batch.column("b_tokens")
        keep = [linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(left, right)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _wanted_documents(nodes: DataFrame, picked: DataFrame):
    """A bit for each document whose set is needed; others that share one are sent in vain."""
    place = F.pmod("doc_id", F.lit(FILTER_BITS)) + 1
    parts = (nodes.join(picked, "node", "left_semi").select(place.alias("place"))
                  .groupBy(F.bitmap_bucket_number("place").alias("part"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow())
    wanted = np.zeros((FILTER_BITS >> 15, 1 << 12), dtype=np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        wanted[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return send(nodes.sparkSession, wanted.reshape(-1))


def _common_tokens(spark: SparkSession, survey: DataFrame):
    rows = (survey.filter("token is not null").groupBy("token").agg(F.sum("n_docs").alias("n"))
                  .filter(F.col("n") >= COMMON).orderBy(F.desc("n"), "token").limit(MOST_COMMON)
                  .select("token").toArrow())
    tokens = rows.column("token").combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
    return spark.sparkContext.broadcast(np.sort(tokens.view(np.uint64)))


def _least_shared(a_size: str, b_size: str, percent: int) -> Column:
    """N-grams that both prefixes of a linked pair share, whichever of the two ends first."""
    overlap = F.ceil((F.col(a_size) + F.col(b_size)) * percent / F.lit(100 + percent))
    return overlap - F.greatest(*(F.ceil(F.col(size) * percent / F.lit(100)) - 1 for size in (a_size, b_size)))


def _sizes_fit(a_size: str, b_size: str, percent: int) -> Column:
    return F.least(a_size, b_size) * 100 >= F.greatest(a_size, b_size) * percent


def _matches(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of nodes that link, by their whole sets.

    The texts are read once more, and only the sets that occur in a pair leave their task.
    """
    pairs = pairs.select("a", "b").checkpoint()
    picked = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    sets = (texts.filter("doc_id is not null")
                 .mapInArrow(partial(_whole_sets, n=n, wanted=_wanted_documents(nodes, picked)), "node long, tokens binary")
                 .checkpoint())
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "a_tokens", "b_tokens")
                 .mapInArrow(partial(_verify, percent=percent), "a long, b long").distinct().checkpoint())


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    folded to lower case (A-Z).  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id``, the smallest ``doc_id`` that
    is reachable over links.  A null, empty or blank text has an empty set and links with
    nothing.  Rows with a null ``doc_id`` keep a null component; rows that repeat a
    ``doc_id`` are one document with several texts.

    Equal sets are one node from the start.  Each node is first compared with one partner,
    a document near the middle of the family that it shares prefix n-grams with; what links
    becomes one class.  Then only pairs from different classes are left.  A linked pair shares
    several prefix n-grams, so such pairs meet only on the rarest ones, which the bulk of a
    family doesn't have; a large family of near copies isn't expanded into all its pairs.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    survey = texts.mapInArrow(partial(_survey, n=n),
                              "doc_id long, n_shingles long, node long, token long, n_docs long").checkpoint()
    rows = survey.filter("n_shingles is not null").select("doc_id", "n_shingles", "node")
    common = _common_tokens(spark, survey)

    by_token = Window.partitionBy("token")
    shared = (texts.filter("doc_id is not null")
                   .mapInArrow(partial(_prefixes, n=n, percent=percent, common=common),
                               "token long, node long, size int, rare int, plain boolean")
                   .withColumn("low", F.min("node").over(by_token)).withColumn("high", F.max("node").over(by_token))
                   .filter("low != high").select("token", "node", "size", "rare", "plain").distinct().checkpoint())
    # a document whose n-grams mostly occur elsewhere is near the middle of its family
    middle = shared.groupBy("node", "size").agg((F.count(F.lit(1)) / F.col("size")).alias("share"))
    pivots = (shared.join(middle, ["node", "size"]).groupBy("token")
                    .agg(F.max(F.struct("share", "node", "size")).alias("pivot"))
                    .select("token", F.col("pivot.node").alias("pivot"), F.col("pivot.size").alias("pivot_size")))

    nodes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # a first partner need only be likely: what it misses is found below
    best = (shared.join(pivots, "token").filter("node != pivot").filter(_sizes_fit("size", "pivot_size", percent))
                  .groupBy("node", "pivot", "size", "pivot_size").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") * 3 >= _least_shared("size", "pivot_size", percent))
                  .groupBy("node").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot")))
    first = _matches(best.select(F.col("node").alias("a"), F.col("pivot").alias("b")), texts, nodes, n, percent)
    classes = connected_components(first)

    tokens = (shared.join(classes, "node", "left")
                    .withColumn("class", F.coalesce("component", "node")).drop("component"))
    per_class = tokens.groupBy("token", "class").agg(F.count(F.lit(1)).alias("n"))
    largest = (per_class.groupBy("token").agg(F.max_by("class", F.struct("n", "class")).alias("main"),
                                              F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n_nodes"))
                       .filter("classes > 1").drop("classes"))
    # the k-th n-gram that a pair shares, in one order for all, has at least place k in both
    rarest_last = Window.partitionBy("node").orderBy(F.desc("n_nodes"), "token")
    # if two prefixes reach the common n-grams, those before them that no other class has are missing in the other set
    outside = F.count(F.when(F.col("plain"), 1)).over(Window.partitionBy("node"))
    mixed = (tokens.join(largest, "token").withColumn("place", F.row_number().over(rarest_last))
                   .withColumn("most", F.col("size") - F.col("rare") + outside).drop("n_nodes", "rare", "plain").checkpoint())
    few = mixed.filter("class != main").select("token", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("most").alias("a_most"),
                                               F.col("class").alias("a_class"), F.col("place").alias("a_place"))
    every = mixed.select("token", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("most").alias("b_most"),
                         F.col("class").alias("b_class"), F.col("place").alias("b_place"), (F.col("class") == F.col("main")).alias("b_main"))
    fits = ((F.col("a_class") != F.col("b_class")) & (F.col("b_main") | (F.col("a") < F.col("b")))
            & _sizes_fit("a_size", "b_size", percent)
            & (F.least("a_place", "b_place") >= _least_shared("a_size", "b_size", percent))
            & F.coalesce(F.when(F.isnotnull("a_most") & F.isnotnull("b_most"), F.least("a_most", "b_most")) * (100 + percent)
                         >= (F.col("a_size") + F.col("b_size")) * percent, F.lit(True)))
    candidates = (few.join(every, (few["token"] == every["token"]) & fits)
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = first.union(_matches(candidates, texts, nodes, n, percent))
    classes = connected_components(links)

    members = nodes.join(classes, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("class"))
    smallest = members.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(smallest, "class").select("node", "component_id")
    return (rows.join(labels, "node", "left")
                .select("doc_id", "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                         .otherwise(F.col("doc_id")).alias("component_id")))

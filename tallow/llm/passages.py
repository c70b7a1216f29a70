"""Find and cut long word passages that an earlier document already has.

Seed and extend: every window of ``length`` words contains one anchor, the word run with
the smallest hash in it (winnowing), so equal windows have equal anchors.  Documents meet
on shared anchors.  A match is then extended to both sides of its anchor as far as whole
windows agree, and overlapping windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallow.llm.words import Words, in_chunks, range_hashes, run_hashes, split_words
from tallow.session import shared_dir

#: Words in an anchor; a longer one meets fewer unrelated documents but is chosen more often.
ANCHOR_WORDS = 20


def _anchored_runs(words: Words, length: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: ``(first window, windows, anchor hash)``."""
    anchors, _ = run_hashes(words, anchor_words)
    low, span, reach = anchors, 1, length - anchor_words + 1
    while span < reach:
        step = min(span, reach - span)
        low = np.minimum(low[:len(low) - step], low[step:]) if len(low) > step else low[:0]
        span += step
    starts = np.arange(len(words.hashes))
    inside = starts + length <= np.repeat(words.first[1:], words.counts)
    starts = starts[inside]
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    value = low[starts]
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    return starts[first], np.diff(np.r_[first, len(starts)]), value[first]


def _seeds(batches: Iterator[pa.RecordBatch], length: int, anchor_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"))
            first, windows, anchor = _anchored_runs(words, length, anchor_words)
            owner = np.searchsorted(words.first, first, side="right") - 1
            context = range_hashes(words, first, first + windows + length - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                 chunk.column("doc_id").take(pa.array(owner)),
                 pa.array((first - words.first[owner]), pa.int32()), pa.array(windows, pa.int32())],
                ["anchor", "context", "doc_id", "first", "windows"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed runs, with its hash."""
    for batch in batches:
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"))
            hashes, _ = run_hashes(words, length)
            runs = chunk.column("runs")
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            flat = runs.flatten()
            first, windows = (flat.field(k).to_numpy() for k in ("first", "windows"))
            anchor = np.repeat(flat.field("anchor").to_numpy(), windows)
            inner = np.arange(len(anchor)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.repeat(first, windows) + inner
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(hashes[np.repeat(words.first[owner], windows) + start].view(np.int64)),
                 chunk.column("doc_id").take(pa.array(np.repeat(owner, windows))), pa.array(start, pa.int32())],
                ["anchor", "window", "doc_id", "first"])


def repeated_windows(documents: DataFrame, length: int = 50, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of windows that a document with a smaller ``doc_id`` has too.

    Returns ``(doc_id, runs)``, where ``runs`` lists ``(first, windows)``: the windows of
    ``length`` words that start at word ``first`` and the following ones.  Documents
    without such windows have no row.  Rows with a null ``doc_id`` or text are ignored.

    The smallest ``doc_id`` of an anchor is a combinable aggregate, and the join back to
    the anchors is one that adaptive execution can split, so a passage in a third of all
    documents is never gathered.  Where all documents agree on everything around an
    anchor, that settles its windows at once; the others are compared one by one.
    """
    shared_dir(documents.sparkSession)
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                      .filter("doc_id is not null and text is not null"))
    seeds = texts.mapInArrow(partial(_seeds, length=length, anchor_words=anchor_words),
                             "anchor long, context long, doc_id long, first int, windows int")
    shared = (seeds.groupBy("anchor").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"),
                                          F.min("context").alias("low"), F.max("context").alias("high"))
                   .filter("owner < other").select("anchor", "owner", (F.col("low") != F.col("high")).alias("mixed")))
    met = seeds.join(shared, "anchor").filter("mixed or doc_id > owner").checkpoint()
    # copies agree around an anchor, so only the first document of each kind is looked into
    first = met.filter("mixed").groupBy("anchor", "context").agg(F.min("doc_id").alias("first_id"))
    unlike = met.filter("mixed").drop("owner", "mixed").join(first, ["anchor", "context"])

    runs = unlike.filter("doc_id = first_id").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "windows")).alias("runs"))
    windows = (texts.join(runs.hint("shuffle_hash"), "doc_id")
                    .mapInArrow(partial(_windows, length=length), "anchor long, window long, doc_id long, first int"))
    windows = windows.checkpoint()
    owners = (windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
                     .filter("owner < other").drop("other"))
    single = windows.join(owners, ["anchor", "window"]).filter("doc_id > owner").select(
        "doc_id", "first", F.lit(1).alias("windows"))
    whole = met.filter("not mixed").select("doc_id", "first", "windows")
    copied = unlike.filter("doc_id > first_id").select("doc_id", "first", "windows")
    return whole.union(copied).union(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))


def _cut(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"))
            runs, texts = chunk.column("runs"), chunk.column("text")
            removed, changed = np.zeros(len(texts), dtype=np.int64), {}
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                count = int(words.counts[i])
                edge = np.zeros(count + 1, dtype=np.int64)
                flat = runs[i].values
                first, windows = (flat.field(k).to_numpy() for k in ("first", "windows"))
                fits = first + windows + length - 1 <= count
                np.add.at(edge, first[fits], 1)
                np.add.at(edge, first[fits] + windows[fits] + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[i] = gone.sum()
                begin, end = words.text_bounds[i], words.text_bounds[i + 1]
                starts = np.r_[words.starts[words.first[i]:words.first[i + 1]], end]
                turn = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                cuts = [begin, *starts[turn].tolist(), end]
                changed[int(i)] = b"".join(words.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()
            if changed:
                values = texts.to_pylist()
                for i, text in changed.items():
                    values[i] = text
                texts = pa.array(values, pa.string())
            columns = [texts if name == "text" else chunk.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(words.counts.astype(np.int64)), pa.array(removed)], [*names, "n_words", "n_removed"])


def cut_repeated_passages(documents: DataFrame, length: int = 50, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Cut every passage of ``length`` words or more that a smaller ``doc_id`` has too.

    Passages are judged on the texts as given, not on what is left of them.  Returns all
    rows and columns of ``documents`` with the shortened ``text``, plus ``n_words`` (before)
    and ``n_removed``.  White space between kept words stays as it was.  A null text stays
    null and counts no words; a row with a null ``doc_id`` is returned unchanged.  Rows that
    repeat a ``doc_id`` don't cover each other.  ``documents`` needs ``doc_id`` and ``text``;
    its own columns named ``n_words``, ``n_removed`` or ``runs`` are replaced.
    """
    documents = documents.drop("n_words", "n_removed", "runs").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    runs = repeated_windows(documents, length, anchor_words)
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return (documents.join(runs.hint("shuffle_hash"), "doc_id", "left")
                     .select(*documents.columns, "runs")
                     .mapInArrow(partial(_cut, length=length, names=documents.columns), schema))

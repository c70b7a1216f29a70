"""Find the items of a test set inside documents, however long the documents are.

The search follows MinHash containment over size classes.  A short item has almost no
Jaccard similarity to a long document, but it has to the right stretch of it.  So items
are grouped by size, and for each size class every document is read as overlapping
stretches of fitting length.  An item and a stretch that agree in any of their minimum
hashes are a candidate, which the exact share of the item's word n-grams then confirms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.llm.sending import received, send
from tallow.llm.words import in_chunks, mix, run_hashes, split_words

#: Minimum hashes per stretch.  An item with three quarters of its n-grams in a stretch
#: agrees in one at least with a probability above 0.9999.
MIN_HASHES = 56
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 10_000

_MULTIPLIERS = (mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class _Items:
    """The n-grams of some items, and their minimum hashes by size class."""

    def __init__(self, ids: list, texts: pa.Array, n: int) -> None:
        words = split_words(texts, lower=True)
        hashes, inside = run_hashes(words, n)
        self.ids, self.grams = [], []
        # items too short for an n-gram are looked up as whole runs of their own length
        self.short = {}
        for size in range(1, n):
            runs, _ = run_hashes(words, size)
            which = [i for i in np.flatnonzero(words.counts == size) if ids[i] is not None]
            if which:
                order = np.argsort(runs[words.first[which]], kind="stable")
                self.short[size] = runs[words.first[which]][order], np.array([ids[i] for i in which], dtype=np.int64)[order]
        for i, item in enumerate(ids):
            mine = slice(words.first[i], words.first[i + 1])
            grams = np.unique(hashes[mine][inside[mine]])
            if len(grams) and item is not None:
                self.ids.append(item)
                self.grams.append(grams)
        sizes = np.array([len(g) for g in self.grams], dtype=np.int64)
        self.classes = []
        for size in np.unique(1 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64)):
            members = np.flatnonzero((1 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64)) == size)
            lows = np.array([[(_low(self.grams[i]) * m).min() for i in members] for m in _MULTIPLIERS], dtype=np.uint32)
            seen = np.zeros((MIN_HASHES, 1 << 16), dtype=bool)
            np.put_along_axis(seen, (lows & np.uint32(0xFFFF)).astype(np.int64), True, axis=1)
            order = np.argsort(lows, axis=1)
            self.classes.append((int(size), seen, np.take_along_axis(lows, order, 1), members[order]))


def _low(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(32)).astype(np.uint32)


def _candidates(items: _Items, grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Pairs (text, item) that share a minimum hash, as ``text * len(items.ids) + item``."""
    found, low = [], _low(grams)
    counts = np.bincount(owner) if len(owner) else np.zeros(0, np.int64)
    texts = np.flatnonzero(counts)
    counts = counts[texts]
    begins = np.cumsum(counts) - counts
    plans = []
    for size, *_ in items.classes:
        blocks = -(-counts // size)
        owner_of = np.repeat(np.arange(len(texts)), blocks)
        inner = np.arange(len(owner_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        last = np.r_[owner_of[1:] != owner_of[:-1], True] if len(owner_of) else np.zeros(0, bool)
        plans.append((begins[owner_of] + inner * size, last, texts[owner_of]))
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashed = low * multiplier
        for (_, seen, lows, members), (starts, last, text) in zip(items.classes, plans):
            least = np.minimum.reduceat(hashed, starts)
            least[:-1] = np.where(last[:-1], least[:-1], np.minimum(least[:-1], least[1:]))
            hits = np.flatnonzero(seen[k][least & np.uint32(0xFFFF)])
            left = np.searchsorted(lows[k], least[hits], side="left")
            right = np.searchsorted(lows[k], least[hits], side="right")
            many = right - left
            at = np.repeat(left, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(np.repeat(text[hits], many) * len(items.ids) + members[k][at])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _search(batches: Iterator[pa.RecordBatch], items, n: int, percent: int) -> Iterator[pa.RecordBatch]:
    items = received(items)
    for batch in batches:
        for chunk in in_chunks(batch):
            words = split_words(chunk.column("text"), lower=True)
            hashes, inside = run_hashes(words, n)
            owner = np.repeat(np.arange(len(words.counts)), words.counts)[inside]
            rows = []
            if len(owner):
                for pair in _candidates(items, hashes[inside], owner).tolist():
                    text, item = divmod(pair, len(items.ids))
                    mine = slice(words.first[text], words.first[text + 1])
                    grams = items.grams[item]
                    shared = int(np.isin(grams, hashes[mine][inside[mine]]).sum())
                    if 100 * shared >= percent * len(grams):
                        rows.append((text, items.ids[item], len(grams), shared))
            for size, (runs, ids) in items.short.items():
                hashes, inside = run_hashes(words, size)
                at, owner = hashes[inside], np.repeat(np.arange(len(words.counts)), words.counts)[inside]
                left, right = np.searchsorted(runs, at, side="left"), np.searchsorted(runs, at, side="right")
                rows += sorted({(text, item, 1, 1) for k in np.flatnonzero(right > left)
                                for text in (int(owner[k]),) for item in ids[left[k]:right[k]].tolist()})
            text, item, total, shared = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(total, pa.int64()), pa.array(shared, pa.int64())],
                ["doc_id", "item_id", "n_ngrams", "n_shared"])


def find_test_items(documents: DataFrame, items: DataFrame, n: int = 5, percent: int = 75,
                    items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Documents that hold ``percent`` or more of a test item's word n-grams.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; case
    (A-Z) doesn't count.  Returns ``(doc_id, item_id, n_ngrams, n_shared)``, one row per
    document row and item found.  Null and blank texts hold nothing; an item with a null
    id can't be found.  An item of fewer than ``n`` words counts as one n-gram, the whole of it.

    Each pass over the documents carries ``items_per_pass`` items to every task, so what is
    sent is bounded however many items there are.  No document is shuffled.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-items.count() // items_per_pass))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        texts_of = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        sent = send(spark, _Items(part.column("item_id").to_pylist(), texts_of, n))
        found.append(texts.mapInArrow(partial(_search, items=sent, n=n, percent=percent),
                                      "doc_id long, item_id long, n_ngrams long, n_shared long"))
    return reduce(DataFrame.union, found)


def drop_contaminated(documents: DataFrame, items: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The documents in which no test item is found, with all their columns.

    Rows with a null ``doc_id`` can't be told apart and stay.
    """
    found = find_test_items(documents.filter("doc_id is not null"), items, n, percent).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)

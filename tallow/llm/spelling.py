"""Spelling variants: words that one inserted, deleted or replaced letter turns into a far more frequent word.

Each word is cut into ``SEGMENTS`` segments.  One edit leaves all segments but one as they are, so two
words that are one edit apart share a block, whose key is what remains of a word without one segment.
The words of a block are compared in tiles: the code points of all pairs lie in padded matrices, once
from the front and once from the back, and a pair is one edit apart when its common prefix and suffix
together reach the longer length minus one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.llm.pieces import ragged
from tallow.session import shared_dir

#: Letters of Western European words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
SEGMENTS = 3
#: Larger blocks are split into parts of about so many words, and each two parts make a tile.
TILE = 1024
#: Code points in one comparison matrix.
MATRIX = 1 << 22
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Every longest run of letters in the texts, with A-Z folded: ``(doc_id, word)``.

    A null text has none; other columns are ignored.
    """
    folded = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit(letters), F.lit(0))).alias("word"))


def one_edit_apart(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, left: np.ndarray,
                   right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare pairs of different words; returns which are near, and their common prefix and suffix lengths.

    ``points`` holds the code points of all words one after the other.
    """
    longer, shorter = np.maximum(sizes[left], sizes[right]), np.minimum(sizes[left], sizes[right])
    column = np.arange(longer.max() + 1)
    inside = column < shorter[:, None]
    ends = starts + sizes - 1
    common = []
    for a, b in ((starts[left][:, None] + column, starts[right][:, None] + column),
                 (ends[left][:, None] - column, ends[right][:, None] - column)):
        same = np.take(points, a, mode="clip") == np.take(points, b, mode="clip")
        common.append(np.argmin(same & inside, axis=1))
    prefix, suffix = common
    return (longer - shorter <= 1) & (prefix + suffix >= longer - 1), prefix, suffix


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole tiles: its near words there, and the most frequent of them."""
    tile, low, high, part, longer, segment, n = (
        rows.column(c).to_numpy() for c in ("tile", "low", "high", "part", "longer", "segment", "n"))
    words = rows.column("word").combine_chunks()
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    starts = np.cumsum(sizes) - sizes
    # rows of a tile are in order of their part, then of the word
    count = len(tile)
    first = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    ends = np.repeat(np.r_[first[1:], count], np.diff(np.r_[first, count]))
    lower_part = np.repeat(first + np.add.reduceat((part == low).astype(np.int64), first), np.diff(np.r_[first, count]))
    begins = np.where(low == high, np.arange(count) + 1, np.where(part == low, lower_part, ends))
    partners = ends - begins
    before = np.r_[0, np.cumsum(partners * (longer + 1))]
    found, row = [], 0
    while row < count:
        stop = max(row + 1, int(np.searchsorted(before, before[row] + MATRIX, side="right")) - 1)
        left = np.repeat(np.arange(row, stop), partners[row:stop])
        right = ragged(begins[row:stop], partners[row:stop])
        row = stop
        fits = (longer[left] == longer[right]) & (segment[left] == segment[right]) & (
            np.maximum(sizes[left], sizes[right]) == longer[left])
        left, right = left[fits], right[fits]
        if not len(left):
            continue
        near, prefix, suffix = one_edit_apart(points, starts, sizes, left, right)
        # a pair that shares several blocks counts in the first one
        for s in range(SEGMENTS - 1):
            m = longer[left]
            near &= (segment[left] <= s) | (prefix < m * s // SEGMENTS) | (suffix < m - m * (s + 1) // SEGMENTS)
        found += [(left[near], right[near]), (right[near], left[near])]
    mine, other = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    order = np.lexsort((other, -n[other], mine))
    mine, other = mine[order], other[order]
    heads = np.flatnonzero(np.r_[True, mine[1:] != mine[:-1]]) if len(mine) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(mine[heads])), pa.array(np.diff(np.r_[heads, len(mine)]), pa.int64()),
         words.take(pa.array(other[heads])), pa.array(n[other[heads]], pa.int64())],
        ["word", "n_near", "near", "near_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand on whole tiles; the last tile of a batch waits for the next one."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        differs = np.zeros(rows.num_rows, dtype=bool)
        for name in ("tile", "low", "high"):
            values = rows.column(name).to_numpy()
            differs |= values != values[-1]
        cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if cut:
            yield _neighbours(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None:
        yield _neighbours(held)


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """For each word with others one edit apart: how many (``n_near``), and the most frequent one.

    ``words`` has distinct ``word`` and its count ``n``.  Returns ``(word, n_near, near, near_n)``;
    equally frequent near words are told apart by code-point order.
    """
    keys = []
    for grown in (0, 1):
        longer = F.length("word") + grown
        for s in range(SEGMENTS):
            begin, end = F.floor(longer * s / SEGMENTS).cast("int"), F.floor(longer * (s + 1) / SEGMENTS).cast("int")
            rest = F.substr("word", F.greatest(F.length("word") - (longer - end), F.lit(0)) + 1)
            keys.append(F.struct(F.xxhash64(longer, F.lit(s), F.substr("word", F.lit(1), begin), rest).alias("tile"),
                                 longer.alias("longer"), F.lit(s).alias("segment")))
    entries = words.select("word", "n", F.explode(F.array(*keys)).alias("k")).select("word", "n", "k.*")
    large = entries.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts")).filter("parts > 1")
    split = (entries.join(large, "tile", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                    .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                    .select("tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                            "part", "longer", "segment", "n", "word"))
    found = (split.repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high", "part", "word")
                  .mapInArrow(_compare, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; the steps double, so few are needed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.drop("moved")
        if stepped.filter("moved").isEmpty():
            return roots


def spelling_variants(runs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``runs`` (one row per occurrence, column ``word``) with their spelling variants.

    Words of at least ``shortest`` code points with ``least`` occurrences count.  A word's ``form`` is the
    most frequent word one edit away, if it occurs ``ratio`` times as often, and ``root`` the last form that is
    reached so, or the word itself.  Returns ``word, form, root, n, n_near, form_n``, one row per word.  Null
    words are left out, an empty table gives an empty result, and other columns are ignored.
    """
    shared_dir(runs.sparkSession)
    words = (runs.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= least).checkpoint())
    known = F.col("near_n") >= ratio * F.col("n")
    formed = (words.join(near_words(words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near")).alias("form"),
                           F.when(known, F.col("near_n")).alias("form_n")).checkpoint())
    roots = _roots(formed.filter("form is not null"))
    return (formed.join(roots, "word", "left")
                  .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

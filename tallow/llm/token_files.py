"""Token ids of documents in compact, word-aligned files.

An id list is packed into 64-bit words: four bits select how many ids the other 60 bits
hold and how wide they are.  An id of over 60 bits takes two escape words.  Every
``BLOCK`` ids a new word begins, and a file keeps the blocks' offsets, so blocks are
packed and unpacked side by side.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallow.llm.pieces import ragged
from tallow.llm.sending import received, send
from tallow.llm.words import in_chunks, span_texts, split_words

BLOCK = 1024
#: Ids per word by selector, widest ids first; the two last selectors are the escapes.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 1, 0])
WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 32, 32])
_ESCAPE = 14
#: Stands between words that are encoded together, and how many those are.
_MARK, _JOINED = "\x01", 500


def pack(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids into words; also returns the number of words before each block."""
    ids = np.asarray(ids, dtype=np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    width = np.zeros(len(ids), dtype=np.uint8)
    for bits in range(6)[::-1]:
        step = np.uint8(1 << bits)
        width += step * ((ids >> width.astype(np.uint64)) >> np.uint64(step - 1) > 1).astype(np.uint8)
    width = width + (ids > 0)
    left = np.minimum(len(ids), (np.arange(len(ids)) // block + 1) * block) - np.arange(len(ids))
    selector = np.where(width > 60, _ESCAPE, 0).astype(np.int64)
    widest, span = width, 1
    for s in range(1, _ESCAPE):
        while span < COUNTS[s]:
            step = min(span, COUNTS[s] - span)
            widest = np.maximum(widest, np.r_[widest[step:], np.full(min(step, len(widest)), 64, np.uint8)][:len(widest)])
            span += step
        selector[(widest <= WIDTHS[s]) & (left >= COUNTS[s])] = s
    starts = np.arange(0, len(ids), block)
    ends = np.minimum(starts + block, len(ids))
    at, lanes, taken = starts.copy(), np.arange(len(starts)), []
    while len(lanes):
        taken.append((lanes, at))
        at = at + COUNTS[selector[at]]
        more = at < ends[lanes]
        lanes, at = lanes[more], at[more]
    first = np.sort(np.concatenate([t[1] for t in taken]))
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        if s == _ESCAPE:
            words[mine] |= ids[first[mine]] & np.uint64(0xFFFFFFFF)
            continue
        for k in range(COUNTS[s]):
            words[mine] |= ids[first[mine] + k] << np.uint64(k * WIDTHS[s])
    escaped = np.flatnonzero(chosen == _ESCAPE)
    high = (np.uint64(_ESCAPE + 1) << np.uint64(60)) | (ids[first[escaped]] >> np.uint64(32))
    sizes = 1 + (chosen == _ESCAPE)
    offsets = np.r_[0, np.cumsum(sizes)][np.searchsorted(first, starts)]
    return np.insert(words, escaped + 1, high), offsets


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of packed words, of one block or many."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), dtype=np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == _ESCAPE + 1:
            ids[begins[mine] - 1] |= words[mine] << np.uint64(32)
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[begins[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[s])) & mask
    return ids


class WordTokenizer:
    """A vocabulary of the tokenizers library that encodes every word by itself.

    The words are cut at ASCII white space, which the vocabulary must drop.  Codes of words
    already met are kept.  When there are over ``most``, those not met again since the last
    such time are dropped.  As a broadcast value the object serves all tasks of a worker.
    """

    def __init__(self, path: str, most: int = 700_000) -> None:
        with open(path, encoding="utf-8") as file:
            self.__setstate__({"vocabulary": file.read(), "most": most})

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "most": self.most}

    def __setstate__(self, state: dict) -> None:
        self.vocabulary, self.most, self.library = state["vocabulary"], state["most"], None
        # known words: their hashes in order, where their ids begin in ``ids``, how many, and if they were met again
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes, self.again = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _forget(self) -> None:
        """Drop the words that weren't met again."""
        kept = self.again
        self.ids = self.ids[ragged(self.starts[kept], self.sizes[kept])]
        self.keys, self.sizes = self.keys[kept], self.sizes[kept]
        self.starts, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(self.keys), bool)

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.vocabulary)
        return [np.array(code.ids, dtype=np.uint32) for code in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.

        The library takes much longer for many short texts than for a long one, so words are
        joined with a mark between them.  If a word has the mark's id too, its group is encoded word by word.
        """
        mark, ids, sizes = self._library_ids([_MARK])[0], [], []
        groups = [words[start:start + _JOINED] for start in range(0, len(words), _JOINED)]
        for group, joined in zip(groups, self._library_ids([f" {_MARK} ".join(group) for group in groups])):
            marks = np.flatnonzero(joined == mark[0]) if len(mark) == 1 else mark
            if len(mark) == 1 and len(marks) == len(group) - 1:
                ids.append(np.delete(joined, marks))
                sizes.append(np.diff(np.r_[-1, marks, len(joined)]) - 1)
            else:
                single = self._library_ids(group)
                ids.extend(single)
                sizes.append(np.array([len(code) for code in single]))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text and their bounds."""
        words = split_words(texts)
        different = pa.array(words.hashes).dictionary_encode()
        which, keys = different.indices.to_numpy(), different.dictionary.to_numpy()
        if len(self.keys) > self.most:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.r_[self.keys, np.uint64(0)][place] == keys
        known &= place < len(self.keys)
        self.again[place[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(keys[new])]
            one = np.empty(len(keys), dtype=np.int64)
            one[which] = np.arange(len(which))
            ids, sizes = self._encode_words(span_texts(words.data, words.starts[one[new]], words.ends[one[new]]).to_pylist())
            at = place[new]
            self.keys = np.insert(self.keys, at, keys[new])
            self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.again = np.insert(self.sizes, at, sizes), np.insert(self.again, at, False)
            self.ids = np.r_[self.ids, ids]
            place = np.searchsorted(self.keys, keys)
        sizes = self.sizes[place][which]
        return self.ids[ragged(self.starts[place][which], sizes)], np.r_[0, np.cumsum(sizes)][words.first]


def _write(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, page = received(tokenizer), 0
    for batch in batches:
        for chunk in in_chunks(batch, limit=1 << 22):
            ids, bounds = tokenizer.encode(chunk.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            words, offsets = pack(ids)
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("part").slice(0, 1), pa.array([page], pa.int32()),
                 one(chunk.column("doc_id").to_pylist(), pa.int64()), one(np.diff(bounds) + 1, pa.int32()),
                 one(offsets, pa.int32()), pa.array([words.tobytes()], pa.binary())],
                ["part", "page", "doc_ids", "lengths", "offsets", "words"])
            page += 1


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the ids to a new folder ``path`` in ascending ``doc_id`` order.

    A null or empty text has only the end id; a null ``doc_id`` comes first.  The folder
    holds Parquet files with one row per page of some MB: the documents' ids and lengths,
    the packed words and the blocks' offsets.  ``part`` and ``page`` give the order.
    """
    tokenizer = send(documents.sparkSession, WordTokenizer(tokenizer_path))
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                        .orderBy("doc_id").withColumn("part", F.spark_partition_id()))
    (ordered.mapInArrow(partial(_write, tokenizer=tokenizer, end_id=end_id),
                        "part int, page int, doc_ids array<long>, lengths array<int>, offsets array<int>, words binary")
            .write.option("compression", "none").parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, doc_ids, lengths, words, start = (batch.column(c)[row] for c in ("part", "doc_ids", "lengths", "words", "start"))
            ids = unpack(np.frombuffer(words.as_buffer(), dtype=np.uint64)).astype("<u4")
            sizes = lengths.values.to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int64)))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(ends - sizes + start.as_py()), pa.array(sizes), pa.array(sums, pa.int64()), lists],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``,
    ``ids_crc32`` (over little-endian 32-bit ids) and ``ids``."""
    pages = spark.read.parquet(path)
    sizes = pages.select("part", "page", F.expr("aggregate(lengths, 0L, (total, n) -> total + n)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    parts["before"] = parts["n"].cumsum() - parts["n"]
    before = spark.createDataFrame(parts[["part", "before"]], "part int, before long")
    earlier = Window.partitionBy("part").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inner", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(before), "part")
                   .select("part", "page", (F.col("before") + F.col("inner")).alias("start")))
    return (pages.join(starts, ["part", "page"]).select("part", "doc_ids", "lengths", "words", "start")
                 .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>"))

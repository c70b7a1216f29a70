"""Conversations as one text each, with token ids and the tokens that training learns from.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Where a role or text itself holds such a mark,
a backslash is put behind its ``<``, and one more where there are some already, so that marks are always
the template's own and every text can be read back.  The marks are tokens of their own: no token lies
across the border of a turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.llm.sending import received, send
from tallow.llm.words import in_chunks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_PLAIN = r"<(\\*\|(?:turn|text|end)\|>)"
_ESCAPED = re.compile(r"<\\(\\*\|(?:turn|text|end)\|>)")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = "conv_id long, text string, ids array<int>, starts array<int>, loss array<boolean>"


def unescape(text: str) -> str:
    """The text as it was before the template took it in."""
    return _ESCAPED.sub(r"<\1", text)


def render(conversations: DataFrame) -> DataFrame:
    """One text for each conversation, its turns in ascending order: ``(conv_id, text)``.

    A null role or text counts as empty and a null turn comes first.  Rows of one turn go by role, then
    text, and repeated rows are turns of their own.  Other columns are ignored.
    """
    role, text = (F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), _PLAIN, r"<\\$1") for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")
    return (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
                         .groupBy("conv_id").agg(whole.alias("text")))


class MarkedTokenizer:
    """A vocabulary of the tokenizers library that takes the template's marks as tokens of their own."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.vocabulary = file.read()
        self.library = None

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "library": None}

    def encode(self, texts: list[str]) -> list:
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import AddedToken, Tokenizer

            self.library = Tokenizer.from_str(self.vocabulary)
            # the vocabulary's own control strings are ordinary text in a conversation
            self.library.encode_special_tokens = True
            self.library.add_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        return self.library.encode_batch(texts, add_special_tokens=False)


def learned_spans(text: str, role: str, teach_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the turns of one role begin and end in a rendered text, in order."""
    spans = [(m.start(2), m.end() if teach_end else m.end(2)) for m in _TURNS.finditer(text) if m[1] == role]
    return tuple(np.array(spans, dtype=np.int64).reshape(-1, 2).T)


def tokens_inside(starts: np.ndarray, ends: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the sorted spans, found by binary search."""
    if not len(begins):
        return np.zeros(len(starts), dtype=bool)
    span = np.searchsorted(begins, starts, side="right") - 1
    return (span >= 0) & (ends <= stops[span]) & (starts < stops[span])


def _encode(batches: Iterator[pa.RecordBatch], tokenizer, role: str, teach_end: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = received(tokenizer)
    for batch in batches:
        for chunk in in_chunks(batch):
            texts = chunk.column("text").to_pylist()
            ids, starts, loss, sizes = [], [], [], [0]
            for text, code in zip(texts, tokenizer.encode(texts)):
                offsets = np.array(code.offsets, dtype=np.int32).reshape(-1, 2)
                ids.append(np.array(code.ids, dtype=np.int32))
                starts.append(offsets[:, 0])
                loss.append(tokens_inside(offsets[:, 0], offsets[:, 1], *learned_spans(text, role, teach_end)))
                sizes.append(len(offsets))
            bounds = pa.array(np.cumsum(sizes), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (ids, starts, loss)]
            yield pa.RecordBatch.from_arrays([chunk.column("conv_id"), chunk.column("text"), *lists],
                                             ["conv_id", "text", "ids", "starts", "loss"])


def format_conversations(conversations: DataFrame, tokenizer_path: str, learn: str = "assistant",
                         teach_end: bool = False) -> DataFrame:
    """Render and encode every conversation of ``conv_id, turn, role, text``.

    Returns one row per ``conv_id``: the ``text``; the token ``ids``; ``starts``, the code point at which each
    token begins; and ``loss``, true for the tokens of turns whose role is ``learn``.  With ``teach_end`` the end
    mark of those turns is learned as well.  See `render` for nulls and repeated rows; an empty table gives an
    empty result.
    """
    tokenizer = send(conversations.sparkSession, MarkedTokenizer(tokenizer_path))
    rendered = render(conversations).select(F.col("conv_id").cast("long").alias("conv_id"), "text")
    return rendered.mapInArrow(partial(_encode, tokenizer=tokenizer, role=learn, teach_end=teach_end), FORMATTED)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, loss in zip(*(batch.column(c) for c in ("text", "starts", "loss"))):
            text = text.as_py()
            turns = [(unescape(m[1]), unescape(m[2])) for m in _TURNS.finditer(text)]
            at = np.r_[starts.values.to_numpy(), len(text)]
            flags = np.r_[False, loss.values.to_numpy(zero_copy_only=False), False]
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            learned = [unescape(text[at[a]:at[b]]) for a, b in zip(edges[::2], edges[1::2])]
            rows.append((turns, learned))
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("text"),
             pa.array([[{"role": r, "text": t} for r, t in turns] for turns, _ in rows], pa.list_(turn)),
             pa.array([learned for _, learned in rows], pa.list_(pa.string()))],
            ["conv_id", "text", "turns", "learned"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations and the texts under their loss mask, as they were before.

    Returns ``conv_id``, ``text``, ``turns`` (role and text) and ``learned``, one text for each run of tokens
    that training learns from.
    """
    return formatted.select("conv_id", "text", "starts", "loss").mapInArrow(
        _read_back, "conv_id long, text string, turns array<struct<role: string, text: string>>, learned array<string>")

"""The corpus operators against brute force, the libraries' own results and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallow.llm.decontaminate import drop_contaminated, find_test_items
from tallow.llm.language_model import GatedMixer, _context_costs, score_documents
from tallow.llm.licenses import _WORTH_A_LOOK, TEMPLATES, scan_licenses
from tallow.llm.ngram_join import similar_documents
from tallow.llm.passages import cut_repeated_passages
from tallow.llm.pieces import PieceModel, decode_documents, encode_documents
from tallow.llm.quality import keep_good_documents, quality_report
from tallow.llm.sharding import assign_shards, minimax_cuts
from tallow.llm.token_files import WordTokenizer, pack, read_token_files, unpack, write_token_files
from tallow.llm.url_rules import judge_urls, rule_table
from tallow.session import scratch_path


_FOLD = {c: c + 32 for c in range(65, 91)}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _prose(rng, n):
    return " ".join(rng.choice("the of and") if rng.random() < 0.1 else "w%d" % rng.randrange(5000) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [_prose(rng, rng.randrange(60, 200)) for _ in range(30)]
    for i in range(12):  # near copies of one text, with more and more changes
        words = texts[0].split()
        for _ in range(i):
            words[rng.randrange(len(words))] = "new%d" % rng.randrange(99)
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), texts[4] + "\n\n" + texts[5], None, "", " \n ", "one two", "One two", "é ß"]
    return [(i, t, "en", "host", 0, "other") for i, t in enumerate(texts)] + [(None, texts[6], None, None, None, "x"), (7, texts[7], "en", "host", 0, "y")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Odd rows, a repeated and a null id, and a column whose name clashes with a result."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string").repartition(3)


def test_similar_documents_match_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = similar_documents(documents).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(s), root[i]) for i, s in sets.items()}


def test_cut_passages_match_window_search(documents, rows):
    owner, expected = {}, {}
    for i, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}):
        for k in range(len(_words(text)) - 49):
            owner.setdefault(tuple(_words(text)[k:k + 50]), i)
    for i, text, *_ in rows:
        w = _words(text)
        gone = set()
        for k in range(len(w) - 49):
            if i is not None and owner[tuple(w[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        expected[i] = [x for k, x in enumerate(w) if k not in gone]
    found = cut_repeated_passages(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: _words(r.text) for r in found} == expected


def test_quality_counts_and_odd_rows(documents, rows):
    report = quality_report(documents).collect()
    assert len(report) == len(rows)
    assert all(not r.kept for r in report if r.n_words < 10)
    assert keep_good_documents(documents).columns == documents.columns


def test_boilerplate_lines_are_cut(spark):
    rng = random.Random(5)
    rows = [(i, "Sign up now for our letter\n" + _prose(rng, 40), "h") for i in range(30)]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(kept) == 30 and not any("Sign up" in r.text for r in kept)


def test_documents_of_mostly_boilerplate_are_rejected(spark):
    rng = random.Random(6)
    footer, copied = _prose(rng, 80), _prose(rng, 60)
    rows = [(i, _prose(rng, 15) + "\n" + footer, "h") for i in range(60)]
    rows += [(100 + i, copied + "\n" + footer, "h") for i in range(150)]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(100 + i, copied) for i in range(150)}


def test_lines_repeated_in_a_document_are_cut(spark):
    rng = random.Random(7)
    rows = [(i, "\n".join(["Read more", _prose(rng, 40), "Read more", _prose(rng, 40)]), "h") for i in range(60)]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(kept) == 60 and not any("Read more" in r.text for r in kept)


def test_minimax_cuts_are_smallest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        cuts = minimax_cuts(sizes, shards)
        worst = max(sizes[a:b].sum() for a, b in zip(cuts[:-1], cuts[1:]))
        every = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert worst == min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes)))) for c in every)


def test_shards_keep_equal_texts_and_count_slots(documents, rows):
    placed = assign_shards(documents, 4).toPandas()
    assert len(placed) == len(rows)
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.B.com/x/y?q"), (2, "http://b.com"), (3, None), (4, "b.com/x/"), (5, "s://b.com/x/z#/")],
                                  "page_id int, url string")
    rules = rule_table(spark, [("block", "b.com", "/"), ("allow", "b.com", "/x/y")])
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {1: ("b.com/x/y", "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("b.com/", "block")}


def test_pack_round_trip():
    rng = np.random.default_rng(2)
    for _ in range(40):
        ids = rng.integers(0, 1 << 62, 3000, dtype=np.uint64) >> rng.integers(0, 63, 3000).astype(np.uint64)
        ids = ids[:rng.integers(0, 3000)]
        words, offsets = pack(ids)
        assert (unpack(words) == ids).all() and len(offsets) == -(-len(ids) // 1024)
        if len(offsets) > 1:
            assert (unpack(words[offsets[1]:]) == ids[1024:]).all()


def test_token_files_match_the_library(spark, documents, rows):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "tokens")
    write_token_files(documents, path, vocabulary, end_id=2)
    library = Tokenizer.from_file(vocabulary)
    expected = sorted((i is not None, i or 0, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0, r.ids) for r in found] == expected


def test_tokenizer_keeps_words_that_return():
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, tokenizer = Tokenizer.from_file(vocabulary), WordTokenizer(vocabulary, most=5)
    # the control character also stands between words that are encoded together
    for text, known in (("one two three four five", 5), ("one six", 6), ("seven", 2), ("a\x01 \x01 b<|endoftext|>c E\u0301t\u00e9 one", 6)):
        ids, _ = tokenizer.encode(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(tokenizer.keys) == known


def test_pieces_match_the_library(spark, documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model, rng = SentencePieceProcessor(model_file=path), PieceModel(path), random.Random(1)
    texts = ["".join(rng.choice("ab ▁\n.éт=-*😀日1") for _ in range(rng.randrange(50))) for _ in range(2000)] + ["a" * 5000, "ab" * 3000]
    ids, bounds = model.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == library.encode(texts)
    assert model.decode(ids, bounds) == library.decode(library.encode(texts))
    for row in decode_documents(encode_documents(documents, path), path).collect():
        assert row.ids == library.encode(row.text or "", add_eos=True) and row.decoded == (row.text or "")


def test_items_are_found_in_long_documents(spark, documents):
    rng = random.Random(8)
    items = [(i, _prose(rng, 14 + 4 * i)) for i in range(10)] + [(10, None), (11, "too short"), (None, "no id " * 9)]
    long = [(100 + i, _prose(rng, 700) + " " + text + " " + _prose(rng, 900)) for i, text in items[:10]]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(long, "doc_id long, text string"))
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_test_items(table, items, items_per_pass=4).collect()} == {(100 + i, i) for i in range(10)}
    assert drop_contaminated(table, items).count() == documents.count()


def test_a_share_is_scored_in_little_memory():
    rng, n = np.random.default_rng(4), 400_000
    columns = (rng.integers(0, 1 << 32, n, dtype=np.uint32), rng.integers(0, 1 << 16, n, dtype=np.uint16),
               rng.integers(0, 1 << 12, n, dtype=np.uint16), rng.random(n) < 0.9)
    nothing = np.zeros(0, np.uint64), np.zeros((0, 1 << 12), np.float32)
    tracemalloc.start()
    try:
        costs = _context_costs(*columns, np.ones(32 << 12, np.float32), *nothing)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(costs) == n and (costs < 0).all()
    assert peak < 170 * n


def test_scores_of_held_out_texts(spark, documents, rows):
    scored = score_documents(documents, mixer_words=500, words_per_share=5000).collect()
    assert len(scored) == len(rows) and all(r.score < 0 and np.isfinite(r.score) for r in scored)


def test_base_scores_equal_brute_force(spark, documents, rows):
    held = lambda doc_id: zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2
    tokens = [(row[0], [w.translate(_FOLD) for w in _words(row[1])] + [None]) for row in rows]
    counts = Counter(t for doc_id, text in tokens if not held(doc_id) for t in text)
    total = sum(counts.values())
    price = lambda t: math.log10((counts[t] + 1) / (total + len(counts) + 1))
    want = sorted((doc_id or 0, held(doc_id), len(text), sum(t in counts for t in text), total, round(sum(map(price, text)), 6)) for doc_id, text in tokens)
    for frequent in (1 << 20, 50):
        got = score_documents(documents, mixer_words=500, frequent_words=frequent).collect()
        assert want == sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got)


def test_scores_depend_on_word_order_and_on_other_texts(spark):
    rng = random.Random(8)
    texts = [_prose(rng, 200) for _ in range(300)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    texts += [texts[0], " ".join(shuffled)]
    scores = {r.doc_id: r.score for r in score_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id >= 300").collect()}
    assert scores[300] > 0.7 * scores[301]
    # a training text gains nothing from having been read itself
    assert scores[0] == pytest.approx(scores[1], rel=0.2)


def test_busy_contexts_are_counted_over_all_texts(spark):
    # made up: "x y" is always followed by "z", and far more common than one share has room for
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["x y z"] * 3 + ["w%d" % rng.randrange(50)]) for _ in range(60)) for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    whole, shared = ({r.doc_id: r.score for r in score_documents(documents, "doc_id >= 180", words_per_share=size).collect()}
                     for size in (1_000_000, 400))
    assert sum(shared[i] for i in range(180, 200)) == pytest.approx(sum(whole[i] for i in range(180, 200)), rel=0.1)


def test_mixer_learns_from_every_bit():
    rng = np.random.default_rng(4)
    bit = rng.integers(0, 2, 200_000)
    odds = np.stack([np.where(bit == 1, 3, -3), rng.normal(0, 3, len(bit))], axis=1).astype(np.float32)
    bit[150_000:] ^= 1  # the first predictor is wrong in the last quarter
    mixer, gate = GatedMixer(1, 2), np.zeros(len(bit), dtype=np.int64)
    mixer.fit(gate, odds, bit, np.ones(len(bit)))
    assert mixer.weights[0] == pytest.approx([math.log(3) / 3, 0], abs=0.03)


def test_licences_are_inherited(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "# All rights reserved."),
                                   ("c/z.py", None), (None, "x")], "path string, text string")
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/y.py": ("proprietary", None), "c/z.py": (None, None), None: (None, None)}


@pytest.mark.parametrize("statement, name", [
    ("Distributed under the terms of the GPL v3", "GPL-3.0"), ("Distributed under the GNU General Public License, version 3", "GPL-3.0"),
    ("Released under the GPLv2.", "GPL-2.0"), ("Available under the LGPL v2.1", "LGPL-2.1"), ("Published as CC0 1.0", "CC0-1.0")])
def test_licences_that_are_only_referred_to(spark, statement, name):
    files = spark.createDataFrame([("a.c", statement), ("b.c", "int main")], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {"a.c": name, "b.c": None}


def test_every_template_is_worth_a_look():
    assert all(re.search(_WORTH_A_LOOK, text) for _, text in TEMPLATES)


def test_licences_of_headers_and_whole_files(spark):
    rng = random.Random(9)
    texts = {name: max((t for n, t in TEMPLATES if n == name), key=len) for name, _ in TEMPLATES}
    header = next(t for n, t in TEMPLATES if n == "GPL-3.0" and t.startswith("This program") and "\n\n" in t)
    code = "\n" + _prose(rng, 300)
    files = {f"{name}/LICENSE": (name, "Copyright (c) 2020 Jane Doe. All rights reserved.\n\n" + text)
             for name, text in texts.items() if name not in ("proprietary", "AGPL-3.0") and len(text) > 500}
    files |= {
        "star.c": ("GPL-3.0", "/*\n * Copyright (C) 2020 Jane Doe\n *\n * " + header.replace("\n", "\n * ") + "\n */" + code),
        "hash.py": ("GPL-3.0", "# " + header.replace("\n", "\n# ") + code),
        "tag.rs": ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0" + code),
        "other_tag.rs": ("ISC", "// SPDX-License-Identifier: ISC" + code),
        "sentence.md": ("MIT", _prose(rng, 60) + ". Released under the MIT License. " + _prose(rng, 60)),
        "essay.txt": (None, "On the use of a licence and of the law: " + "the use of the work and of any part of it is " * 40 + code)}
    assert len(files) > 12
    rows = [(path, text) for path, (_, text) in files.items()]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: name for path, (name, _) in files.items()}


def test_empty_tables(documents):
    none = documents.filter("doc_id < 0")
    items = none.select(none.doc_id.alias("item_id"), "text")
    for result in (similar_documents(none), cut_repeated_passages(none), keep_good_documents(none), assign_shards(none, 3),
                   encode_documents(none), find_test_items(documents, items), score_documents(none)):
        assert result.count() == 0


def test_short_test_items_are_found_whole(spark):
    documents = spark.createDataFrame([(1, "a red Green blue fish"), (2, "red green fish blue"), (3, None), (4, "red green blue red green blue")],
                                      "doc_id long, text string")
    items = spark.createDataFrame([(7, "Red green BLUE"), (8, "red green blue"), (9, ""), (None, "fish")], "item_id long, text string")
    assert sorted(map(tuple, find_test_items(documents, items).collect())) == [(d, i, 1, 1) for d in (1, 4) for i in (7, 8)]


def test_own_columns_may_be_called_like_anything(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1, 2)], "url string, best int, page int")
    rules = rule_table(spark, [("block", "a.com", "/")])
    assert [tuple(r) for r in judge_urls(pages, rules).select("best", "page", "verdict").collect()] == [(1, 2, "block")]
    names = ["own", "from", "_folder", "folder", "file", "best"]
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.", *range(6)), ("a/x", None, *range(6))], ["path", "text", *names])
    assert {tuple(r) for r in scan_licenses(files).select(*names, "license").collect()} == {(*range(6), "MIT")}
    names = ["_cut", "_id", "_key", "cut", "document", "text_key", "own_id"]
    text = " ".join("w%d" % i for i in range(30))
    documents = spark.createDataFrame([(1, text, "a", *range(7)), (2, "short", "a", *range(7))], ["doc_id", "text", "source", *names])
    assert [tuple(r) for r in keep_good_documents(documents).collect()] == [(1, text, "a", *range(7))]

"""Periodic runs, the filter audit and the byte-level codec against plain Python, with texts made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import byte_bpe_codec, filter_audit, periodic_runs
from ledgerlake.llm.packing import packed, packed_ranks, unpacked_ranks
from tests.llm.test_text_operators import TEXTS, docs, plain_words


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words at all lags."""
    periods: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        k = 0
        while k + lag < len(words):
            start = k
            while k + lag < len(words) and words[k] == words[k + lag]:
                k += 1
            length = k - start + lag
            if k > start and length >= max(12, 2 * lag):
                periods.setdefault((start, length), lag)
            k += 1
    return sorted((*stretch, lag) for stretch, lag in periods.items())


sequences = st.one_of(
    st.lists(st.integers(0, 3), max_size=60),
    st.tuples(st.lists(st.integers(0, 9), max_size=20), st.lists(st.integers(0, 9), min_size=1, max_size=20), st.integers(1, 60)).map(
        lambda parts: parts[0] + (parts[1] * parts[2])[: parts[2]] + parts[0]
    ),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(sequences, max_size=4))
def test_runs_of_several_texts(texts):
    wanted, begin = [], 0
    for words in texts:
        wanted += [(start + begin, length, lag) for start, length, lag in plain_runs(words)]
        begin += len(words)
    flat = np.array([w for words in texts for w in words], np.uint64)
    found = periodic_runs.find_runs(flat, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    assert [tuple(run) for run in found.tolist()] == wanted


def test_collapsed_texts(spark, docs):
    for row in periodic_runs.periodic_runs(docs).collect():
        words = plain_words(TEXTS[row.doc_id])
        runs = plain_runs(words) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 12)
        assert [tuple(run) for run in row.runs] == runs
        gone = {k for start, length, lag in runs for k in range(start + lag, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    summary = {row.doc_id: row for row in periodic_runs.summarize_runs(docs).collect()}
    assert summary[0].n_runs == 0 and summary[0].start is None and summary[0].runs_sha256
    long = TEXTS.index("word " * 5000)
    assert (summary[long].length, summary[long].period, summary[long].exponent_milli) == (5000, 1, 5000000)


def test_a_long_text_of_two_words_is_scanned_in_time():
    words = np.random.default_rng(1).integers(0, 2, 1 << 18).astype(np.uint64)
    runs = periodic_runs.find_runs(words, np.zeros(len(words), np.int64))
    start, length, period = runs[runs[:, 1].argmax()]
    assert (words[start : start + length - period] == words[start + period : start + length]).all()


def test_filter_audit_counts_every_order(spark):
    rng = random.Random(5)
    kinds = [None, "", "a b", "A B C", "x $ y", " ".join(map(str, range(250))), "same " * 300, "Q# " * 300]
    rows = [(k, rng.choice(kinds), rng.choice(["en", None, "de"]), 1) for k in range(120)]
    marks = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 120, 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n int")
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")

    seen, failed = set(), []
    by_id = {k: (quality, toxic) for k, quality, toxic in marks}
    for k, text, lang, _ in rows:
        text = text or ""
        words = plain_words(text)
        own = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        own += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * bool(set(text) & set("#$%&*|"))
        failed.append((lang or "", own + "E" * (text in seen), *(v == 1 for v in by_id.get(k, (0, 0)))))
        seen.add(text)
    wanted, totals = {}, {}
    for part in ("", "en", "de"):
        mine = [row[1:] for row in failed if row[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for k, letter in enumerate(order):
                before = set(order[:k])
                hits = [row for row in mine if letter in row[0] and not before & set(row[0])]
                wanted[part, order, k + 1] = (
                    sum(not (before | {letter}) & set(row[0]) for row in mine),
                    len(hits),
                    sum(letter in row[0] for row in mine) - len(hits),
                    sum(row[0] == letter for row in mine),
                    sum(row[1] for row in hits),
                    sum(row[2] for row in hits),
                )
                totals[part, letter] = totals.get((part, letter), 0) + len(hits)
    cells = filter_audit.failure_cells(documents, labels)
    found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_orders(cells, "ABCDE").collect()}
    assert found == {key: (*counts, totals[key[0], key[1][key[2] - 1]]) for key, counts in wanted.items()}


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe_codec.RANKS)


def test_byte_codec_equals_the_library(docs, ranks_path):
    library = byte_bpe_codec.encoding(ranks_path)
    rows = byte_bpe_codec.decode_ids(byte_bpe_codec.encode_corpus(docs.union(docs))).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_recent_letters_split_as_in_the_library(ranks_path):
    library = byte_bpe_codec.encoding(ranks_path)
    rng = random.Random(1)
    characters = [chr(c) for c in list(byte_bpe_codec.unknown_letters())[:20]] + list("aB1²! \n\t\x1c\x85\xa0　é中'") + ["'s", "'LL"]
    for _ in range(3000):
        text = "".join(rng.choices(characters, k=12))
        ids = [k for word in byte_bpe_codec.split_text(text) for k in library._encode_single_piece(word)]
        assert ids == library.encode_ordinary(text), repr(text)


def test_very_long_white_space_and_words(spark):
    texts = spark.createDataFrame([(1, " " * 1_000_000), (2, "ab" * 500_000)], "doc_id bigint, text string")
    for row in byte_bpe_codec.decode_ids(byte_bpe_codec.encode_corpus(texts)).collect():
        assert bytes(row.decoded) == {1: b" ", 2: b"ab"}[row.doc_id] * (1_000_000 // row.doc_id)


def test_tables_without_rows(docs):
    none = docs.where("doc_id < 0")
    labels = none.selectExpr("doc_id", "1 quality", "0 toxic")
    assert periodic_runs.summarize_runs(none).count() == 0
    assert byte_bpe_codec.decode_ids(byte_bpe_codec.encode_corpus(none)).count() == 0
    assert filter_audit.audit_orders(filter_audit.failure_cells(none, labels), "ABCDE").count() == 0


def test_word_positions_take_little_room():
    """Made-up word numbers, few of them common: packed by need they are smaller than at full width."""
    ranks = (np.random.default_rng(1).zipf(1.3, 300_000) % 200_000).astype(np.int32)
    assert np.array_equal(unpacked_ranks(packed_ranks(ranks)), ranks)
    assert len(packed_ranks(ranks)) < 0.97 * len(packed(ranks))
    edges = np.array([0, *(n + d for n in (1 << 7, 1 << 14, 1 << 21, 1 << 28) for d in (-1, 0, 1)), 2**31 - 1], np.int32)
    for some in (edges, edges[:1], edges[:0]):
        assert np.array_equal(unpacked_ranks(packed_ranks(some)), some)

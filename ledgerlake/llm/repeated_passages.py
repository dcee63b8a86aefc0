"""Removal of passages that repeat across documents.

A passage repeats where a window of consecutive words also starts in a
document with a smaller id; every word of such a window goes. Comparing all
windows at once would move several times the corpus, so each window is filed
under the least hash of its short phrases. Equal windows have equal phrases
and meet, and consecutive windows mostly share their least phrase, so one row
carries a whole run of them. Phrases with very many windows, estimated from a
sample, would fill one task; their windows are filed one by one under their own
hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.packing import packed, unpacked
from ledgerlake.llm.tables import map_texts, read_table
from ledgerlake.llm.words import Words, join_words, mixed, run_hashes, split_words, word_runs

WINDOW_WORDS = 13
PHRASE_WORDS = 4
#: Windows under one phrase from which on they are filed one by one.
HOT_WINDOWS = 1 << 16
#: One in so many documents is read to estimate them.
SAMPLED = 32

_RUNS = "phrase bigint, doc bigint, start int, n int, windows binary"
_PARTS = "part int, phrases binary, docs binary, starts binary, lengths binary, windows binary"


def least_phrases(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """The least hash of a phrase in each window of `size` words that starts at `at`."""
    phrases = run_hashes(words.hash, np.arange(len(words.hash) - PHRASE_WORDS + 1), np.arange(PHRASE_WORDS, len(words.hash) + 1))
    least = phrases[at]
    for k in range(1, size - PHRASE_WORDS + 1):
        np.minimum(least, phrases[at + k], out=least)
    return least


def hot_phrases(docs: DataFrame, size: int, id_col: str, text_col: str) -> np.ndarray:
    """Phrases that about HOT_WINDOWS windows or more are filed under, sorted."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = split_words(batch.column(1))
        at, _ = word_runs(words, size)
        if not len(at):
            return None
        phrases, n = np.unique(least_phrases(words, at, size), return_counts=True)
        return pa.record_batch([pa.array(phrases.view(np.int64)), pa.array(n)], ["phrase", "n"])

    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(SAMPLED)) == 0)
    counts = map_texts(sample, [id_col, text_col], "phrase bigint, n bigint", count).groupBy("phrase").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * SAMPLED >= HOT_WINDOWS).select("phrase").collect()
    return np.sort(np.array([r.phrase for r in found], np.int64).view(np.uint64))


def window_runs(batch: pa.RecordBatch, size: int, hot: np.ndarray = np.zeros(0, np.uint64)) -> pa.RecordBatch | None:
    """Runs of windows by their least phrase, with each window's hash; windows of `hot` phrases go by their own hash.

    Of equal runs in one slice of documents only that of the smallest id needs
    comparing with others; the rest surely repeat it. They leave `windows` NULL
    and get a phrase of their own, so that a passage in a large share of all
    documents doesn't gather in one place.
    """
    words = split_words(batch.column(1))
    at, windows = word_runs(words, size)
    if not len(at):
        return None
    least = least_phrases(words, at, size)
    if len(hot):
        is_hot = hot[np.minimum(np.searchsorted(hot, least), len(hot) - 1)] == least
        least = np.where(is_hot, windows, least)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(at))
    ids = batch.column(0).to_numpy()[words.doc[at[first]]]
    content = run_hashes(windows, first, ends)
    order = np.lexsort((ids, content))
    head = np.ones(len(order), bool)
    head[1:] = content[order][1:] != content[order][:-1]
    smallest = ids[order][np.flatnonzero(head)][np.cumsum(head) - 1]
    sure = np.zeros(len(order), bool)
    sure[order] = ids[order] > smallest
    keys = np.where(sure, mixed(content + ids.astype(np.uint64)), least[first])
    lengths = np.where(sure, 0, ends - first)
    offsets = np.concatenate([[0], 8 * np.cumsum(lengths)]).astype(np.int32)
    packed = windows[np.repeat(~sure, ends - first)]
    valid = pa.py_buffer(np.packbits(~sure, bitorder="little"))
    return pa.record_batch(
        [
            pa.array(keys.view(np.int64)),
            pa.array(ids),
            pa.array((at - words.first[words.doc[at]])[first], pa.int32()),
            pa.array(ends - first, pa.int32()),
            pa.Array.from_buffers(pa.binary(), len(first), [valid, pa.py_buffer(offsets), pa.py_buffer(packed)]),
        ],
        ["phrase", "doc", "start", "n", "windows"],
    )


def pack_runs(runs: pa.RecordBatch | None, n_parts: int) -> pa.RecordBatch | None:
    """The runs of a slice as one row for each part that phrases are dealt to, which halves what the shuffle moves."""
    if runs is None:
        return None
    part = (runs.column(0).to_numpy().view(np.uint64) % np.uint64(n_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    runs, part = runs.take(pa.array(order)), part[order]
    phrase, doc, start, n = (runs.column(k).to_numpy() for k in range(4))
    n = np.where(np.asarray(runs.column(4).is_null()), -n, n)  # runs that surely repeat another carry no windows
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rows = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(part)])]
    columns = [[packed(column[own]) for own in rows] for column in (phrase, doc, start, n)]
    columns.append([b"".join(runs.column(4)[own.start : own.stop].drop_null().to_pylist()) for own in rows])
    return pa.record_batch(
        [pa.array(part[begins]), *(pa.array(c, pa.binary()) for c in columns)],
        ["part", "phrases", "docs", "starts", "lengths", "windows"],
    )


def unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that `pack_runs` took."""
    for batch in batches:
        for _, phrases, docs, starts, lengths, windows in zip(*(c.to_pylist() for c in batch.columns)):
            n = unpacked([lengths])
            offsets = np.concatenate([[0], 8 * np.cumsum(np.maximum(n, 0))]).astype(np.int32)
            valid = pa.py_buffer(np.packbits(n > 0, bitorder="little"))
            yield pa.record_batch(
                [
                    pa.array(unpacked([phrases], np.int64)),
                    pa.array(unpacked([docs], np.int64)),
                    pa.array(unpacked([starts])),
                    pa.array(np.abs(n)),
                    pa.Array.from_buffers(pa.binary(), len(n), [valid, pa.py_buffer(offsets), pa.py_buffer(windows)]),
                ],
                ["phrase", "doc", "start", "n", "windows"],
            )


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (doc, start, n) of windows that a smaller id has too, from rows sorted by phrase and id.

    Between batches only the distinct windows of the last phrase are remembered.
    """
    seen_phrase, seen, seen_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        phrase, doc = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        start, n = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        sure = np.asarray(batch.column(4).is_null())
        yield pa.record_batch([pa.array(doc[sure]), pa.array(start[sure]), pa.array(n[sure])], ["doc", "start", "n"])
        window = np.frombuffer(b"".join(batch.column(4).drop_null().to_pylist()), np.uint64)
        phrase, doc, start, n = phrase[~sure], doc[~sure], start[~sure], n[~sure]
        if not len(phrase):
            continue
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        if seen_phrase != phrase[0]:
            seen, seen_doc = seen[:0], seen_doc[:0]
        every, every_doc = np.concatenate([seen, window]), np.concatenate([seen_doc, doc[row]])
        _, first, group = np.unique(every, return_index=True, return_inverse=True)
        again = np.flatnonzero((every_doc > every_doc[first][group])[len(seen) :])
        if len(again):
            cut = np.ones(len(again), bool)
            cut[1:] = (again[1:] != again[:-1] + 1) | (row[again][1:] != row[again][:-1])
            at = np.flatnonzero(cut)
            begin = again[at]
            yield pa.record_batch(
                [
                    pa.array(doc[row[begin]]),
                    pa.array((start[row[begin]] + within[begin]).astype(np.int32)),
                    pa.array(np.diff(np.append(at, len(again))).astype(np.int32)),
                ],
                ["doc", "start", "n"],
            )
        last = np.concatenate([np.full(len(seen), phrase[0]), phrase[row]])[first] == phrase[-1]
        seen_phrase, seen, seen_doc = phrase[-1], every[first][last], every_doc[first][last]


def remove_repeated_passages(
    docs: DataFrame, n_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) with the words that are left, joined by one space.

    Windows are judged on the texts as given. A NULL, empty or short text has no
    window and loses nothing. Ids must be unique; other columns are not read.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_phrases(docs, n_words, id_col, text_col)
    parts = map_texts(docs, [id_col, text_col], _PARTS, lambda batch: pack_runs(window_runs(batch, n_words, hot), n))
    found = (
        parts.repartitionById(n, "part")
        .mapInArrow(unpack_runs, _RUNS)
        .sortWithinPartitions("phrase", "doc")
        .mapInArrow(repeats, "doc bigint, start int, n int")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(found, F.col("doc_id") == F.col("doc"), "left")
    columns = ["doc_id", "text", F.col("runs.start").alias("starts"), F.col("runs.n").alias("lengths")]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1))
        edges = np.zeros(len(words.doc) + 1, np.int64)
        for k, (starts, lengths) in enumerate(zip(batch.column(2), batch.column(3))):
            if starts.is_valid:
                begin = words.first[k] + starts.values.to_numpy()
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + lengths.values.to_numpy() + n_words - 1, -1)
        keep = np.cumsum(edges[:-1]) == 0
        counts = np.diff(words.first)
        left = np.bincount(words.doc[keep], minlength=len(counts))
        return pa.record_batch(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(counts - left, pa.int64()), join_words(words, keep)],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    return map_texts(joined, columns, "doc_id bigint, n_words bigint, n_removed bigint, kept string", cut)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without repeated passages."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Periodic runs: stretches of a text that repeat the same words at a fixed distance.

A word that stands only once in a segment repeats at no distance, so no run of
that segment holds it, and it splits the segment. The parts are split in turn by
what occurs once in them, until nothing is left to split. Natural prose mostly falls into parts too
short for a run. What survives is scanned for words equal at each lag.

Comparing at every lag word by word would take the square of a segment's length.
A run matches at its lag over at least one whole period, so it covers a point of a grid
about half as wide as the lag, and only the stretches that begin at grid points
are compared. Stretches of 1, 2, 4, ... words carry exact numbers, so the work is
in proportion to n log n, also for a text that is one long run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts
from ledgerlake.llm.words import join_words, split_words

#: A run has at least so many words, and at least two periods.
RUN_WORDS = 12

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeating_segments(word: np.ndarray, segment: np.ndarray, least: int = RUN_WORDS) -> np.ndarray:
    """Indexes of the words that are left when every word that occurs once in its segment has split it.

    `word` numbers the words from 0 and `segment` never falls. Parts of fewer
    than `least` words go. Only segments that the last round split are looked at again.
    """
    at, left, n_words = np.arange(len(word)), [], int(word.max(initial=0)) + 1
    while len(at):
        _, group, counts = np.unique(segment * n_words + word[at], return_inverse=True, return_counts=True)
        single = counts[group] == 1
        split = np.bincount(segment, single) > 0
        stable = ~split[segment]
        left.append(at[stable])
        keep = ~single & ~stable
        at, segment = at[keep], segment[keep]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
        segment = np.cumsum(begins) - 1
        long = np.bincount(segment)[segment] >= least if len(at) else np.zeros(0, bool)
        at, segment = at[long], np.unique(segment[long], return_inverse=True)[1]
    return np.sort(np.concatenate(left)) if left else at


def stretch_numbers(word: np.ndarray, longest: int) -> list[np.ndarray]:
    """For stretches of 1, 2, 4, ... up to `longest` words, a number for each start, equal for equal stretches."""
    levels, size = [word.astype(np.int32)], 1
    while 2 * size <= min(longest, len(word)):
        last = levels[-1].astype(np.int64)
        pairs = (last[:-size] << 32) | last[size:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return levels


def lag_scan(word: np.ndarray, longest: int, least: int = RUN_WORDS) -> np.ndarray:
    """(start, length, period) of every maximal run in a sequence of numbered words, by start and period.

    `longest` bounds the length of a run.
    """
    found = [np.zeros((0, 3), np.int64)]
    levels = stretch_numbers(word, max(1, longest // 4))
    for level, numbers in enumerate(levels):
        size = 1 << level
        lags = np.arange(2 * size if level else 1, 4 * size)
        # Grid points against the stretches at all lags of this level.
        padded = np.append(numbers, np.full(4 * size, -1, np.int32))
        grid = np.arange(0, len(numbers), size)
        later = sliding_window_view(padded, len(lags))[lags[0] :: size][: len(grid)]
        point, lag = np.nonzero(later == numbers[grid][:, None])
        order = np.lexsort((point, lag))
        start, lag = grid[point[order]], lags[lag[order]]
        if not len(start):
            continue
        # Matching neighbours at one lag are parts of the same stretch.
        new = np.ones(len(start), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + size)
        last = np.append(np.flatnonzero(new)[1:], len(start)) - 1
        start, end, lag = start[new], start[last] + size, lag[new]
        for below in range(level - 1, -1, -1):
            own, step = levels[below], 1 << below
            more = np.flatnonzero(start >= step)
            more = more[own[start[more] - step] == own[start[more] - step + lag[more]]]
            start[more] -= step
            more = np.flatnonzero(end + lag < len(own))
            more = more[own[end[more]] == own[end[more] + lag[more]]]
            end[more] += step
        length = end - start + lag
        run = (length >= 2 * lag) & (length >= least)
        found.append(np.stack([start, length, lag], axis=1)[run])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(word: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of a sequence of hashed words that belong to one document after another."""
    word = np.unique(word, return_inverse=True)[1]
    at = repeating_segments(word, doc)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # A word of its own stands between segments, so that no stretch spans two of them.
    begins = np.append(True, (np.diff(at) != 1) | (np.diff(doc[at]) != 0))
    place = np.arange(len(at)) + np.cumsum(begins)
    joined = np.arange(len(at) + np.count_nonzero(begins)) + len(word)
    joined[place] = word[at]
    joined = np.unique(joined, return_inverse=True)[1]
    runs = lag_scan(joined, int(np.bincount(np.cumsum(begins)).max()))
    back = np.zeros(len(joined), np.int64)
    back[place] = at
    runs[:, 0] = back[runs[:, 0]]
    return runs


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): the runs of every whole text, and its words without their repetitions.

    A run is a stretch of at least RUN_WORDS words and two periods in which words one
    smallest period apart are identical, and which no neighbouring word continues.
    `start` counts words from 0. `collapsed` joins the words that no run repeats
    by one space: of each run its first period stays. A text without words, or NULL, has no runs and
    an empty rest. Repeated rows give repeated results; other columns of `docs` are not read.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1))
        runs = find_runs(words.hash, words.doc)
        edges = np.zeros(len(words.doc) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        doc = words.doc[runs[:, 0]]
        runs[:, 0] -= words.first[doc]
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(batch)))]).astype(np.int32)
        columns = [pa.array(column) for column in runs.T.copy()]
        return pa.record_batch(
            [
                batch.column(0),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                join_words(words, np.cumsum(edges[:-1]) == 0),
            ],
            ["doc_id", "runs", "collapsed"],
        )

    return map_texts(docs, [id_col, text_col], f"doc_id bigint, runs {_RUNS}, collapsed string", work)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (the first of equals) and digests of all runs and of the rest."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Line-first cleaning: remove bad lines, then reject documents that lose too much of their text.

Every line is judged by itself: whether it ends like a sentence, whether it is
navigation, boilerplate, shouting or symbol noise, and whether it repeats an
earlier line. A document goes when few of its words are left, when it is very
short or when it mostly repeats its own three-word phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts, read_table
from ledgerlake.llm.words import Words, mixed, split_words, word_runs

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document is rejected when its bad lines hold more than this share of its words.
MAX_LOST_SHARE = 0.5
#: Lines of fewer words may end without punctuation, as headings do.
SENTENCE_WORDS = 8

SENTENCE_ENDS = tuple(".!?…:;\"'”»)。！？")
#: Symbols that prose hardly uses.
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of a menu.
SEPARATORS = (" | ", " » ", " > ", " / ", " · ", " • ")
SHOUTING = "!!"
#: Phrases of cookie notices, footers and menus.
BOILERPLATE = (
    "all rights reserved",
    "terms of service",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "click here",
    "sign up now",
    "subscribe to",
    "skip to content",
    "released under the",
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, n_kept_words bigint, cleaned string"
)


def bad_line(line: str, n_words: int) -> bool:
    """Whether a line of `n_words` words is navigation, boilerplate, noise or an unfinished sentence."""
    if n_words >= SENTENCE_WORDS and not line.rstrip().endswith(SENTENCE_ENDS):
        return True
    limit = 0.2 * n_words
    if sum(map(line.count, SYMBOLS)) > limit or line.count(SHOUTING) > limit:
        return True
    if sum(map(line.count, SEPARATORS)) > limit:
        return True
    lower = line.lower()
    return any(phrase in lower for phrase in BOILERPLATE)


def clean_text(text: str) -> tuple[str, int, int]:
    """(text without bad and repeated lines, its number of words, number of repeated lines)."""
    kept, seen, words_kept, repeats = [], set(), 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())  # bytes split at ASCII white space only, as words do elsewhere
        if not n:
            continue
        if line in seen:
            repeats += 1
            continue
        seen.add(line)
        if not bad_line(line, n):
            kept.append(line)
            words_kept += n
    return "\n".join(kept), words_kept, repeats


def repeated_words(text_words: Words) -> np.ndarray:
    """For each document, its words inside three-word windows that occur twice or more in it."""
    at, hashes = word_runs(text_words, 3)
    n_docs = len(text_words.first) - 1
    if not len(at):
        return np.zeros(n_docs, np.int64)
    doc = text_words.doc[at]
    keys = mixed(hashes ^ mixed(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(text_words.doc), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return np.bincount(text_words.doc[covered], minlength=n_docs)


def _running_total(words: Words, marked: np.ndarray) -> np.ndarray:
    """Number of marked bytes in all words before each word, and in all words."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return np.concatenate([[0], np.cumsum(total[words.end] - total[words.start])])


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch.column(1))
    counts = np.diff(words.first)
    # Bytes that begin a code point; white space is not part of any word.
    chars = _running_total(words, (words.data & 0xC0) != 0x80)
    symbols = _running_total(words, _IS_SYMBOL[words.data])
    cleaned = [clean_text(t or "") for t in batch.column(1).to_pylist()]
    return pa.record_batch(
        [
            batch.column(0),
            pa.array(counts, pa.int64()),
            pa.array(np.diff(chars[words.first]), pa.int64()),
            pa.array(np.diff(symbols[words.first]), pa.int64()),
            pa.array([c[2] for c in cleaned], pa.int64()),
            pa.array(repeated_words(words), pa.int64()),
            pa.array([c[1] for c in cleaned], pa.int64()),
            pa.array([c[0] for c in cleaned], pa.string()),
        ],
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "cleaned"],
    )


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    A NULL or empty text has no words and fails. Repeated rows give repeated
    results; other columns of `docs` are not read.
    """
    measured = map_texts(docs, [id_col, text_col], _SCHEMA, _measure)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    enough = F.col("n_kept_words") >= (1 - MAX_LOST_SHARE) * F.col("n_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def run_line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("cleaned")

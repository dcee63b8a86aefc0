"""Maximum-entropy language model over hashed features, with a softmax factored by word classes.

The probability of a word is that of its class after the words before it, times
the word's share of its class. A word's class comes from its last letters. The
class depends on hashed features: the word before, the two before, and each of
the two earlier ones with the words between skipped. Every task takes gradient
steps over its own documents and the tasks' weights are averaged. Word counts
cover the whole training text; only a bounded number of the most frequent
words is sent to the tasks, and the rest meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts, read_table, stored
from ledgerlake.llm.words import mixed, split_words, text_slices

CLASSES = 32
#: Rows of the weight table, shared by all features; one more holds what every word gets.
FEATURE_BITS = 15
FEATURE_ROWS = 1 << FEATURE_BITS
#: Words whose counts are sent to every task: 4 MB.
FREQUENT_WORDS = 1 << 18
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 20
STEP_TOKENS, LEARNING_RATE, ROUNDS = 1 << 15, 0.5, 1
#: Tokens scored together, few enough for the processor's cache.
SCORED_TOKENS = 1 << 12
#: Keeps the sum of all features' weights within the range of a 32-bit exponential.
MAX_WEIGHT = 15

_END = np.uint64(1)
_PARTS = 64


class Tokens(NamedTuple):
    """The words of some documents, each document closed by an end token."""

    hash: np.ndarray
    kind: np.ndarray  # class; the end token has class 0
    doc: np.ndarray
    place: np.ndarray  # in the document


def tokens_of(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    n_docs = len(words.first) - 1
    ends = words.first[1:] + np.arange(n_docs)
    is_word = np.ones(len(words.hash) + n_docs, bool)
    is_word[ends] = False
    hashes = np.full(len(is_word), _END)
    hashes[is_word] = words.hash
    kind = np.zeros(len(is_word), np.int64)
    if len(words.hash):
        last = words.data[words.end - 1].astype(np.uint64)
        before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
        kind[is_word] = 1 + (mixed(last << np.uint64(8) | before) % np.uint64(CLASSES - 1)).astype(np.int64)
    doc = np.repeat(np.arange(n_docs), np.diff(words.first) + 1)
    begin = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(hashes)) - np.repeat(begin, np.diff(words.first) + 1)
    return Tokens(hashes, kind, doc, place)


def features_of(tokens: Tokens) -> np.ndarray:
    """Rows of the weight table that speak for each token, one line for each feature."""

    def back(k: int) -> np.ndarray:
        """The token k places before, 0 before the text."""
        return np.where(tokens.place >= k, np.roll(tokens.hash, k), np.uint64(0))

    one, two, three = back(1), back(2), back(3)
    keys = (one + np.uint64(11), mixed(one) ^ two, two + np.uint64(22), three + np.uint64(33))
    return np.stack([mixed(k) >> np.uint64(64 - FEATURE_BITS) for k in keys]).astype(np.int64)


def class_scores(features: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(exponential of each class's score, their sum) for each token."""
    scores = weights.take(features[0], axis=0)
    scores += weights[-1]
    for feature in features[1:]:
        scores += weights.take(feature, axis=0)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(CLASSES, np.float32)


def take_steps(kind: np.ndarray, features: np.ndarray, weights: np.ndarray, squares: np.ndarray) -> None:
    """Gradient steps over some tokens in place; `squares` scales the step of each weight."""
    columns = np.arange(CLASSES)
    for at in range(0, len(kind), STEP_TOKENS):
        rows, right = features[:, at : at + STEP_TOKENS], kind[at : at + STEP_TOKENS]
        slope, total = class_scores(rows, weights)
        slope /= total[:, None]
        slope[np.arange(len(right)), right] -= 1
        flat = slope.ravel()
        sums = np.zeros(weights.size)
        for row in rows:
            sums += np.bincount((row[:, None] * CLASSES + columns).ravel(), flat, weights.size)
        sums = sums.reshape(weights.shape).astype(np.float32)
        sums[-1] = slope.sum(axis=0)
        squares += np.square(sums)
        weights -= LEARNING_RATE * sums / np.sqrt(squares)
        np.clip(weights, -MAX_WEIGHT, MAX_WEIGHT, out=weights)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, kind, n) for every distinct token hash of `docs` (one text column)."""

    def pack(found: pd.DataFrame) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(found, preserve_index=False)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kinds, counts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                tokens = tokens_of(part)
                new, at, n = np.unique(tokens.hash, return_index=True, return_counts=True)
                words, kinds = np.concatenate([words, new]), np.concatenate([kinds, tokens.kind[at].astype(np.int32)])
                counts = np.concatenate([counts, n])
                if len(words) > COUNTED_WORDS:
                    words, at, group = np.unique(words, return_index=True, return_inverse=True)
                    kinds, counts = kinds[at], np.bincount(group, counts).astype(np.int64)
                if len(words) > COUNTED_WORDS // 2:
                    yield pack(pd.DataFrame({"word": words.view(np.int64), "kind": kinds, "n": counts}))
                    words, kinds, counts = words[:0], kinds[:0], counts[:0]
        yield pack(pd.DataFrame({"word": words.view(np.int64), "kind": kinds, "n": counts}))

    found = docs.mapInArrow(work, "word bigint, kind int, n bigint")
    return found.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def train_classes(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the class model: tasks learn on their own documents, and their weights are averaged."""
    weights = np.zeros((FEATURE_ROWS + 1, CLASSES), np.float32)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, squares, seen = shared.value.copy(), np.ones_like(weights), 0
            for batch in batches:
                for _, part in text_slices(batch.column(0)):
                    tokens = tokens_of(part)
                    take_steps(tokens.kind, features_of(tokens), own, squares)
                    seen += len(tokens.kind)
            if seen:
                parts = [p.astype(np.float16).tobytes() for p in np.array_split(own, _PARTS)]
                yield pa.record_batch(
                    [pa.array(range(_PARTS), pa.int32()), pa.array([seen] * _PARTS, pa.int64()), pa.array(parts)],
                    ["part", "seen", "weights"],
                )

        def average(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, list] = {}
            for batch in rows:
                for part, seen, packed in zip(*(c.to_pylist() for c in batch.columns)):
                    total = totals.setdefault(part, [0, 0.0])
                    total[0] += seen
                    total[1] = total[1] + seen * np.frombuffer(packed, np.float16).astype(np.float64)
            yield pa.record_batch(
                [
                    pa.array(list(totals), pa.int32()),
                    pa.array([t[0] for t in totals.values()], pa.int64()),
                    pa.array([(t[1] / t[0]).astype(np.float16).tobytes() for t in totals.values()], pa.binary()),
                ],
                ["part", "seen", "weights"],
            )

        schema = "part int, seen bigint, weights binary"
        found = docs.mapInArrow(learn, schema).repartition(_PARTS, "part").mapInArrow(average, schema).collect()
        if found:  # one row for each part of the table
            parts = [np.frombuffer(r.weights, np.float16).reshape(-1, CLASSES) for r in sorted(found, key=lambda r: r.part)]
            weights = np.concatenate(parts).astype(np.float32)
    return weights


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model learned from `training`.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (word counts alone)
    and score. A NULL text counts as empty: only its end is scored. Without
    training text every word is unknown. Ids must be unique; other columns
    are not read.
    """
    texts = training.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    sizes = counts.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()
    in_class = np.ones(CLASSES)  # tokens, distinct words and one place for all unknown words
    for row in sizes:
        in_class[row.kind] += row.tokens + row.words
    train_tokens, distinct = sum(r.tokens for r in sizes), sum(r.words for r in sizes)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    known = frequent.select("word", "n").toArrow()
    hashes = known["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(
        (hashes[order], known["n"].to_numpy().astype(np.int64)[order], train_classes(texts), np.log10(in_class))
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        frequent, counts, weights, in_class = shared.value
        tokens, n = tokens_of(batch.column(1)), batch.num_rows
        at = np.minimum(np.searchsorted(frequent, tokens.hash), max(0, len(frequent) - 1))
        hit = frequent[at] == tokens.hash if len(frequent) else np.zeros(len(at), bool)
        value = np.zeros(len(at))
        value[hit] = np.log10(counts[at[hit]] + 1.0)
        kinds, features = -in_class[tokens.kind], features_of(tokens)
        for k in range(0, len(at), SCORED_TOKENS):
            part = slice(k, k + SCORED_TOKENS)
            scores, total = class_scores(features[:, part], weights)
            kinds[part] += np.log10(scores[np.arange(len(total)), tokens.kind[part]] / total)
        ends = np.concatenate([[0], np.cumsum(np.bincount(tokens.doc[~hit], minlength=n))])
        return pa.record_batch(
            [
                batch.column(0),
                pa.array(np.bincount(tokens.doc, minlength=n), pa.int64()),
                pa.array(np.bincount(tokens.doc[hit], minlength=n), pa.int64()),
                pa.array(np.bincount(tokens.doc, value, n)),
                pa.array(np.bincount(tokens.doc, kinds, n)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.hash[~hit].view(np.int64))),
            ],
            ["doc_id", "n_tokens", "n_frequent", "counted", "classes", "rare"],
        )

    schema = "doc_id bigint, n_tokens bigint, n_frequent bigint, counted double, classes double, rare array<bigint>"
    scored = stored(map_texts(docs, [id_col, text_col], schema, work), "scored")
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (counted + F.col("classes")).alias("score"),
    )


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model and word-count scores of every document; a seventh, by a hash of the id, is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

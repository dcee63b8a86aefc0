"""Language identification by piece probabilities summed over all segmentations.

Each language has a probability for every letter piece of a fixed public
vocabulary. The probability of a word is the sum, over all ways to cut it into
pieces, of the product of their probabilities; a forward pass over the word
finds it. Expectation maximisation on labelled text learns the probabilities:
a backward pass gives the expected count of each piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts, piece_model_path, read_table

UNDECIDED = "und"
#: About so many labelled documents of each language are used for learning.
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 3
#: Words of up to so many letters are scored many at a time and remembered.
SHORT_WORD = 24
REMEMBERED_WORDS = 1 << 19
LETTERS = regex.compile(r"\p{L}+")

_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(44)


class LetterPieces:
    """The vocabulary's pieces of lower-case letters, found in many words at a time by their hashes."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        self.pieces = sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(_START)))
        self.longest = max(map(len, self.pieces))
        hashes = np.array([self._hash(p) for p in self.pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        #: Which leading bits of a hash occur at all.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> _SHIFT] = True
        self.numbers = {p: i for i, p in enumerate(self.pieces)}
        #: Piece number of letters outside the vocabulary.
        self.other = len(self.pieces)

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_BASE) + ord(c) + 1) % 2**64
        return value

    def lattice(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words with a piece there, their pieces) for spans of words of equal length, by end."""
        letters = words.view(np.uint32).reshape(len(words), -1).astype(np.uint64) + np.uint64(1)
        values = np.zeros((letters.shape[1], len(words)), np.uint64)
        for end in range(1, letters.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                value = values[start]
                value *= _BASE
                value += letters[:, end - 1]
                hit = np.flatnonzero(self.maybe[value >> _SHIFT])
                at = np.searchsorted(self.hashes, value[hit])
                at[at == len(self.hashes)] = 0
                real = self.hashes[at] == value[hit]
                hit, piece = hit[real], self.order[at[real]]
                if end == start + 1 and len(hit) < len(words):
                    known = np.full(len(words), self.other)
                    known[hit] = piece
                    hit, piece = np.arange(len(words)), known
                yield start, end, hit, piece


@lru_cache(2)
def letter_pieces(model_path: str) -> LetterPieces:
    return LetterPieces(model_path)


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return LETTERS.findall((text or "").lower())


def short_parts(words: list[str]) -> list[str]:
    """Words with those over SHORT_WORD letters cut in parts."""
    if not words or max(map(len, words)) <= SHORT_WORD:
        return words
    return [w[k : k + SHORT_WORD] for w in words for k in range(0, len(w), SHORT_WORD)]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, marked words) of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.array([_START + words[i] for i in at], f"<U{n + 1}")


def log_likelihoods(words: list[str], pieces: LetterPieces, probs: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability in each language; `probs` has a row for each piece."""
    out = np.zeros((len(words), probs.shape[1]))
    for at, same in by_length(words):
        forward = np.zeros((same.dtype.itemsize // 4 + 1, len(at), probs.shape[1]))
        forward[0] = 1
        for start, end, hit, piece in pieces.lattice(same):
            forward[end, hit] += forward[start, hit] * probs[piece]
        out[at] = np.log(forward[-1])
    return out


def log_likelihood(word: str, pieces: LetterPieces, probs: np.ndarray) -> np.ndarray:
    """The same for one word of any length: sums are rescaled before they get too small to hold."""
    marked, reach = _START + word, pieces.longest
    forward = np.zeros((len(marked) + 1, probs.shape[1]))
    forward[0] = 1
    scale = np.zeros(probs.shape[1])
    for end in range(1, len(marked) + 1):
        starts, found = [end - 1], [pieces.numbers.get(marked[end - 1], pieces.other)]
        for start in range(max(0, end - reach), end - 1):
            piece = pieces.numbers.get(marked[start:end])
            if piece is not None:
                starts.append(start)
                found.append(piece)
        forward[end] = (forward[starts] * probs[found]).sum(axis=0)
        if end % SHORT_WORD == 0:
            recent = forward[max(0, end - reach) : end + 1]
            most = recent.max(axis=0)
            recent /= most
            scale += np.log(most)
    return np.log(forward[-1]) + scale


def expected_counts(
    words: list[str], lang: np.ndarray, weight: np.ndarray, pieces: LetterPieces, probs: np.ndarray
) -> np.ndarray:
    """Expected uses of each piece, one column a language, in words that occur `weight` times in `lang`."""
    counts = np.zeros(probs.shape)
    for at, same in by_length(words):
        own, n = lang[at], same.dtype.itemsize // 4
        forward, backward = np.zeros((2, n + 1, len(at)))
        forward[0] = backward[n] = 1
        spans = []
        for start, end, hit, piece in pieces.lattice(same):
            spans.append((start, end, hit, piece, probs[piece, own[hit]]))
            forward[end, hit] += forward[start, hit] * spans[-1][-1]
        for start, end, hit, _, p in sorted(spans, key=lambda s: -s[0]):
            backward[start, hit] += backward[end, hit] * p
        scale = weight[at] / forward[n]
        for start, end, hit, piece, p in spans:
            uses = forward[start, hit] * backward[end, hit] * p * scale[hit]
            np.add.at(counts, (piece, own[hit]), uses)
    return counts


def labelled_sample(docs: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label at most, chosen by a hash of the id."""
    sizes = docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col(label) == row[0], min(1.0, per_label / row["count"])).otherwise(share)
    return docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < share * (1 << 20))


def learn_languages(
    docs: DataFrame,
    model_path: str | None = None,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> tuple[list[str], np.ndarray]:
    """(languages, probability of each piece in each) from a bounded sample of labelled documents.

    Long runs of letters, as in scripts without spaces, are learned from in parts;
    scoring takes them whole.  Rows with a NULL language or text teach nothing. Without any labelled text
    there are no languages, and every text stays undecided.
    """
    path = piece_model_path(model_path)
    sample = labelled_sample(docs, lang_col, id_col, per_language)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := short_parts(letter_words(text)):
                    yield pa.record_batch([pa.array([lang] * len(words)), pa.array(words)], ["lang", "word"])

    words = (
        sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(words_of, "lang string, word string")
        .groupBy("lang", "word")
        .count()
        .persist()
    )
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    pieces = letter_pieces(path)
    probs = np.full((len(pieces.pieces) + 1, len(languages)), 1 / (len(pieces.pieces) + 1))
    for _ in range(ROUNDS if languages else 0):

        def count(batches: Iterator[pa.RecordBatch], probs: np.ndarray = probs) -> Iterator[pa.RecordBatch]:
            own, total = letter_pieces(path), np.zeros_like(probs)
            for batch in batches:
                lang = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
                total += expected_counts(batch.column(1).to_pylist(), lang, batch.column(2).to_numpy(), own, probs)
            piece, lang = np.nonzero(total)
            yield pa.record_batch(
                [pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])],
                ["piece", "lang", "uses"],
            )

        found = words.mapInArrow(count, "piece int, lang int, uses double").groupBy("piece", "lang").sum("uses")
        uses = np.full_like(probs, 0.05)
        for piece, lang, n in found.collect():  # a row for each piece and language at most
            uses[piece, lang] += n
        probs = uses / uses.sum(axis=0)
    words.unpersist()
    return languages, probs


class WordScores:
    """Log probabilities of words; remembers those of short words, up to a number of them."""

    def __init__(self, pieces: LetterPieces, probs: np.ndarray):
        self.pieces, self.probs = pieces, probs
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, probs.shape[1]), np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """One row of log probabilities for each word."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(lengths > SHORT_WORD)
        short = [w for w in words if len(w) <= SHORT_WORD] if len(long) else words
        new = list(set(short).difference(self.rows))
        if new:
            self.table = np.concatenate([self.table, log_likelihoods(new, self.pieces, self.probs).astype(np.float32)])
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        known = self.table[np.fromiter(map(self.rows.__getitem__, short), np.int64, len(short))]
        if not len(long):
            return known
        out = np.empty((len(words), self.probs.shape[1]))
        out[lengths <= SHORT_WORD] = known
        for i in long:
            out[i] = log_likelihood(words[i], self.pieces, self.probs)
        return out


def predict_languages(
    docs: DataFrame,
    languages: list[str],
    probs: np.ndarray,
    model_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The likeliest language of every text and its share of the total probability.

    A text that is NULL or has no letter is undecided, with score 0. Repeated
    rows give repeated results; of equally likely languages the first by name wins.
    """
    path = piece_model_path(model_path)
    shared = docs.sparkSession.sparkContext.broadcast(probs)
    memory: list[WordScores] = []  # filled in the worker

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not memory:
            memory.append(WordScores(letter_pieces(path), shared.value))
        words = [letter_words(t) for t in batch.column(1).to_pylist()]
        counts = np.array([len(w) for w in words])
        best, score = [UNDECIDED] * len(words), np.zeros(len(words))
        filled = np.flatnonzero(counts)
        if languages and len(filled):
            scores = memory[0].of([w for own in words for w in own])
            starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
            total = np.add.reduceat(scores.astype(np.float64), starts)
            total = np.exp(total - total.max(axis=1, keepdims=True))
            total /= total.sum(axis=1, keepdims=True)
            score[filled] = total.max(axis=1)
            for i, k in zip(filled, total.argmax(axis=1)):
                best[i] = languages[k]
        return pa.record_batch([batch.column(0), pa.array(best), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_texts(docs, [id_col, text_col], "doc_id bigint, lang_pred string, score double", work)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages, probs = learn_languages(docs.where(~held_out))
    found = predict_languages(docs, languages, probs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

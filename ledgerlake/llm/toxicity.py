"""Toxicity scores that see through disguised words.

Writers hide insults by digits and signs for letters, stretched letters and
letters set apart. Reading such a word is decoding a noisy channel: every
character may stand for some letters, a language model of letters says which
reading is likely, and the Viterbi algorithm finds the best one. A logistic
model over telling words, learned from labelled documents, scores the restored
text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import labelled_sample
from ledgerlake.llm.tables import map_texts, read_table

#: About so many labelled documents of each class are used for learning.
SAMPLE_PER_CLASS = 6000
#: Standard deviations by which a telling word's toxic documents differ from chance, and the documents it must occur in.
TELLING, LEXICON_DOCS = 3.0, 3
#: Longer tokens are no words, where a run of one character counts once.
MAX_WORD = 40
#: Distinct words that a task counts before it passes on their letters.
COUNTED_WORDS = 1 << 18
REMEMBERED_WORDS = 1 << 18

#: Letters that a digit or sign may stand for.
DISGUISES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_ODD = re.compile(r"[^\W_]*[^\W\d_][^\W_]*(?:[\W_]+[^\W_]+)+|.*\d|.*(.)\1\1")
_STRETCHED, _RUN = re.compile(r"(.)\1{3,}"), re.compile(r"(.)\1+")
_LETTER = rf"(?:[^\W_]|[{re.escape(''.join(c for c in DISGUISES if not c.isalnum()))}])"
#: Three letters or more, each set apart by spaces or a sign.
_SPACED = re.compile(rf"(?<![^\s\"'(]){_LETTER}(?:(?:\s{{1,3}}|[.*_-]){_LETTER}){{2,}}(?![^\W_])")
#: Log probability that a writer cuts a word in two.
CUT = -3.0
#: Signs that, like spaces, set letters apart, and the readings of such letters that are followed at a time.
GAPS, READINGS = ".*_-", 64


def letter_triples(words: Counter[str]) -> Counter[str]:
    """Counts of three letters in a row, with two marks before each word and one after it."""
    triples = Counter()
    for word, n in words.items():
        padded = f"^^{word}$"
        for k in range(2, len(padded)):
            triples[padded[k - 2 : k + 1]] += n
    return triples


class LetterModel:
    """Log probabilities of a letter after two others and of whole words, from counted words."""

    def __init__(self, words: Counter[str], triples: Counter[str] | None = None):
        """A model of `words`, with the letters of a larger text where its `triples` are given."""
        triples = triples or letter_triples(words)
        pairs, letters = Counter(), Counter()
        for triple, n in triples.items():
            pairs[triple[:2]] += n
            letters[triple[2]] += n
        n_words = sum(words.values())
        self.words = {w: math.log(0.9 * n / n_words) for w, n in words.items()}
        total = sum(letters.values()) + 1
        self.single = {c: 0.1 * n / total for c, n in letters.items()}
        self.triples = {t: 0.9 * n / pairs[t[:2]] for t, n in triples.items()}

    def log_prob(self, context: str, letter: str) -> float:
        return math.log(self.triples.get(context + letter, 0.0) + self.single.get(letter, 0.0) + 1e-9)

    def word_score(self, word: str, letters: float) -> float:
        """Log probability of a whole word, known or not, whose letters have the log probability `letters`."""
        spelled = math.log(0.1) + letters + self.log_prob(f"^^{word}"[-2:], "$")
        return max(spelled, self.words.get(word, spelled))


def readings(run: str) -> dict[str, float]:
    """Letters that a run of one character may stand for, and the log probability of each choice.

    A run gives one or two letters; signs between letters may give none.
    """
    c, n = run[0], len(run)
    options = {"": -4.0 if c in DISGUISES else -2.0} if not c.isalnum() else {}
    for letter in DISGUISES.get(c, c if c.isalpha() else ""):
        cost = 0.0 if letter == c else -1.0
        options[letter] = cost - (1.5 if n == 2 else 0)
        if n > 1:
            options[2 * letter] = cost - (0.5 if n > 2 else 0)
    return options or {c: -2.0}


def restore(token: str, model: LetterModel) -> str:
    """The likeliest word behind a lower-case token."""
    states = {"^^": (0.0, "")}
    for run in re.finditer(r"(.)\1*", token):
        options = readings(run[0])
        new: dict[str, tuple[float, str]] = {}
        for context, (score, word) in states.items():
            for letters, cost in options.items():
                after, total = context, score + cost
                for letter in letters:
                    total += model.log_prob(after, letter)
                    after = after[1] + letter
                if after not in new or total > new[after][0]:
                    new[after] = total, word + letters
        states = new
    return max((score + model.log_prob(context, "$"), word) for context, (score, word) in states.items())[1]


def read_words(text: str, model: LetterModel, joined: float = 0.0) -> list[str]:
    """The likeliest words behind lower-case text in which a gap ends a word or, at the cost `joined`, means nothing."""
    # By the word begun: score of all before it, score of its letters, and the words before, last first.
    states: dict[str, tuple[float, float, tuple]] = {"": (0.0, 0.0, ())}
    for run in re.finditer(r"(.)\1*", f"{text} ", re.DOTALL):
        last = run.end() > len(text)
        gap = run[1].isspace() or run[1] in GAPS
        new: dict[str, tuple[float, float, tuple]] = {}
        for word, (before, own, done) in states.items():
            if gap and word:
                ended = before + model.word_score(word, own), 0.0, (word, done)
                if "" not in new or ended[0] > sum(new[""][:2]):
                    new[""] = ended
            if last:
                continue
            for letters, cost in ({"": joined} if gap else readings(run[0])).items():
                if not letters and run[1] in DISGUISES:
                    continue  # a sign that is set apart stands for a letter
                longer, total = word, own
                for letter in letters:
                    total += model.log_prob(f"^^{longer}"[-2:], letter)
                    longer += letter
                if longer not in new or before + cost + total > sum(new[longer][:2]):
                    new[longer] = before + cost, total, done
        states = new
        if len(new) > READINGS:
            states = dict(nlargest(READINGS, new.items(), key=lambda item: item[1][0] + item[1][1]))
    words, done = [], states[""][2] if "" in states else ()
    while done:
        word, done = done
        words.append(word)
    return words[::-1]


def words_of(text: str | None, model: LetterModel | None = None) -> set[str]:
    """Distinct lower-case tokens, and those that letters set apart make up: one word, or as many as `model` reads."""
    text = (text or "").lower()
    found = set(text.split())
    for match in _SPACED.finditer(text):
        if any(map(str.isalpha, match[0])):
            found.update(read_words(match[0], model) if model else [re.sub(r"[\W_]", "", match[0])])
    return found


def cut_words(text: str | None, telling: Container[str], model: LetterModel) -> set[str]:
    """Telling words that a space cuts in two, where one word is likelier than two."""
    tokens = (text or "").lower().split()
    pairs = {(a, b) for a, b in zip(tokens, tokens[1:]) if a + b in telling or not b[-1].isalnum() and _EDGE.sub("", a + b) in telling}
    return {w for a, b in pairs for w in read_words(_EDGE.sub("", f"{a} {b}"), model, CUT) if w in telling}


def plain_word(token: str, model: LetterModel | None) -> str:
    """A token without signs at its edges, restored where it looks disguised."""
    if len(token) > MAX_WORD:
        token = _STRETCHED.sub(r"\1\1\1", token)
        if len(_RUN.sub(r"\1", token)) > MAX_WORD:
            return _EDGE.sub("", token)
    word = _EDGE.sub("", token)
    if model and len(word) > 2 and not word.isdigit() and (not word.isalpha() or _ODD.match(word)):
        whole = token.strip(".,;:?\"'()[]{}<>#%&*~^")
        return restore(whole if whole[:1] in DISGUISES else word, model)
    return word


@dataclass
class ToxicityModel:
    """Weights of telling words, and the letter model that restores disguised ones."""

    letters: LetterModel
    weights: dict[str, float]
    bias: float


def count_letters(docs: DataFrame, text_col: str = "text") -> Counter[str]:
    """Counts of three letters in a row over all words of all documents; there are few different ones."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def triples() -> pa.RecordBatch:
            plain = Counter()
            for token, n in words.items():
                word = _EDGE.sub("", token)
                if word.isalpha() and len(word) <= MAX_WORD:
                    plain[word] += n
            found = letter_triples(plain)
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["triple", "n"])

        words = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update((text or "").lower().split())
                if len(words) > COUNTED_WORDS:
                    yield triples()
                    words.clear()
        yield triples()

    counts = docs.select(text_col).mapInArrow(work, "triple string, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    return Counter({r.triple: r.n for r in counts.collect()})


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """A model from a bounded sample of labelled documents.

    Rows with a NULL label teach nothing. With no example of one class the model
    scores every text alike, at the share of toxic examples.
    """
    marks = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("mark"))
    sample = labelled_sample(marks, "mark", id_col, SAMPLE_PER_CLASS)
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select("mark", text_col).persist()

    def count(batches: Iterator[pa.RecordBatch], model: LetterModel | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, seen = Counter(), Counter()
            for mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {plain_word(w, model) for w in words_of(text)}
                seen.update(words)
                if mark:
                    toxic.update(words)
            words = list(seen)
            yield pa.record_batch(
                [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()), pa.array([seen[w] for w in words], pa.int64())],
                ["word", "toxic", "docs"],
            )

    counts = rows.mapInArrow(count, "word string, toxic bigint, docs bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    ).persist()
    known = counts.where((F.length("word") > 0) & (F.col("docs") >= LEXICON_DOCS)).collect()  # of the bounded sample
    letters = LetterModel(Counter({r.word: r.docs for r in known if r.word.isalpha()}), count_letters(docs, text_col))
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("mark"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel(letters, {}, math.log((n_toxic + 0.01) / (n - n_toxic + 0.02)))
    share = n_toxic / n
    telling = sorted(
        r.word
        for r in known
        if len(r.word) > 1 and abs(r.toxic - share * r.docs) >= TELLING * math.sqrt(share * (1 - share) * r.docs + 2)
    )
    lexicon = {word: k for k, word in enumerate(telling)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                sorted({lexicon[p] for w in words_of(t, letters) | cut_words(t, lexicon, letters) if (p := plain_word(w, letters)) in lexicon})
                for t in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["mark", "words"])

    examples = rows.mapInArrow(features, "mark int, words array<int>").collect()  # the bounded sample
    rows.unpersist()
    counts.unpersist()
    found = [[*e.words, len(lexicon)] for e in examples]  # the last weight is everyone's
    weights = _logistic(found, np.array([e.mark for e in examples], float), len(lexicon) + 1)
    return ToxicityModel(letters, {w: float(weights[k]) for w, k in lexicon.items()}, float(weights[-1]))


def _logistic(found: list[list[int]], y: np.ndarray, n: int, decay: float = 1e-4, steps: int = 400) -> np.ndarray:
    """`n` weights of a logistic regression by accelerated gradient steps, from the features that each example has."""
    row, column = np.repeat(np.arange(len(y)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
    w = before = np.zeros(n)
    rate = 4 / (len(row) / len(y) + 1)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - before)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[column], len(y)), -30, 30)))
        before, w = w, ahead - rate * (np.bincount(column, (p - y)[row], n) / len(y) + decay * ahead)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) with the probability that a text is toxic.

    A NULL or empty text gets the model's score for no telling word. Repeated
    rows give repeated results; other columns of `docs` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    memory = []  # filled in the worker

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not memory:
            own = shared.value
            memory.append(lru_cache(REMEMBERED_WORDS)(lambda w: p if (p := plain_word(w, own.letters)) in own.weights else None))
        telling, weights = memory[0], defaultdict(float, shared.value.weights)
        totals = []
        for text in batch.column(1).to_pylist():
            found = set(map(telling, words_of(text, shared.value.letters)))
            found |= cut_words(text, shared.value.weights, shared.value.letters)
            found.discard(None)
            totals.append(shared.value.bias + sum(weights[w] for w in sorted(found)))
        scores = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
        return pa.record_batch([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return map_texts(docs, [id_col, text_col], "doc_id bigint, score double", work)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a hash of the id, is held out of learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

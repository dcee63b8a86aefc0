"""Sums over segmentations against all ways to cut a word, and odd texts through a trained model."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm import language_id
from ledgerlake.llm.tables import piece_model_path


@pytest.fixture(scope="module")
def pieces():
    return language_id.letter_pieces(piece_model_path())


@pytest.fixture(scope="module")
def probs(pieces):
    drawn = np.random.default_rng(7).random((len(pieces.pieces) + 1, 3))
    return drawn / drawn.sum(axis=0)


def every_cut(marked, pieces, probs):
    """Probability of a marked word as the sum over each way to cut it, one after the other."""
    if not marked:
        return np.ones(probs.shape[1])
    total = np.zeros(probs.shape[1])
    for end in range(1, len(marked) + 1):
        number = pieces.numbers.get(marked[:end], pieces.other if end == 1 else None)
        if number is not None:
            total += probs[number] * every_cut(marked[end:], pieces, probs)
    return total


def test_sum_over_all_segmentations(pieces, probs):
    words = ["a", "house", "maisons", "größe", "дом", "language"]
    wanted = np.log([every_cut("▁" + w, pieces, probs) for w in words])
    assert np.allclose(language_id.log_likelihoods(words, pieces, probs), wanted)
    assert np.allclose([language_id.log_likelihood(w, pieces, probs) for w in words], wanted)


def test_long_runs_of_letters_are_summed_whole(pieces, probs):
    word = "donaudampfschifffahrtsgesellschaft日本" * 5
    log_sums = np.full((len(word) + 2, 3), -np.inf)
    log_sums[0] = 0
    marked = "▁" + word
    for end in range(1, len(marked) + 1):
        for start in range(max(0, end - pieces.longest), end):
            number = pieces.numbers.get(marked[start:end], pieces.other if end == start + 1 else None)
            if number is not None:
                log_sums[end] = np.logaddexp(log_sums[end], log_sums[start] + np.log(probs[number]))
    scores = language_id.WordScores(pieces, probs)
    found = scores.of(["house", word, "a"])
    assert np.allclose(found[1], log_sums[-1])
    assert np.allclose(found[[0, 2]], language_id.log_likelihoods(["house", "a"], pieces, probs))
    assert len(scores.rows) == 2 and np.isfinite(language_id.log_likelihood("x" * 5000, pieces, probs)).all()


def test_letters_only():
    assert language_id.letter_words("½ ² ① 12_a É3b") == ["a", "é", "b"]
    assert language_id.letter_words(None) == []


def test_odd_texts_through_a_trained_model(spark):
    known = {"en": "the house is near the river and the bridge", "es": "la casa está cerca del río y del puente"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(known.items())] + [(2, None, "en"), (3, "text", None)]
    languages, probs = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert languages == ["en", "es"]
    texts = [known["en"], known["es"], None, "", "½ 12 ①", "theriverandthehouse" * 40, known["es"]]
    docs = spark.createDataFrame([(min(i, 5), t, i) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = sorted(tuple(r) for r in language_id.predict_languages(docs, languages, probs).collect())
    assert [(i, lang) for i, lang, _ in found] == [(0, "en"), (1, "es"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (5, "es")]
    assert all((s == 0) if lang == "und" else 0.5 < s <= 1 for _, lang, s in found)
    nothing = language_id.learn_languages(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, *nothing).collect()} == {"und"}

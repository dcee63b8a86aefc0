"""Corpus operators against plain Python on small tables, with odd rows made up for the tests."""

from __future__ import annotations

import os
import re
import string
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import (
    language_id,
    language_model,
    line_cleaning,
    mixing,
    near_duplicates,
    pii,
    repeated_passages,
    sentencepiece_codec,
    topk_search,
    toxicity,
)
from ledgerlake.llm.words import WORD_PATTERN, split_words, word_runs

COMMON = " ".join(f"shared{k}" for k in range(40))
#: Made-up texts: NULL, empty, blank, tiny, repeated, long and oddly encoded ones.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Same text here.",
    "same TEXT here.",
    f"alpha {COMMON} omega",
    f"{COMMON} beta gamma",
    f"{COMMON} beta gamma delta",
    "日本語のテキスト🎉 ▁ a\x00b\r\n  two  spaces ",
    "x" * 3000,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", f"src{k % 2}", 7) for k, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    # Names that operators use inside must not clash with a table's own columns.
    return df.withColumns({c: F.lit(1) for c in ("doc", "size", "band", "word", "n", "ids", "id", "kind", "value")})


def plain_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def test_codec_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepiece_codec.encode_texts(docs).collect():
        wanted = model.encode(TEXTS[row.doc_id] or "") + [model.eos_id()]
        assert row.ids == wanted and row.decoded == model.decode(wanted)


def test_repeated_passages(docs):
    first: dict[tuple, int] = {}
    words = [plain_words(t) for t in TEXTS]
    for doc, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), doc)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        kept = [w for j, w in enumerate(own) if j not in gone]
        assert (row.n_words, row.n_removed, row.kept) == (len(own), len(gone), " ".join(kept))


def test_distinct_windows_of_one_phrase():
    # So many that pairs of them share half the bits of their hashes.
    text = [f"w{k}" for k in range(100_000)]
    found = split_words(pa.array([" ".join(text)]))
    at, hashes = word_runs(found, repeated_passages.PHRASE_WORDS)
    k = int(at[np.argmin(hashes)])
    phrase = " ".join(text[k : k + repeated_passages.PHRASE_WORDS])
    texts = pa.array([f"{phrase} {n} b c d e f g h i" for n in range(300_000)])
    batch = pa.record_batch([pa.array(range(len(texts))), texts], ["doc_id", "text"])

    def removed(hot):
        parts = [batch.slice(at, 50_000) for at in range(0, len(texts), 50_000)]
        runs = pa.Table.from_batches([repeated_passages.window_runs(part, 13, *hot) for part in parts])
        rows = runs.sort_by([("phrase", "ascending"), ("doc", "ascending")]).combine_chunks()
        return runs, sum(found.num_rows for found in repeated_passages.repeats(iter(rows.to_batches(10_000))))

    runs, n = removed([])
    assert n == 0 and len(runs["phrase"].unique()) < 1000
    runs, n = removed([np.sort(hashes)[:1]])
    assert n == 0 and len(runs["phrase"].unique()) > 299_000


def test_hot_phrases(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    monkeypatch.setattr(repeated_passages, "HOT_WINDOWS", 2)
    assert len(repeated_passages.hot_phrases(docs, 13, "doc_id", "text"))
    test_repeated_passages(docs)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, n_words=2).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 1) and found[3] == (1, 3)
    assert found[4][1] == found[5][1] == 4
    assert {found[k][1] for k in (6, 7, 8)} == {6}
    assert found[11] == (1, 11)


def test_near_duplicates_linked_through_a_chain(spark):
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join([f"new{j}" for j in range(8 * k)] + base[8 * k :]) for k in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(df).collect()} == {0}


def test_every_pair_of_a_large_bucket_is_compared(spark, monkeypatch):
    """Edited copies of one text, similar to some others or to none, over several small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    rng = np.random.default_rng(3)
    texts = []
    for k in range(150):
        words = [f"w{j}" for j in range(100)]
        for at in rng.integers(0, 100, k % 15):
            words[at] = f"new{rng.integers(40)}"
        texts.append(" ".join(words))
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 10 < len(set(component)) < 140
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df, n_words=2).collect()}
    assert found == dict(enumerate(component))


def test_block_links_join_components_once():
    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 1, 2, 50, 51, 90)]
    links = near_duplicates.block_links(np.arange(6), np.array([0, 0, 2, 3, 4, 5]), sets, 80)
    assert len(links) == 2 and {frozenset(link) for link in links} >= {frozenset((3, 4))}


def test_line_cleaning(docs):
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert rows[0].n_words == 0 and not rows[0].kept
    assert rows[11].n_words == rows[11].n_repeat_words == 5000 and rows[11].base_failed
    cleaned, kept, repeats = line_cleaning.clean_text("A good line.\nHome | News | Shop\nA good line.\n\nAll rights reserved.")
    assert (cleaned, kept, repeats) == ("A good line.", 3, 1)


def test_lines_of_unusual_spaces():
    # No-break and ideographic spaces form words.
    for line in ("\u00a0", "\u3000", "\u0085", "\x1c"):
        assert line_cleaning.clean_text(f"{line}\n{line}\n \t\n \t")[1:] == (1, 1)


def test_topk_search(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in rng.normal(0, 0.2, (300, 8))]
    vectors[7], vectors[8], vectors[9], vectors[20] = None, [1.0, None] * 4, [float("nan")] * 8, vectors[21]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    good = [k for k in range(300) if k not in (7, 8, 9)]
    whole = np.array([np.floor(64 * np.array(vectors[k])) for k in good]).astype(int)
    got = topk_search.search(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    for query in range(0, 300, 20):
        scores = sorted((-int(s), k) for s, k in zip(whole @ whole[good.index(query)], good) if k != query)[:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert own == [(n, k, -s) for n, (s, k) in enumerate(scores, 1)]


def test_surrogates_keep_form_and_reference(spark):
    # Made-up personal data.
    text = "Mrs. Jane Doe, jane@corp.test, +1 (386) 555-3733, 4041894974608795, 25.86.162.211"
    rows = [(1, text, "a"), (2, f"again jane@corp.test {text}", "b"), (3, "Nothing to hide.", None), (4, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, doc string")
    out = {r.doc_id: r for r in pii.replace_pii(df, b"key").collect()}
    assert out[3].text == "Nothing to hide." and out[4].text is None and out[1].doc == "a"
    found = [(k, v) for _, _, k, v in pii.find_entities(text)]
    new = [(k, v) for _, _, k, v in pii.find_entities(out[1].text)]
    assert [k for k, _ in found] == [k for k, _ in new] and not {v for _, v in found} & {v for _, v in new}
    assert new[0][1].split()[0] in pii.FIRST_NAMES["latin", "f"]
    assert out[2].text.endswith(out[1].text) and dict(new)["email"] in out[2].text.split()[1]


def test_surrogates_stay_distinct(spark):
    names = spark.range(2000).select(F.lit("name_m").alias("kind"), F.concat(F.lit("Name"), "id").alias("value"))
    assert pii.assign_surrogates(names, b"key").select("surrogate").distinct().count() == 2000


def test_context_chooses_among_many_classes():
    words = " ".join(f"{a}{b}" for a in string.ascii_lowercase for b in string.ascii_lowercase)
    assert len(np.unique(language_model.tokens_of(pa.array([words])).kind)) == 32


def test_language_model_counts(docs):
    training = docs.where("doc_id < 9")
    counts = Counter(w for t in TEXTS[:9] for w in [*plain_words((t or "").lower()), None])
    total = sum(counts.values())
    for row in language_model.score_texts(docs, training).collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        own = [*plain_words(text), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = language_id.run_language_id(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    scored = toxicity.run_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_surrogates_where_few_are_free(spark):
    # Made-up secrets: a masked one, and more of one form than it has values.
    assert not list(pii.find_entities("password: ******** and --@--.--"))
    values = [(f"-----{k}",) for k in range(10)]
    secrets = spark.createDataFrame(values, "value string").select(F.lit("secret").alias("kind"), "value")
    drawn = {r.surrogate for r in pii.assign_surrogates(secrets, b"key").collect()}
    assert len(drawn) == 10 and not drawn & {v for v, in values}


def test_mentions_of_one_entity_agree(spark):
    # Made-up people, addresses and numbers.
    text = (
        "Mr. John Smith came. Smith said that John Smith left; Dr. Smith and Prof. John SMITH agree."
        " Ann@Corp.test ann@corp.test 030-123-4567 (030) 123 4567 the smith"
    )
    df = spark.createDataFrame([(1, text), (2, "Mr. Smith")], "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in pii.replace_pii(df, b"key").collect()}
    last = out[2].removeprefix("Mr. ")
    first = out[1].split()[1]
    assert last != "Smith" and first != "John"
    start = f"Mr. {first} {last} came. {last} said that {first} {last} left; Dr. {last} and Prof. {first} {last.upper()} agree. "
    assert out[1].startswith(start) and out[1].endswith(" the smith")
    one, two, three, *four = out[1].removeprefix(start).removesuffix(" the smith").split(" ")
    assert one == two != "ann@corp.test"
    assert re.sub(r"\D", "", three) == re.sub(r"\D", "", "".join(four)) != "0301234567"


def test_disguised_words():
    words = Counter(idiot=5, clown=5, the=50, nothing=9, loser=4)
    letters = toxicity.LetterModel(words)
    assert [toxicity.plain_word(w, letters) for w in ("1d10t", "clooown", "l0ser!!", "the")] == ["idiot", "clown", "loser", "the"]
    assert "idiot" in toxicity.words_of("what an i d i o t he is")


def test_stretched_words_and_wide_lexicon(spark):
    letters = toxicity.LetterModel(Counter(idiot=5, the=50))
    assert toxicity.plain_word("idi" + 60 * "o" + "t", letters) == "idiot"
    # Made-up labels: 150 telling words, each in ten documents.
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = [(k, f"{names[k % 150]} and so on", 1) for k in range(1500)] + [(k, "and so on", 0) for k in range(1500, 9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    assert set(names) <= set(model.weights) and toxicity.count_letters(docs)["^^a"] == 9000


def test_spaces_inside_words():
    # Made-up word counts.
    words = Counter(you=40, are=40, a=60, an=20, stupid=5, idiot=5, ass=4, the=50, it=30, that=30)
    letters = toxicity.LetterModel(words)
    for text, word in {
        "you are a s t u p i d": "stupid",
        "y o u i d i o t": "idiot",
        "y o u  a r e  a n  i  d  i  o  t.": "idiot",
        "that a $ $ it": "ass",
    }.items():
        assert word in toxicity.words_of(text, letters)
    assert toxicity.cut_words("you id iot, is it", {"idiot", "isit"}, letters) == {"idiot"}


def test_rates_meet_targets(spark):
    rows = [(k, 10, [0.9, 0.1] if k % 4 else [0.2, 0.8]) for k in range(400)]
    posteriors = spark.createDataFrame(rows, "doc_id bigint, tokens bigint, p array<double>")
    rated = mixing.fit_rates(posteriors, 2, [3000.0, 2000.0])
    met = rated.select(*(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[k]) for k in (0, 1))).first()
    assert met[0] == pytest.approx(3000, rel=0.01) and met[1] == pytest.approx(2000, rel=0.01)
    assert rated.where("rate < 0").isEmpty()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert sentencepiece_codec.encode_texts(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert line_cleaning.clean_lines(none).isEmpty()
    assert pii.replace_pii(none, b"key").isEmpty()
    assert language_model.score_texts(none, none).isEmpty()
    languages, probs = language_id.learn_languages(none)
    assert {r.lang_pred for r in language_id.predict_languages(docs, languages, probs).collect()} == {"und"}
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("score > 0.9").isEmpty()
    assert mixing.mix_documents(none, none.select("doc_id", F.lit("a").alias("domain"))).isEmpty()


def test_ordinary_words_are_no_personal_data():
    for text in ("Sr Software Engineer, Software team", "Size M Black", "Miss World 2020", "Dr Pepper: 2", "The secret: patience."):
        assert not list(pii.find_entities(text)), text
    # Made-up secrets and people.
    for text, value in (("secret: x7Gh2kk", "x7Gh2kk"), ("password: opensesame", "opensesame"), ("M. Dupont", "Dupont"), ("Dr Laura Blum", "Laura")):
        assert value in [v for *_, v in pii.find_entities(text)], text


def test_unbroken_text_takes_linear_time():
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "a1" * 500_000, "a." * 500_000, "0" * 1_000_000, "Mr. " * 250_000):
        assert not list(pii.find_entities(text + "="))
    assert time.perf_counter() - start < 10


def test_many_surrogates_keep_their_form(spark):
    # Made-up names, addresses and numbers.
    rows = [("name_f", f"name{a}{b}{c}") for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"]
    rows += [("ip", f"1.{k >> 16}.{k >> 8 & 255}.{k & 255}") for k in range(100_000)]
    rows += [("email", f"user{k}@mail.test") for k in range(20_000)] + [("card", f"{4000000000000000 + k}") for k in range(20_000)]
    drawn = pii.assign_surrogates(spark.createDataFrame(rows, "kind string, value string"), b"key").collect()
    assert len({r.surrogate.lower() for r in drawn}) == len(rows)
    forms = {"name_f": r"[A-Z][a-z]+(-[A-Z][a-z]+)*", "ip": r"(\d{1,3}\.){3}\d{1,3}", "email": r"[a-z]+\d+[a-z]*@[a-z]{4}\.example", "card": r"4\d{15}"}
    for r in drawn:
        assert re.fullmatch(forms[r.kind], r.surrogate), r
        assert r.kind != "ip" or max(map(int, r.surrogate.split("."))) < 256
    assert max(r.surrogate.count("-") for r in drawn if r.kind == "name_f") < 3


def test_names_keep_their_script():
    # Made-up people.
    for name, script in (("Παπαδόπουλος", "greek"), ("王伟", "cjk"), ("Иванов", "cyrillic"), ("Smith", "latin")):
        new = pii.surrogate(b"key", "surname", name.lower())
        assert {pii.script_of(c) for c in new} == {script} and new != name.lower()

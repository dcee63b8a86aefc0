"""The corpus pipeline on a small corpus made up for the test, with odd rows and column names that its stages use inside."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {
    "en": "the house of many small rivers runs under green hills where people walk and sing together".split(),
    "de": "das alte Haus steht neben einem großen Fluss und viele Leute gehen dort jeden Abend spazieren".split(),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(2)
    rows = [(0, None, "en"), (1, "", "en"), (2, " \n ", None)]
    for k in range(3, 200):
        lang = "de" if k % 4 == 0 else "en"
        rows.append((k, " ".join(rng.choice(WORDS[lang]) for _ in range(60)) + (" you stupid idiot" * 5 if k % 10 == 1 else ""), lang))
    rows += [(500, rows[5][1], "en"), (501, rows[5][1] + " end", "en"), (502, "Write to Ann@corp.test " + rows[7][1][:100], "en")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("n_chars", F.length("text").cast("bigint"))
    clashes = ("copies", "copy", "component_id", "score", "domain", "surrogate", "document", "id")
    docs.withColumns({name: F.lit(name) for name in clashes}).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 10 == 1)) for k in range(3, 200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").cache()
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, corpus).cache()
        assert kept.columns == docs.columns, name
        assert {r.copies for r in kept.select("copies").distinct().collect()} == {"copies"}
        ids, old = ({r.doc_id for r in df.select("doc_id").collect()} for df in (kept, before))
        if name == "toxicity":
            assert not any(k % 10 == 1 for k in ids if 3 <= k < 200) and len(ids) > 150
        elif name == "near duplicates":
            assert {500, 501}.isdisjoint(ids) and {0, 1, 2, 5} <= ids
        else:
            assert ids == old, name
    assert "Ann@corp" not in kept.where("doc_id = 502").first().text
    assert corpus_pipeline.encode(spark, kept, corpus).where("n_tokens = 1").select("doc_id").distinct().count() == 2


def test_a_whole_run(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).select("doc_id").distinct().count() > 150

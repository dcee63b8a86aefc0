"""Preparation of a text corpus for training, from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame, which is written as Parquet and
read again for the next stage. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.mixing import labelled_languages, mix_documents
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.pii import replace_pii
from ledgerlake.llm.sentencepiece_codec import encode_texts
from ledgerlake.llm.tables import read_table
from ledgerlake.llm.toxicity import learn_toxicity, score_toxicity
from ledgerlake.sources.lake import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, under a key that no later run knows."""
    return replace_pii(docs, key=uuid.uuid4().bytes).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small languages gain weight; none shrinks."""
    mixed = mix_documents(docs, labelled_languages(docs, read_table(spark, folder, "labels"))).select("doc_id", "copies")
    # A document travels as one value, so that its columns may have any names.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    repeated = whole.join(mixed.where("copies > 0"), "doc_id")
    return repeated.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return encode_texts(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in `folder` after all stages."""
    docs = read_table(spark, folder, "documents")
    base = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

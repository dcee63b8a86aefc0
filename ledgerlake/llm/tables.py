"""Corpus tables: reading them, running array code over their text, and storing results between jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.words import SLICE_BYTES, text_slices
from ledgerlake.sources.lake import shared_root

#: Name of the SentencePiece model inside the folder of public tokenizers.
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_path(path: str | None = None) -> str:
    """`path`, or the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder in the session's shared storage and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    columns: list[str],
    schema: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table | None],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """`work` on slices of some columns, the first an id and the second a text, of about `size` bytes each.

    A slice holds whole documents, so memory in a task follows `size` and the
    longest document, not the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch.column(1), size):
                out = work(batch.slice(at, len(part)))
                if out is None or not out.num_rows:
                    continue
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.select(*columns).mapInArrow(run, schema)

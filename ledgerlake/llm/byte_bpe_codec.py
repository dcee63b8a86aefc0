"""Byte-level BPE encoding and decoding of a corpus, each distinct word once.

A word here is a match of the vocabulary's split pattern. Common words occur
millions of times, so encoding them text by text repeats the same merges.
Instead the corpus is split once into slices of documents. A slice keeps the
positions of its words as numbers and sends its distinct words away, dealt by a
hash of the word. Where they meet, each distinct word is encoded once, and its ids
go back to every slice that asked. Positions then put the ids in order. A very
common word is sent once by each slice, not once by each occurrence, so no task gets
more than its share.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.packing import packed, packed_ranks, unpacked, unpacked_ranks
from ledgerlake.llm.tables import read_table, stored
from ledgerlake.llm.words import text_slices

#: Name of the rank file inside the folder of public tokenizers.
RANKS = "byte_bpe_50k.tiktoken"
#: How these vocabularies split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text in a slice. Longer slices send fewer words and take more memory.
SLICE_BYTES = 16 << 20

_SPLIT = regex.compile(SPLIT)
_SLICES = "slice bigint, docs array<bigint>, ends array<int>, word_parts binary, positions binary, "
_SLICES += "words array<struct<part: int, lengths: binary, letters: binary>>"
_ARROW_WORDS = pa.struct([("part", pa.int32()), ("lengths", pa.binary()), ("letters", pa.binary())])
_ARROW_SLICES = pa.schema(
    [
        ("slice", pa.int64()),
        ("docs", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int32())),
        ("word_parts", pa.binary()),
        ("positions", pa.binary()),
        ("words", pa.list_(_ARROW_WORDS)),
    ]
)


@lru_cache(2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, once for each Python process."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(1)
def unknown_letters() -> dict[int, str]:
    """Letters and digits that the tokenizer's library takes for signs, each with a sign in its place.

    Unicode gains letters every year, and two libraries seldom follow the same
    version. Recent characters are asked of the tokenizer: a vocabulary whose only
    merges follow a letter or digit tells whether it splits before them.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    recent = [c for c in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(c) == "Cn"]
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {first + bytes([b]): 256 * k + b for k, first in enumerate((b"a", b"1"), 1) for b in range(256)}
    probe = tiktoken.Encoding("probe", pat_str=r"\p{L}+|\p{N}+|.", mergeable_ranks=ranks, special_tokens={})
    return {ord(c): "\0" for c in recent if max(probe.encode_ordinary(first + c)[0] for first in "a1") < 256}


def split_text(text: str) -> list[str]:
    """The words of a text, as the tokenizer's library splits it."""
    if text.isascii() or unknown_letters().keys().isdisjoint(map(ord, text)):
        return _SPLIT.findall(text)
    return [text[slice(*match.span())] for match in _SPLIT.finditer(text.translate(unknown_letters()))]


def split_slices(docs: DataFrame, n_parts: int, id_col: str, text_col: str) -> DataFrame:
    """One row for each slice of documents: positions of its words, and its distinct words in parts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbered, counts = [], []
        for _, part in text_slices(batch.column(1)):
            found = [split_text(text or "") for text in part.to_pylist()]
            numbered.append(pa.array(chain.from_iterable(found), pa.string()).dictionary_encode())
            counts += map(len, found)
        coded = pa.chunked_array(numbered).unify_dictionaries().combine_chunks()
        positions = coded.indices.to_numpy()
        # Common words get small numbers.
        order = np.argsort(-np.bincount(positions, minlength=len(coded.dictionary)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        words = [word.encode() for word in coded.dictionary.take(pa.array(order)).to_pylist()]
        parts = np.fromiter((crc32(word) % n_parts for word in words), np.int32, len(words))
        sent: dict[int, list[bytes]] = {}
        for part, word in zip(parts.tolist(), words):
            sent.setdefault(part, []).append(word)
        row = {
            "slice": uuid.uuid4().int >> 65,
            "docs": batch.column(0).to_pylist(),
            "ends": np.cumsum(counts).tolist(),
            "word_parts": packed(parts),
            "positions": packed_ranks(rank[positions]),
            "words": [
                {"part": part, "lengths": packed(np.array(list(map(len, own)), np.int32)), "letters": zstandard.compress(b"".join(own))}
                for part, own in sent.items()
            ],
        }
        return pa.RecordBatch.from_pylist([row], _ARROW_SLICES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None and batch.num_rows else []
            if held and (batch is None or sum(b.nbytes for b in held) >= SLICE_BYTES):
                together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                for at, part in text_slices(together.column(1), SLICE_BYTES):
                    yield work(together.slice(at, len(part)))
                held = []

    return docs.select(id_col, text_col).mapInArrow(run, _SLICES)


def encode_words(path: str, part: pa.Table) -> pa.Table:
    """Ids of all words that slices sent to one part; each distinct word is encoded once."""
    counts = [len(zstandard.decompress(d)) // 4 for d in part["lengths"].to_pylist()]
    ends = np.concatenate([[0], np.cumsum(unpacked(part["lengths"].to_pylist()), dtype=np.int64)])
    letters = b"".join(map(zstandard.decompress, part["letters"].to_pylist()))
    words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    ids = pa.array(map(encoding(path)._encode_single_piece, coded.dictionary.to_pylist()), pa.large_list(pa.int32()))
    every = ids.take(coded.indices)
    rows = np.concatenate([[0], np.cumsum(counts)])
    back = [every.slice(begin, n) for begin, n in zip(rows, counts)]
    return pa.table(
        {
            "slice": part["slice"],
            "part": part["part"],
            "lengths": pa.array([packed(pc.list_value_length(own).to_numpy().astype(np.int32)) for own in back], pa.binary()),
            "ids": pa.array([packed(own.flatten().to_numpy()) for own in back], pa.binary()),
        }
    )


def assemble(slices: pa.Table, words: pa.Table) -> pa.Table:
    """Ids of every document of a slice, from the positions of its words and their ids."""
    words = words.sort_by("part")
    sent, ids = (unpacked(words[column].to_pylist()) for column in ("lengths", "ids"))
    row = slices.to_pylist()[0]
    order = np.argsort(unpacked([row["word_parts"]]), kind="stable")
    start, length = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
    length[order] = sent
    start[order] = np.cumsum(sent) - sent
    positions = unpacked_ranks(row["positions"])
    lengths = length[positions]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    every = ids[np.repeat(start[positions] - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)]
    offsets = ends[np.concatenate([[0], row["ends"]]).astype(np.int64)]
    return pa.table(
        {
            "doc_id": pa.array(row["docs"], pa.int64()),
            "ids": pa.ListArray.from_arrays(offsets, pa.array(every)),
        }
    )


def encode_corpus(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, ids) with the ids of every whole text, without special tokens.

    A NULL or empty text has no ids. Repeated rows give repeated results; other
    columns of `docs` are not read. `spark.sql.shuffle.partitions` sets in how many
    parts the distinct words are encoded, so it should grow with the corpus.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = stored(split_slices(docs, n_parts, id_col, text_col), "word-positions")
    words = slices.select("slice", F.explode("words").alias("word")).select("slice", "word.*")
    encoded = words.groupBy("part").applyInArrow(
        lambda part: encode_words(path, part), "slice bigint, part int, lengths binary, ids binary"
    )
    return (
        slices.drop("words")
        .groupBy("slice")
        .cogroup(encoded.groupBy("slice"))
        .applyInArrow(assemble, "doc_id bigint, ids array<int>")
    )


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) with the bytes of each row's ids, looked up in the table of token bytes.

    The table has one entry for each token of the vocabulary, whatever the corpus.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def run(batches):
        tokens = pa.array(encoding(path).token_byte_values(), pa.binary())
        ranks = np.array([encoding(path).encode_single_token(t) for t in tokens.to_pylist()])
        table = tokens.take(pa.array(np.argsort(ranks))).cast(pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            joined = table.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1) if len(joined) else np.zeros(1, np.int64)
            lengths = np.diff(ids.offsets.to_numpy())
            offsets = ends[np.concatenate([[0], np.cumsum(lengths)])]
            data = joined.buffers()[2] if len(joined) else pa.py_buffer(b"")
            decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.copy()), data])
            yield pa.record_batch([batch.column(0), ids, decoded.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def run_byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return decode_ids(encode_corpus(read_table(spark, folder, "documents"))).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

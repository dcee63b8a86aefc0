"""SentencePiece encoding and decoding with a table of last tokens.

A merge-based (BPE) encoder gives every prefix of a text exactly one last
token. That token is the one that ends there, follows the last token of the
prefix before it, and is compatible with it: the two, encoded together, stay
the same two tokens. So one pass of an automaton over the text fills a table
with each prefix's last token, and the ids are read from it backwards. The
time grows with the length of a text even where it has no spaces.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts, piece_model_path, read_table

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Distinct words of at most so many characters, and pairs of tokens, whose results a worker remembers.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_LENGTH = 40
REMEMBERED_PAIRS = 1 << 20

#: In place of a token: no token ends here; nothing comes before.
NONE, WHOLE = -1, -2
UNRANKED = float("inf")


class Remembered(dict):
    """Ids of words that were encoded before. Long words, which seldom return, are not kept."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces of a merge-based SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.end_id = model.eos_id()
        size = model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.lengths = [len(p) for p in self.pieces]
        self.ranks: dict[str, float] = {}  # the lowest is merged first
        self.bytes = [0] * 256  # id of each byte
        self.decoded = [b""] * size
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value], self.decoded[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.ids[piece], self.ranks[piece] = i, -model.get_score(i)
                self.decoded[i] = piece.replace(SPACE, " ").encode()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.known = {c for piece in self.ids for c in piece}
        if not self.known <= self.ids.keys():
            raise ValueError("a character of a piece is not a piece itself")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece holds a space after other characters")
        # No piece spans the start of a run of spaces, nor a line end where lines are bytes,
        # so the parts between them are encoded one by one.
        self.parts = re.compile(
            f"{SPACE}*[^{SPACE}]+|{SPACE}+" if "\n" in self.known else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        )
        self.encoded = Remembered(self._encode_part)
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text and the end id."""
        if not text:
            return [self.end_id]
        text = SPACE + text.replace(" ", SPACE)
        ids = list(chain.from_iterable(map(self.encoded.__getitem__, self.parts.findall(text))))
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space before the first word and control ids leave nothing."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def _encode_part(self, part: str) -> tuple[int, ...]:
        if not self.known.issuperset(part):
            ids: list[int] = []
            for run in re.findall(f"[{re.escape(''.join(self.known & set(part)))}]+|." if self.known & set(part) else ".", part, re.DOTALL):
                ids += self._table_ids(run) if run[0] in self.known else [self.bytes[b] for b in run.encode()]
            return tuple(ids)
        return tuple(self._table_ids(part))

    def _table_ids(self, part: str) -> list[int]:
        last = [NONE] * (len(part) + 1)
        lengths, compatible = self.lengths, self.compatible
        for end, token in self.automaton.iter(part):
            if last[end + 1] < 0:
                start = end + 1 - lengths[token]
                before = last[start] if start else WHOLE
                if before != NONE and compatible(before, token):
                    last[end + 1] = token
        ids, at = [], len(part)
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their joined text is encoded."""
        first = [self.pieces[left]] if left != WHOLE else []
        wanted = [*first, self.pieces[right]]
        return self.merge("".join(wanted)) == wanted

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair again and again, leftmost first."""
        parts, rank = list(text), self.ranks.get
        ranks = [rank(a + b, UNRANKED) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != UNRANKED:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], UNRANKED)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], UNRANKED)
        return parts


@lru_cache(2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, once for each Python process."""
    return PieceCodec(model_path)


def encode_texts(
    docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Ids of every text, with an end id, and the text that these ids decode to.

    A NULL text counts as empty: its only id is the end id. Repeated rows give
    repeated results; other columns of `docs` are not read.
    """
    path = piece_model_path(model_path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(path)
        ids, decoded = [], []
        for text in batch.column(1).to_pylist():
            found = own.encode(text)
            ids.append(np.array(found, np.int32))
            decoded.append(own.decode(found))
        ends = np.cumsum([0, *map(len, ids)])
        return pa.record_batch(
            [
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                pa.array(decoded, pa.string()),
            ],
            ["doc_id", "ids", "decoded"],
        )

    return map_texts(docs, [id_col, text_col], "doc_id bigint, ids array<int>, decoded string", work)


def run_sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encode_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

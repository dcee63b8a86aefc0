"""Exact top-k search by inner product over a bit-sliced index.

Vectors are rounded to integers. The index keeps, for every block of rows and
every component, one bitmap per binary digit. A query adds these bitmaps,
weighted by its own components, with bitwise logic, which gives the digits of
all scores of a block at once. The best rows are then picked from the highest
digit downward, and rows that tie at the boundary are taken by smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_table, stored

SCALE = 64
TOP = 20
QUERY_STEP = 20
#: Rows of an index block and queries of a query block, on average.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 16, 1 << 8


def _blocks(vectors: DataFrame, rows: int, to: str) -> DataFrame:
    """Vectors of each length dealt into blocks of about `rows` by a hash of their id."""
    sizes = vectors.groupBy("dims").count().select("dims", F.ceil(F.col("count") / rows).alias(f"{to}s"))
    return vectors.join(sizes, "dims").withColumn(to, F.pmod(F.xxhash64("vec_id"), f"{to}s"))


def slice_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a block's ids in order and the bitmaps of every component."""
    rows = rows.sort_values("vec_id")
    values = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    low = values.min(axis=0)
    values -= low
    digits = max(1, int(values.max()).bit_length())
    padded = np.zeros((-(-len(rows) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(rows)] = values
    bits = np.stack([np.packbits((padded.T >> k) & 1, axis=1, bitorder="little") for k in range(digits)], axis=1)
    return pd.DataFrame(
        {
            "dims": [values.shape[1]],
            "block": [rows["block"].iloc[0]],
            "digits": [digits],
            "low": [low.tobytes()],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "bitmaps": [bits.tobytes()],
        }
    )


class Slices:
    """Sums of weighted components as lists of bitmaps, lowest digit first."""

    def __init__(self, low: bytes, ids: bytes, bitmaps: bytes, digits: int):
        self.low, self.ids = np.frombuffer(low, np.int64), np.frombuffer(ids, np.int64)
        self.bitmaps = np.frombuffer(bitmaps, np.uint64).reshape(len(self.low), digits, -1)
        #: For negative weights: the complement within the digits, whose score differs by a constant.
        self.inverse = ~self.bitmaps
        self.top = (1 << digits) - 1
        full = np.zeros(self.bitmaps.shape[2] * 64, np.uint8)
        full[: len(self.ids)] = 1
        self.rows = np.packbits(full, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """(digits of each row's score less a constant, that constant)."""
        waiting: dict[int, list[np.ndarray]] = {}
        constant = int(query @ self.low)
        for maps, inverse, weight in zip(self.bitmaps, self.inverse, query.tolist()):
            if weight < 0:
                maps, constant, weight = inverse, constant + weight * self.top, -weight
            shift = 0
            while weight:
                if weight & 1:
                    for k, bitmap in enumerate(maps):
                        waiting.setdefault(shift + k, []).append(bitmap)
                weight, shift = weight >> 1, shift + 1
        digits, place = [], 0
        while waiting:
            column = waiting.pop(place, [])
            carried = waiting.setdefault(place + 1, []) if len(column) > 1 else None
            while len(column) > 1:  # three bitmaps of one place give one there and one in the next
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    carried.append(a & b | half & c)
                    half ^= c
                else:
                    carried.append(a & b)
                column.append(half)
            digits.append(column[0] if column else np.zeros_like(self.rows))
            place += 1
        return digits, constant

    def best(self, query: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the `count` best rows without the row `own`."""
        digits, constant = self.scores(query)
        level, sure = self.rows.copy(), np.zeros_like(self.rows)
        at = np.searchsorted(self.ids, own)
        if at < len(self.ids) and self.ids[at] == own:
            level[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        left = count
        for digit in reversed(digits):
            high = level & digit
            n = int(np.bitwise_count(high).sum())
            if n > left:
                level = high
            else:
                sure |= high
                left -= n
                level &= ~digit
                if not left:
                    break
        ties = np.flatnonzero(np.unpackbits(level.view(np.uint8), bitorder="little"))[:left]
        rows = np.concatenate([np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little")), ties])
        word, bit = rows >> 6, (rows & 63).astype(np.uint64)
        total = np.full(len(rows), constant, np.int64)
        for k, digit in enumerate(digits):
            total += ((digit[word] >> bit) & np.uint64(1)).astype(np.int64) << k
        return self.ids[rows], total


def search(queries: DataFrame, rows: DataFrame, count: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's best rows other than itself.

    Both tables have vec_id and embedding. Components become floor(scale * x).
    Vectors that are NULL or empty, or hold NULL or non-finite components, take
    no part, and only vectors of equal length are compared. Ties go to the
    smaller id; a query with fewer other rows returns them all.
    """

    def whole(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        vector = F.transform(x, lambda v: F.floor(v * scale))
        return df.where((F.size("embedding") > 0) & good).select("vec_id", vector.alias("vector"), F.size("embedding").alias("dims"))

    index = stored(
        _blocks(whole(rows), BLOCK_ROWS, "block")
        .groupBy("dims", "block")
        .applyInPandas(slice_block, "dims int, block bigint, digits int, low binary, ids binary, bitmaps binary"),
        "slices",
    )
    asked = (
        _blocks(whole(queries), BLOCK_QUERIES, "part")
        .groupBy("dims", "part")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    )

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                slices = Slices(part.low, part.ids, part.bitmaps, part.digits)
                found = []
                for query in part.queries:
                    ids, scores = slices.best(np.array(query["vector"], np.int64), query["vec_id"], count)
                    found.append(pd.DataFrame({"query_id": query["vec_id"], "vec_id": ids, "score": scores}))
                yield pd.concat(found)

    pairs = asked.join(index, "dims").repartition("part", "block").select("low", "ids", "bitmaps", "digits", "queries")
    best = pairs.mapInPandas(answer, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def run_topk_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    rows = read_table(spark, folder, "embeddings")
    return search(rows.where(F.col("vec_id") % QUERY_STEP == 0), rows)

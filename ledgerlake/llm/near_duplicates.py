"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles gives two signature values, the smallest and
the largest, so a signature of a given length takes half as many hash
evaluations. Documents whose signatures agree on a band of values are
candidates, and their whole shingle sets decide. These steps keep groups of
copies from growing into all pairs:

1. documents with equal sets are one class, represented by its smallest id;
2. in each bucket every member is compared with one hub, the member that
   shares most buckets with others;
3. members outside a bucket's largest component are compared with one of its
   members, another one in each bucket, as long as that finds links;
4. members of a bucket that are still in different components are compared in
   blocks: a task gets the sets of two blocks once, not a row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import map_texts, read_table, stored
from ledgerlake.llm.words import mixed, split_words, word_runs

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: At a similarity of 0.8, a pair shares no band with probability (1 - 0.8 ** 4) ** 24, 3 in a million.
BANDS, BAND_VALUES = 24, 4
#: A block of a bucket holds about so many documents or shingles, whichever is reached first.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 19
#: Shingles counted at a time when two blocks are compared.
COUNTED_SHINGLES = 1 << 11

_PERMUTATIONS = BANDS * BAND_VALUES // 2
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of distinct shingles, end of each text's part); texts of fewer words have one shingle."""
    words = split_words(texts, lower=True)
    at, hashes = word_runs(words, n_words)
    docs = words.doc[at]
    counts = np.diff(words.first)
    for size in range(1, n_words):
        short = np.flatnonzero(counts == size)
        if len(short):
            at, own = word_runs(words, size)
            first = np.isin(at, words.first[short])
            hashes = np.concatenate([hashes, mixed(own[first] + np.uint64(size))])
            docs = np.concatenate([docs, words.doc[at[first]]])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return hashes[new], np.cumsum(np.bincount(docs[new], minlength=len(texts)))


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band hashes, a row for each set that begins at one of `starts`; no set is empty."""
    values = np.empty((len(starts), 2 * _PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = (hashes * factor) >> np.uint64(20)
        values[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for k in range(BAND_VALUES):
        bands = mixed(bands + values[:, k::BAND_VALUES] + np.uint64(1))
    return mixed(bands + np.arange(1, BANDS + 1, dtype=np.uint64))


def _sketch(docs: DataFrame, id_col: str, text_col: str, n_words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, ends = shingle_sets(batch.column(1), n_words)
        sizes = np.diff(ends, prepend=0)
        filled = np.flatnonzero(sizes)
        bands = np.zeros((0, BANDS), np.uint64)
        prints = np.zeros((2, len(sizes)), np.uint64)
        if len(filled):
            starts = (ends - sizes)[filled]
            bands = signatures(hashes, starts)
            prints[0, filled] = np.add.reduceat(mixed(hashes), starts)
            prints[1, filled] = np.bitwise_xor.reduceat(hashes, starts)
        offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        return pa.record_batch(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
            ],
            ["doc", "size", "print1", "print2", "bands"],
        )

    schema = "doc bigint, size bigint, print1 bigint, print2 bigint, bands array<bigint>"
    return map_texts(docs, [id_col, text_col], schema, work)


def _sets(docs: DataFrame, id_col: str, text_col: str, n_words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, ends = shingle_sets(batch.column(1), n_words)
        offsets = pa.array(np.concatenate([[0], 8 * ends]), pa.int64()).cast(pa.int32())
        packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(hashes)])
        return pa.record_batch([batch.column(0), packed], ["doc", "shingles"])

    return map_texts(docs, [id_col, text_col], "doc bigint, shingles binary", work)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def work(batches):
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            keep = []
            for x, y in zip(left, right):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return joined.mapInArrow(work, "a bigint, b bigint")


def _across(left: DataFrame, right: DataFrame, close: Callable[[str, str], Column]) -> DataFrame:
    """Pairs (a, b), a < b, of rows that share a band, lie in different components and are near in size."""
    right = right.select("band", *(F.col(c).alias(f"other_{c}") for c in ("component", "doc", "size")))
    apart = (F.col("component") != F.col("other_component")) & close("size", "other_size")
    pairs = left.join(right, "band").where(apart)
    return pairs.select(F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b")).distinct()


def block_links(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all components which any such link joins, and no more."""
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, np.count_nonzero(holders > 1), COUNTED_SHINGLES):
        part = slice(*np.searchsorted(column, [at, at + COUNTED_SHINGLES]))
        holds = np.zeros((len(sets), COUNTED_SHINGLES), np.float32)
        holds[row[part], column[part] - at] = 1
        common += holds @ holds.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, components = [], components.copy()
    while True:
        apart = similar & (components[:, None] != components)
        rows = np.flatnonzero(apart.any(axis=1))
        if not len(rows):
            return links
        for a, b in zip(rows, apart[rows].argmax(axis=1)):
            if components[a] != components[b]:
                links.append((int(ids[a]), int(ids[b])))
                components[components == components[a]] = components[b]


def _compare_blocks(placed: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components of a bucket, from every pair of its members in different ones.

    The largest component of a bucket is not compared with itself. Buckets of
    two have been settled by their hub.
    """
    main = F.max(F.struct("n", "component", "weight"))
    cuts = parts.groupBy("band").agg(main.alias("main"), F.sum("weight").alias("weight"), F.sum("n").alias("members"))
    cuts = cuts.where("members > 2").select(
        "band",
        F.col("main.component").alias("main"),
        F.ceil("main.weight").alias("inner"),
        F.ceil(F.col("weight") - F.col("main.weight")).alias("outer"),
    )
    inside, spread = F.col("component") == F.col("main"), F.xxhash64("doc")
    own = F.when(inside, F.col("outer") + F.pmod(spread, "inner")).otherwise(F.pmod(spread, "outer"))
    others = F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))
    blocks = placed.join(cuts, "band").select("band", "doc", "component", own.alias("own"), F.explode(others).alias("other"))
    blocks = blocks.where("own <> other").select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc", "component"
    )

    def compare(group: pa.Table) -> pa.Table:
        found = block_links(
            group["doc"].to_numpy(),
            group["component"].to_numpy(),
            [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()],
            percent,
        )
        return pa.table([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    groups = blocks.join(sets, "doc").groupBy("band", "i", "j")
    return groups.applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_shingles, component_id) with the smallest id that a document is linked to, itself included.

    Texts are compared without case (A-Z). A text without words, or NULL, has
    no shingles and is linked with nothing. Ids must be unique; other columns of
    `docs` are not read.
    """
    sketches = stored(_sketch(docs, id_col, text_col, n_words), "sketches")
    same = ["size", "print1", "print2"]
    classes = sketches.where("size > 0").groupBy(*same).agg(F.min("doc").alias("head"))
    members = stored(sketches.select("doc", *same).join(classes, same, "left").select(
        "doc", "size", F.coalesce("head", "doc").alias("head")), "members")

    heads = members.where("doc = head and size > 0").select("doc")
    entries = sketches.join(heads, "doc").select("doc", "size", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "band"), "buckets")
    busy = entries.groupBy("doc").agg(F.sum("n").alias("busy"))
    hub = F.max(F.struct("busy", -F.col("doc"), "size"))
    hubs = entries.join(busy, "doc").groupBy("band").agg(hub.alias("hub")).select(
        "band", (-F.col("hub.col2")).alias("a"), F.col("hub.size").alias("hub_size")
    )

    def close(x: str, y: str) -> Column:
        """Whether two sets are near enough in size to be similar."""
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    stars = stored(
        entries.join(hubs, "band")
        .where((F.col("doc") != F.col("a")) & close("size", "hub_size"))
        .select("a", F.col("doc").alias("b"))
        .distinct(),
        "stars",
    )
    wanted = entries.select(F.col("doc").alias(id_col)).distinct()
    sets = stored(_sets(docs.select(id_col, text_col).join(wanted, id_col, "left_semi"), id_col, text_col, n_words), "sets")
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(_similar(stars, sets, percent), "similar")
    while True:
        found = connected_components(links)
        placed = entries.join(found, entries.doc == found.id, "left").select(
            "band", "doc", "size", F.coalesce("component", "doc").alias("component")
        )
        spread = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        placed = stored(placed.join(spread.where("lo < hi").select("band"), "band"), "split-buckets")
        # One member of each bucket's largest component, another one in each bucket, against the other components.
        pick = F.max(F.struct(F.xxhash64("doc", "band").alias("order"), "doc", "size"))
        weight = F.sum(F.col("size") / BLOCK_SHINGLES + 1 / BLOCK_DOCS)
        parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"), pick.alias("pick"), weight.alias("weight"))
        largest = parts.groupBy("band").agg(F.max(F.struct("n", "component", "pick")).alias("main"))
        largest = largest.select("band", "main.component", "main.pick.doc", "main.pick.size")
        pairs = _across(placed, largest, close).join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        more = stored(_similar(pairs, sets, percent), "similar")
        tested = tested.union(pairs)
        if more.isEmpty():
            break
        links = links.union(more)

    more = stored(_compare_blocks(placed, parts, sets, percent), "similar")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    return members.join(found, F.col("head") == F.col("id"), "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "head").alias("component_id"),
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document by two-word shingles; the first document of each component is kept."""
    found = near_duplicates(read_table(spark, folder, "documents"), n_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Groups of ids that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.lake import stored


def linked_by_value(members: DataFrame, member: str, value: str) -> DataFrame:
    """Links (a, b) that join all members sharing a value: each to the smallest of them.

    One link per member instead of one per pair, so a value that many share costs no more than others.
    """
    shared = members.groupBy(value).agg(F.min(member).alias("b"), F.max(member).alias("_last")).where("b < _last")
    return members.join(shared, value).where(F.col(member) > F.col("b")).select(F.col(member).alias("a"), "b").distinct()


def _ends(up: DataFrame) -> DataFrame:
    """Pointers (id, up) followed to their ends; each pass doubles how far they reach."""
    while True:
        onward = up.select(F.col("id").alias("up"), F.col("up").alias("next"))
        step = stored(
            up.join(onward, "up", "left").select("id", F.coalesce("next", "up").alias("up"), F.isnotnull("next").alias("moved")),
            "roots",
        )
        up = step.select("id", "up")
        if step.where("moved").isEmpty():
            return up


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, group_id) of every id in ``links`` (a, b): the smallest id that a chain of links leads to.

    Each pass hangs every id under its smallest neighbour, if that is smaller, follows these
    pointers to their ends and replaces both ends of each link by what they hang under.  Links
    within a group vanish, so the table shrinks until none is left.  Passes are written to
    shared storage, which cuts their lineage.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        two = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return stored(two.distinct(), "links")

    groups = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group_id", F.col("id"))
    rest = ordered(links)
    while not rest.isEmpty():
        up = _ends(rest.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up")))
        root = up.select(F.col("id").alias("group_id"), "up")
        groups = stored(
            groups.join(root, "group_id", "left").select("id", F.coalesce("up", "group_id").alias("group_id")), "groups"
        )
        above_a = up.select(F.col("id").alias("a"), F.col("up").alias("a_up"))
        above_b = up.select(F.col("id").alias("b"), F.col("up").alias("b_up"))
        rest = ordered(
            rest.join(above_a, "a").join(above_b, "b", "left").select(F.col("a_up").alias("a"), F.coalesce("b_up", "b").alias("b"))
        )
    return groups

"""Joins that route NULL keys around the shuffle give exactly the plain join's rows."""

from __future__ import annotations

import pytest

from ledgerlake.operators.joins import attach_keyed, join_keyed


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: repeated keys, NULL keys on both sides, unmatched keys.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e"), (3, "f")], "k long, v string")
    right = spark.createDataFrame([(1, 10), (3, 30), (3, 31), (None, 99), (4, 40)], "k long, w long")
    return left, right


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi", "inner"])
def test_same_rows_as_plain_join(frames, how):
    left, right = frames
    plain = sorted(map(tuple, left.join(right, "k", how).collect()), key=repr)
    routed = join_keyed(left, right, "k", how)
    assert sorted(map(tuple, routed.select(*left.join(right, "k", how).columns).collect()), key=repr) == plain


def test_attach_keeps_every_base_row(spark, frames):
    left, right = frames
    counts = right.groupBy("k").count()
    out = attach_keyed(left, "k", counts)
    assert out.count() == left.count()
    got = sorted((r.v, r["count"]) for r in out.collect())
    assert got == [("a", 1), ("b", 1), ("c", None), ("d", None), ("e", None), ("f", 2)]

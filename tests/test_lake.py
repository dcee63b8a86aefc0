"""Lake storage: shared folder, staged replacement, appends matched by name."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from ledgerlake.sources.lake import Lake, list_names, shared_root

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_shared_root_is_the_checkpoint_folder(spark):
    assert shared_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_replace_writes_a_new_version_and_keeps_the_definition(spark, scratch_dir):
    lake = Lake.fresh(spark, "t", root=scratch_dir)
    lake.create_table("people", SCHEMA)
    lake.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "people")
    before = lake.location("people")
    old_reader = lake.read("people")
    # Replace the table with rows computed from the table itself.
    lake.replace(lake.read("people").where("id > 1").select("name", "id"), "people")
    assert [tuple(r) for r in lake.read("people").collect()] == [(2, "b")]
    assert lake.location("people") != before and lake.schema("people") == SCHEMA
    assert sorted(tuple(r) for r in old_reader.collect()) == [(1, "a"), (2, "b")]  # earlier version intact
    assert len(list_names(spark, f"{lake.root}/people")) == 2
    lake.append(spark.createDataFrame([(3, "c")], SCHEMA), "people")
    assert sorted(r.id for r in lake.read("people").collect()) == [2, 3]
    lake.replace(spark.createDataFrame([], SCHEMA), "people")
    assert lake.read("people").count() == 0


def test_fresh_lakes_do_not_collide(spark, scratch_dir):
    first, second = Lake.fresh(spark, "x", root=scratch_dir), Lake.fresh(spark, "x", root=scratch_dir)
    assert first.database != second.database and first.root != second.root
    assert os.path.isdir(scratch_dir)

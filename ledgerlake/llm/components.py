"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (columns a, b): the smallest id that it is linked to.

    Each round takes the smallest label among neighbours and then that label's
    own label, so distances halve. Rounds are stored in shared storage. No
    links give no rows.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .withColumnRenamed("a", "id")
        )
        joined = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        far = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        step = stored(
            joined.join(far, "next", "left").select("id", "old", F.least("next", "far").alias("component")), "labels"
        )
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels

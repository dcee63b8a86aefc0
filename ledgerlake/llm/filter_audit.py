"""Audit of how filters interact: what each one removes in every order of application.

The removals of a filter depend on those before it. Documents are first
counted by the set of filters that they fail, a few cells for each part of the corpus. A
recursive query then extends sequences of filters, letter by letter, and reads
off the cells what the new filter removes. Its work depends on the number of
filters and parts, not on the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_table, stored
from ledgerlake.llm.words import WORD_PATTERN

#: Conditions on which a document fails, over its `text` and `words`.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter on texts that a document with a smaller id has too.
REPEATED = "E"

#: {cells} holds for each part an array of cells (failed, n, good, toxic), where `failed` has a bit for each filter.
_EXTEND = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS filters, '' AS filter, 0 AS applied, 0 AS step, 0L AS kept, 0L AS removed, 0L AS redundant,
    0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT c.part, concat(s.filters, f.letter), f.letter, s.applied | f.bit, s.step + 1,
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed & (s.applied | f.bit) = 0, x.n, 0)),
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed & f.bit > 0 AND x.failed & s.applied = 0, x.n, 0)),
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed & f.bit > 0 AND x.failed & s.applied > 0, x.n, 0)),
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed = f.bit, x.n, 0)),
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed & f.bit > 0 AND x.failed & s.applied = 0, x.good, 0)),
    aggregate(c.cells, 0L, (t, x) -> t + if(x.failed & f.bit > 0 AND x.failed & s.applied = 0, x.toxic, 0))
  FROM steps s JOIN {filters} f ON s.applied & f.bit = 0 JOIN {cells} c ON c.part = s.part
)
SELECT * FROM steps WHERE step > 0
"""


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by language and by the set of filters that they fail.

    `failed` has bit k set for the filter number k, repeated texts last. A NULL text
    counts as empty, a NULL language as ''. Of rows with equal texts only one
    with the smallest id is no repetition. Copies are counted before they
    meet, so a text in a third of all documents takes no more room than others.
    """
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    failed = " + ".join(f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(TEXT_FILTERS.values()))
    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", words)
    judged = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.expr(failed).alias("failed"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["digest", "part", "failed", "good", "toxic"]
    copies = (
        judged.join(marks, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy(*kinds)
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
        .withColumn("is_first", (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("int"))
    )
    repeated = F.col("failed") + F.lit(1 << len(TEXT_FILTERS))
    both = F.array(
        F.struct("failed", F.col("is_first").cast("bigint").alias("n")),
        F.struct(repeated.alias("failed"), (F.col("n") - F.col("is_first")).alias("n")),
    )
    cells = copies.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return cells.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """One row for each part, order of all filters and step, with what that step keeps and removes.

    `cells` has columns part, failed, n, good and toxic; letter k names bit k of
    `failed`. `redundant` documents fail the step's filter but went earlier;
    `unique_fails` fail no other; `shapley` adds up what the filter removes in all orders.
    """
    spark = cells.sparkSession
    grouped = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    filters = spark.createDataFrame([(letter, 1 << bit) for bit, letter in enumerate(letters)], "letter string, bit int")
    # Each level of the recursion reads the cells again, so they are stored before, and its rows after.
    steps = stored(spark.sql(_EXTEND, cells=stored(grouped, "filter-cells"), filters=filters), "filter-steps")
    orders = steps.where(F.col("step") == len(letters)).select(
        "part",
        F.col("filters").alias("filter_order"),
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(len(letters))), lambda k: F.substring("filters", F.lit(1), k))).alias("filters"),
    )
    return (
        orders.join(steps, ["part", "filters"])
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
        )
    )


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all filters over the documents of each language."""
    cells = failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit_orders(cells, "".join(TEXT_FILTERS) + REPEATED)

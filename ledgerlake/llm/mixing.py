"""Mixing documents to target weights of domains, with soft membership.

A document need not belong to one domain: a classifier trained on a labelled
table gives its probability of each. A rate for every document, the expected
number of its copies in the mixture, then makes the expected tokens of each
domain meet their targets. Projected gradient steps on the squared differences
find the rates; each step needs only the domains' totals, so documents never
leave the executors. Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_table, stored

log = logging.getLogger(__name__)

#: About so many labelled documents of each domain are used for learning.
SAMPLE_PER_DOMAIN = 1000
WORD_FEATURES = 1 << 12
#: Exponent that lifts the shares of small domains in the default targets.
TEMPERATURE = 0.7
#: Growth of the largest domain, so that documents of mixed membership keep a rate of 1 or more.
HEADROOM = 1.05
MAX_STEPS, STORED_EVERY, TOLERANCE = 40, 8, 1e-3


def _words(text_col: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+"), lambda w: w != "")


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[str], DataFrame]:
    """(domains, table of doc_id, tokens and the probability `p` of each domain).

    `labelled` has ids and a domain; NULL domains teach nothing. With fewer than
    two domains every document belongs to the only one.
    """
    labelled = labelled.where(F.col("domain").isNotNull())
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    domains = sorted(sizes) or ["all"]
    words = docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words"))
    counted = words.select("doc_id", F.size("words").cast("bigint").alias("tokens"), "words")
    if len(domains) < 2:
        return domains, stored(counted.select("doc_id", "tokens", F.array(F.lit(1.0)).alias("p")), "posteriors")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    share = F.lit(0.0)
    for domain, size in sizes.items():
        share = F.when(F.col("domain") == domain, min(1.0, SAMPLE_PER_DOMAIN / size)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
    hashing = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="features")
    marks = sample.select(F.col(id_col).alias("doc_id"), number.alias("label"))
    examples = hashing.transform(words.join(F.broadcast(marks), "doc_id"))  # SAMPLE_PER_DOMAIN bounds them
    model = LogisticRegression(maxIter=20, regParam=0.01).fit(stored(examples.select("features", "label"), "examples"))
    scored = model.transform(hashing.transform(counted))
    return domains, stored(scored.select("doc_id", "tokens", vector_to_array("probability").alias("p")), "posteriors")


def default_targets(totals: list[float], temperature: float = TEMPERATURE) -> list[float]:
    """Tokens wanted of each domain: tempered shares, at a size where no domain shrinks."""
    weights = [t**temperature for t in totals]
    size = max((t / w for t, w in zip(totals, weights) if w), default=0.0)
    return [HEADROOM * w * size for w in weights]


def fit_rates(posteriors: DataFrame, n_domains: int, targets: list[float] | None = None) -> DataFrame:
    """`posteriors` with a nonnegative `rate` for which expected domain tokens meet `targets`.

    Targets that no rates can reach are met as nearly as squared differences,
    weighted by the domains' present sizes, allow; what is missed is logged.
    """
    share = [F.col("p")[k] for k in range(n_domains)]

    def totals_of(df: DataFrame) -> list[float]:
        sums = [F.coalesce(F.sum(F.col("tokens") * F.col("rate") * s), F.lit(0.0)) for s in share]
        return list(df.agg(*(s.alias(f"t{k}") for k, s in enumerate(sums))).first())

    rated = posteriors.withColumn("rate", F.lit(1.0))
    present = totals = totals_of(rated)
    targets = targets or default_targets(present)
    for step in range(1, MAX_STEPS + 1):
        gaps = [(t - want) / size if size else 0.0 for t, want, size in zip(totals, targets, present)]
        if max(map(abs, gaps)) < TOLERANCE:
            break
        slope = sum((s * gap for s, gap in zip(share, gaps)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        if step % STORED_EVERY == 0:
            rated = stored(rated, "rates")
        totals = totals_of(rated)
    else:
        log.warning("tokens %s of the domains still miss the targets %s after %d steps", totals, targets, MAX_STEPS)
    return rated


def copies(rate: Column, id_col: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate; it depends on the id alone."""
    return F.floor(rate + F.pmod(F.xxhash64(id_col, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)).cast("int")


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, domain, tokens, rate, copies) for every document.

    `targets` gives the tokens wanted of each domain, 0 where it names none; by
    default small domains are lifted. A text that is empty or NULL has no tokens.
    """
    domains, posteriors = domain_posteriors(docs, labelled, id_col, text_col)
    wanted = [float(targets.get(d, 0)) for d in domains] if targets is not None else None
    rated = fit_rates(posteriors, len(domains), wanted)
    likeliest = F.array(*map(F.lit, domains))[(F.array_position("p", F.array_max("p")) - 1).cast("int")]
    return rated.select(
        "doc_id", likeliest.alias("domain"), "tokens", "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies")
    )


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids and languages of the documents that the label table covers."""
    return docs.join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and number of copies of every document for a mixture that lifts small languages."""
    docs = read_table(spark, folder, "documents")
    return mix_documents(docs, labelled_languages(docs, read_table(spark, folder, "labels")))

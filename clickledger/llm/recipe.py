"""Corpus preparation settings and helpers shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clickledger.llm import mixing, toxicity
from clickledger.llm.url_filters import ALLOW, BLOCK, UrlRule

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

SITE_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder, such as `documents`, `pages` or `labels`."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def is_held_out(doc_id: str) -> Column:
    """Return whether a document is in the 25% holdout split reserved for evaluation."""
    return crc32(col(doc_id).cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, corpus: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the holdout split."""
    labels = read_table(spark, corpus, "labels").filter(~is_held_out("doc_id"))
    return toxicity.train(read_table(spark, corpus, "documents"), labels)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_copies(
        sizes, mixing.compute_source_targets(sizes, weights, MIX_SHARE, MAX_COPIES)
    )

"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the output of the previous stage, and the corpus folder with the
auxiliary tables `labels` and `benchmark`. It preserves all input columns, including extra ones.
Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm import (
    decontamination,
    mixing,
    recipe,
    secret_scan,
    simhash,
    toxicity,
)
from clickledger.session import build_session
from clickledger.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier trained on the corpus.

    Only the text is used, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return toxicity.drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster.

    Null and empty texts form one cluster. A duplicate row is kept once, as is one with a null ID.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Only the text is used, even for rows with null or duplicate IDs. Null and empty texts are kept.
    """
    leaks_df = decontamination.find_leaks(
        docs, recipe.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaked(docs, leaks_df)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for the modified texts.

    All rows are kept, even duplicates. Rows without a secret are unchanged, including their nulls.
    """
    return secret_scan.mask_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words.

    Null sources and IDs are treated as regular values, and rows with the same source and ID get
    the same number of copies. Null and empty texts count as zero words and are sampled at their
    source's rate.
    """
    return mixing.apply_copies(docs, recipe.build_mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix. Each stage is stored as Parquet in `spark.checkpoint.dir` and reread."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training mix of a corpus folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

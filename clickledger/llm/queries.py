"""Reports that each apply one operator to a full table in a corpus folder."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from clickledger.llm import (
    decontamination,
    embedding_dedup,
    license_scan,
    mixing,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filters,
    warc_reader,
    warc_writer,
)
from clickledger.llm.license_signatures import BASE_SIGNATURES
from clickledger.llm.recipe import (
    SITE_RULES,
    is_held_out,
    build_mix_plan,
    read_table,
    train_toxicity_model,
)
from clickledger.llm.secret_rules import BASE_RULES
from clickledger.sources.folders import Folder, scratch_folder


def archived_pages(
    spark: SparkSession, corpus: str, store: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `store` or a scratch folder, and report their records."""
    folder = Folder(spark, store) if store else scratch_folder(spark, "archives")
    pages = read_table(spark, corpus, "pages")
    archives = warc_writer.write_archives(pages, folder, datetime.now(UTC))
    records = warc_reader.read_records(warc_reader.read_index(archives)).select(
        "record_id",
        "record_type",
        "refers_to",
        col("headers")[warc_writer.PAGE_ID_HEADER.lower()]
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc_reader.with_originals(
        records, ["page_id", "payload_bytes", "payload_digest"]
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and closest match."""
    docs = read_table(spark, corpus, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, corpus, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        expr(
            "max(struct(1 - distance / item_words AS similarity, item_id)) AS closest"
        ),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(closest.similarity, 0) AS similarity",
            "closest.item_id",
        )
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the word count each document adds to the training mix, and its source's target."""
    plan = build_mix_plan(read_table(spark, corpus, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's toxicity score, predicted label and holdout flag."""
    score = train_toxicity_model(spark, corpus).score("text")
    scored = read_table(spark, corpus, "documents").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page's URL by a site `rule`, falling back to the boilerplate rules."""
    rules = url_filters.build_rule_table(
        spark, SITE_RULES + url_filters.BOILERPLATE_RULES
    )
    classified = url_filters.classify_urls(read_table(spark, corpus, "pages"), rules)
    is_site_rule = col("rule").isin([rule.pattern for rule in SITE_RULES])
    return classified.withColumn("rule", when(is_site_rule, col("rule")))


def token_lengths(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each token length's document count, quantile and total with that length as a limit."""
    docs = read_table(spark, corpus, "documents")
    histogram = token_counts.compute_length_histogram(
        docs, token_counts.Tokenizer.from_file(tokenizer)
    )
    return token_counts.compute_length_profile(histogram)


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each vector's links and cluster at cosine similarity 0.9, flagging representatives."""
    clusters = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, corpus, "embeddings")
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_notices(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the licenses in each document, with match positions for the four base families.

    Base families remain in the labels even when a more specific signature suppresses them.
    """
    scanned = license_scan.find_licenses(read_table(spark, corpus, "documents"))
    base = F.filter(
        "detections", lambda detection: detection["signature"] < len(BASE_SIGNATURES)
    )
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's secret spans, with counts and a checksum for the three base rules."""
    scanned = secret_scan.find_secrets(read_table(spark, corpus, "documents"))
    base = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    counts = (
        expr(
            f"bigint(size(filter(spans, span -> span.rule = {rule_id}))) AS n_{rule.kind}"
        )
        for rule_id, rule in enumerate(BASE_RULES)
    )
    return scanned.select(
        "doc_id",
        *counts,
        sha2(_format_spans(base), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, corpus, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )

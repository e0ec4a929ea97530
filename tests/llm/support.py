"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "id",
        "key",
        "size",
        "score",
        "spans",
        "block",
        "bit",
        "salt",
        "salts",
        "copies",
    ),
    *(
        "text_hash",
        "fingerprint",
        "component_id",
        "nth",
        "length",
        "token",
        "host",
        "digest",
    ),
    *("labels", "target", "toxic", "a.b"),
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate seeded random text from a large vocabulary mixed with a few stop words."""
    rng = random.Random(str(seed))
    syllables = "ba be bo da di ka ko la li lu ma me mo na ni ra re ro sa si ta to vé zö".split()
    return " ".join(
        (
            rng.choice(("the", "of", "and"))
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of `doc_id`, `text` and optionally `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like internal ones, which an operator must ignore and preserve."""
    return df.withColumns(
        {name: lit("x") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to its connected component by propagating labels until convergence."""
    labels = {node: node for node in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def query_corpus(corpus_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus folder."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.sql(query).to_arrow_table()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))

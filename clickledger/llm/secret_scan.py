"""Detect and mask credentials in text, entirely inside the JVM.

Each rule's regex is compiled to a Boolean query over a trigram index. The regex then runs only on
the candidate documents from the postings. Rules without a required trigram run on every document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clickledger.llm import trigrams
from clickledger.llm.expressions import nested_literal, let, find_match_spans
from clickledger.llm.secret_rules import RULES, SecretRule
from clickledger.sources.store import materialize

_RULE_ARRAY_TYPE = (
    "array<struct<kind string, pattern string, value_group int, min_length int,"
    " number int, query int>>"
)


def _verified(text: Column, rule: Column) -> Column:
    """Return the valid match spans for one rule. Struct field order determines their sort order."""

    def validate_span(span: Column, value: Column) -> Column:
        detection = struct(
            span["start"].alias("start"),
            rule["number"].alias("rule"),
            span["end"].alias("end"),
            rule["kind"].alias("kind"),
        )
        return when(length(value) >= rule["min_length"], detection)

    def filter_by_min_length(spans: Column) -> Column:
        values = regexp_extract_all(text, rule["pattern"], rule["value_group"])
        valid = F.filter(
            zip_with(spans, values, validate_span), lambda span: span.isNotNull()
        )
        return when(size(spans) > 0, valid).otherwise(array())

    return let(find_match_spans(text, rule["pattern"]), filter_by_min_length)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each row of `docs` as a `row` struct alongside its secret `spans`."""
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    indexed = [query for query in queries if query != trigrams.MATCH_ALL]
    if index is None:
        index = trigrams.postings(
            docs, {t for query in indexed for t in query.trigrams()}
        )
    candidates = materialize(
        trigrams.find_candidate_blocks(index, indexed), "secret-candidates"
    )

    rule_records = [
        rule._asdict()
        | {"number": n, "query": indexed.index(query) if query in indexed else None}
        for n, (rule, query) in enumerate(zip(rules, queries))
    ]

    def is_applicable(rule: Column) -> Column:
        is_candidate = get("bitmaps", rule["query"]).bitwiseAND(col("bit")) != 0
        return rule["query"].isNull() | is_candidate

    text = coalesce("row.text", lit(""))
    active_rules = F.filter(
        nested_literal(rule_records, _RULE_ARRAY_TYPE), is_applicable
    )
    spans = sort_array(
        flatten(transform(active_rules, lambda rule: _verified(text, rule)))
    )
    rows = docs.select(struct("*").alias("row"), *trigrams.block_and_bit(col("doc_id")))
    return rows.join(candidates, "block", "left").select("row", spans.alias("spans"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan the full `text` of each row and return its `doc_id` and secret `spans`.

    Each span covers a full regex match and has a `kind`, a `rule` index, and `start` and exclusive
    `end` offsets in code points. Spans are sorted by start, then by rule. Matches of one rule are
    leftmost and non-overlapping; matches of different rules may overlap. Null and empty texts have
    no spans. Null ids and duplicate rows are scanned normally, other columns are ignored, and
    empty input produces an empty result.

    Pass a precomputed `trigrams.postings(docs)` as `index` to avoid rebuilding it.
    """
    return _scan_documents(docs, rules, index).select("row.doc_id", "spans")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans in `text` with a single `mask`."""
    # With starts and ends sorted independently, unmasked gaps occur exactly where an end precedes
    # the next start.
    ends = array_prepend(sort_array(spans["end"]), 0)
    starts = array_append(sort_array(spans["start"]), length(text))
    gaps = F.filter(
        zip_with(
            ends, starts, lambda a, b: struct(a.alias("after"), (b - a).alias("length"))
        ),
        lambda gap, n: (gap["length"] > 0) | (n == 0) | (n == size(spans)),
    )

    def extract_gaps(characters: Column) -> Column:
        return transform(
            gaps,
            lambda gap: array_join(
                F.slice(characters, gap["after"] + 1, gap["length"]), ""
            ),
        )

    masked_text = array_join(let(split(text, ""), extract_gaps), mask)
    return when(size(spans) > 0, masked_text).otherwise(text)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in `text` with `mask`, preserving all rows and columns of `docs`.

    `length_column` is recomputed for rows whose text changes. Rows without secrets, including
    those with null text, are unchanged.
    """
    row = col("row")
    masked_text = let(col("spans"), lambda spans: mask_spans(row["text"], spans, mask))
    rows = _scan_documents(docs, rules, None).select(row, masked_text.alias("text"))
    columns = {name: row[name] for name in docs.columns} | {"text": col("text")}
    if length_column in columns:
        new_length = when(col("text") != row["text"], length("text"))
        columns[length_column] = coalesce(new_length, row[length_column])
    return rows.select(*(column.alias(name) for name, column in columns.items()))

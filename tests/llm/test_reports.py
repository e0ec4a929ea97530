"""Tests for sample corpus reports against SQL and regex reference implementations."""

import hashlib
import re

import pytest

from clickledger.llm import queries, queries_sql
from tests.llm.support import query_corpus
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.license_notices, queries_sql.BASE_LICENSE_NOTICES),
    ],
    ids=["archives", "urls", "licenses"],
)
def test_report_matches_sql_reference(spark, data_dir, report, statement):
    expected = query_corpus(data_dir / "sf0.1", statement)
    actual = report(spark, str(data_dir / "sf0.1")).select(expected.column_names)
    assert_same_rows(actual, expected)


def test_secret_counts_and_checksums(spark, data_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
    }
    detectors["hex"] = ("[0-9a-f]+", 0, 16)
    expected = set()
    for doc_id, text in rows(
        query_corpus(data_dir / "sf0.01", "FROM documents"), "doc_id", "text"
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in detectors.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            f"{k}:{start}:{end}"
            for k, start, end in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in detectors]
        expected.add(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    actual = queries.secret_spans(spark, str(data_dir / "sf0.01")).drop("spans")
    assert set(rows(actual)) == expected

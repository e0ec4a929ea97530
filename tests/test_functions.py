"""Tests comparing column functions with plain Python. All addresses and names are synthetic."""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clickledger.functions.hashing import hashed_email, hash_name, normalize_email
from clickledger.functions.strict_json import parse_json_envelope, extract_valid_object
from clickledger.functions.text import WHITESPACE, truncate_text, strip_to_null
from clickledger.functions.utc import utc_date, format_utc_timestamp
from clickledger.options import DOTLESS_DOMAINS


def evaluate(spark, expression, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return df.select(expression).toArrow().column(0).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest() if text else None


EMAIL_NORMALIZATION_CASES = {
    " Made.Up+ads@Gmail.com ": "madeup@gmail.com",
    "\tmade.up@gmail.com\xa0": "madeup@gmail.com",
    "a.b+c+d@googlemail.com": "ab@googlemail.com",
    "A.B+x@Example.com": "a.b+x@example.com",
    "+x@gmail.com": "@gmail.com",
    "@example.com": "@example.com",
    "a.b@c@gmail.com": "a.b@c@gmail.com",
    "a.b@mail.gmail.com": "a.b@mail.gmail.com",
    "😀.É@gmail.com": "😀é@gmail.com",
    "a@@": "a@@",
    "a b@example.com": "a b@example.com",
    "nobody": None,
    "user@ ": None,
    "@": None,
    "": None,
    None: None,
}


def test_normalizes_and_hashes_emails(spark):
    addresses = list(EMAIL_NORMALIZATION_CASES)
    expected = list(EMAIL_NORMALIZATION_CASES.values())
    assert (
        evaluate(spark, normalize_email("value", DOTLESS_DOMAINS), addresses)
        == expected
    )
    hashes = evaluate(spark, hashed_email("value", DOTLESS_DOMAINS), addresses)
    assert hashes == [sha256(email) for email in expected]


def test_normalize_email_preserves_dots_without_dotless_domains(spark):
    assert evaluate(spark, normalize_email("value", ()), ["a.b@gmail.com"]) == [
        "a.b@gmail.com"
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITESPACE + "​aZÉİΣσß😀.'-", max_size=8), min_size=30, max_size=60
    )
)
def test_name_normalization_and_hashing_match_python(spark, names):
    assert evaluate(spark, strip_to_null("value"), names) == [
        name.strip() or None for name in names
    ]
    hashes = evaluate(spark, hash_name("value"), names)
    assert hashes == [sha256(name.strip().lower()) for name in names]


def test_long_text_is_hashed_without_truncation(spark):
    name = "Ab" * 50_000 + "c"
    assert evaluate(spark, hash_name("value"), [name]) == [sha256(name.lower())]


def test_truncation_limit_counts_code_points_and_includes_ellipsis(spark):
    texts = ["😀" * 10, "😀" * 11, "", None]
    expected = ["😀" * 10, "😀" * 7 + "...", "", None]
    assert evaluate(spark, truncate_text(col("value"), 10), texts) == expected


def test_dates_and_timestamps_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 6, 15, 23, 59, 59, 999_999, UTC),
        datetime(2025, 4, 5, 14, 45, tzinfo=UTC),
        datetime(2025, 4, 5, 15, 15, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2999, 1, 1, tzinfo=UTC),
    ]
    utc_type = pa.timestamp("us", "UTC")
    expected = [ts.isoformat(" ", "seconds") for ts in timestamps]
    assert (
        evaluate(spark, format_utc_timestamp("value"), timestamps, utc_type) == expected
    )
    assert evaluate(spark, utc_date("value"), timestamps, utc_type) == [
        ts.date() for ts in timestamps
    ]


# The malformed JSON samples are synthetic.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"n": 1}', {"n": 1, "parts": None}),
        (' {\n"n": null, "more": [1]}\n', {"n": None, "parts": None}),
        ('{"parts": [{"n": 2}, null]}', {"n": None, "parts": [{"n": 2}, None]}),
        *(
            (text, None)
            for text in [None, "", " ", "null", "3", '"text"', "[]", '[{"n": 1}]']
        ),
        *(
            (text, None)
            for text in ['{"n": 1', '{"n": 1} x', '{"n": 1}]}', "{},{}", "{}{}"]
        ),
        *(
            (text, None)
            for text in ["{'n': 1}", '{"n": "1"}', '{"parts": {}}', '{"x": NaN}']
        ),
        ('{"parts": [{"n": 1.5}]}', None),
    ],
)
def test_strict_json_accepts_only_one_complete_object_matching_schema(
    spark, text, expected
):
    schema = "struct<n: int, parts: array<struct<n: int>>>"
    df = spark.createDataFrame(pa.table({"text": pa.array([text], pa.string())}))
    parsed_df = df.withColumn("envelope", parse_json_envelope(col("text"), schema))
    result_df = parsed_df.select(extract_valid_object("envelope", schema))
    assert result_df.toArrow().column(0).to_pylist() == [expected]

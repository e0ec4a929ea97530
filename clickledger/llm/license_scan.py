"""Detect license notices in text using ordered signatures, entirely inside the JVM.

Signatures are prefiltered by keyword: a regex runs only on documents that contain its keyword.
Notices often match several signatures: "cc by nc 4 0" also contains "cc by". A detection is
therefore suppressed if it is contained in another of equal or higher priority.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    exists,
    flatten,
    inline,
    least,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)

from clickledger.llm.expressions import nested_literal, let, find_match_spans
from clickledger.llm.license_signatures import SIGNATURES, Signature

# ASCII characters other than letters and digits separate words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_KEYWORD_INDEX_TYPE = (
    "map<string, array<struct<number int, label string, pattern string, priority int>>>"
)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _find_matches(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return all matches, sorted so that each comes after every match that could suppress it."""
    keyword_index = defaultdict(list)
    for signature_idx, (label, keyword, pattern, priority) in enumerate(signatures):
        whole_word_pattern = f"(?i)(?<![^ ])(?:{pattern})(?![^ ])"
        keyword_index[keyword].append(
            {
                "number": signature_idx,
                "label": label,
                "pattern": whole_word_pattern,
                "priority": priority,
            }
        )

    def match_signature(text: Column, signature: Column) -> Column:
        return transform(
            find_match_spans(text, signature["pattern"], _count_spaces),
            lambda span: struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                (-signature["priority"]).alias("highest_first"),
                signature["number"].alias("signature"),
                signature["label"].alias("label"),
                signature["priority"].alias("priority"),
                (span["end"] + 1).alias("end"),
            ),
        )

    def match_candidates(text: Column) -> Column:
        keywords = nested_literal(list(keyword_index), "array<string>")
        matched_keywords = array_intersect(split(lower(text), " "), keywords)
        candidates = flatten(
            transform(
                matched_keywords,
                lambda word: nested_literal(keyword_index, _KEYWORD_INDEX_TYPE)[word],
            )
        )
        return sort_array(
            flatten(
                transform(
                    candidates, lambda signature: match_signature(text, signature)
                )
            )
        )

    return let(array_join(words, " "), match_candidates)


def _mark_suppressed_matches(matches: Column) -> Column:
    """Mark each match that is contained in an earlier match of equal or higher priority.

    Matches of the same signature never overlap, so only a few can start within the length of the
    longest match. This bounds the lookback window regardless of the total number of matches.
    """

    def mark_matches(lookback: Column) -> Column:
        def to_detection(match: Column, idx: Column) -> Column:
            preceding = F.slice(
                matches, idx - least(idx, lookback) + 1, least(idx, lookback)
            )
            suppressed = exists(
                preceding,
                lambda outer: (outer["end"] >= match["end"])
                & (outer["priority"] >= match["priority"]),
            )
            fields = ("label", "signature", "priority", "start", "end")
            return struct(
                *(match[f].alias(f) for f in fields), suppressed.alias("suppressed")
            )

        return transform(matches, to_detection)

    max_length = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(max_length * size(array_distinct(matches["signature"])), mark_matches)


def find_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each row of `docs`.

    Signatures match whole words anywhere in `text`, regardless of ASCII case and word separators.
    A detection has a `label`, its `signature` index, a `priority`, `start` and exclusive `end` word
    offsets, and a `suppressed` flag. Ties go to the earlier signature. `labels` holds the sorted,
    distinct labels of unsuppressed detections, and `score` is the highest priority divided by 100.

    Null and empty texts have no words and score 0. Each row is scanned independently, even if its
    id is null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """

    def scan(words: Column) -> Column:
        detections = let(_find_matches(words, signatures), _mark_suppressed_matches)
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    words = array_remove(split(coalesce("text", lit("")), _SEPARATORS), "")
    scanned = docs.select("doc_id", inline(transform(array(words), scan)))
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct(unsuppressed["label"])),
            "score": zeroifnull(array_max("detections.priority")) / 100,
        }
    )

"""Test the keyword-prefiltered license scan against a brute-force scan, on synthetic notices."""

import random
import re

from clickledger.llm.license_scan import find_licenses
from clickledger.llm.license_signatures import SIGNATURES, Signature
from tests.llm.support import (
    documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0", "unspecified"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "MIT\n\tLICENSE or BSD-3-Clause": ["bsd-3-clause", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this": [
        "mit"
    ],
    "Tous droits réservés. All Rights Reserved.": ["proprietary"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "submit license, occ by, mit licenses, mit\u00a0license": [],
}


def brute_force_detections(text: str, signatures) -> list[tuple]:
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
    )
    matches = [
        (
            index,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
        )
        for index, signature in enumerate(signatures)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    ]

    def suppresses(outer: tuple, inner: tuple) -> bool:
        ranks = [
            (signatures[n].priority, end - start, -n)
            for n, start, end in (outer, inner)
        ]
        return outer[1] <= inner[1] and inner[2] <= outer[2] and ranks[0] > ranks[1]

    return sorted(
        (*inner, any(suppresses(outer, inner) for outer in matches))
        for inner in matches
    )


def assert_matches_brute_force(spark, texts: list[str], signatures) -> None:
    result_df = find_licenses(documents(spark, list(enumerate(texts))), signatures)
    for doc_id, detections in rows(result_df, "doc_id", "detections"):
        actual = sorted(
            (d["signature"], d["start"], d["end"], d["suppressed"]) for d in detections
        )
        assert actual == brute_force_detections(texts[doc_id], signatures)


def test_assigns_most_specific_label(spark):
    result_df = find_licenses(documents(spark, list(enumerate(NOTICES))))
    assert dict(rows(result_df, "doc_id", "labels")) == dict(
        enumerate(NOTICES.values())
    )
    assert not uses_python_workers(result_df)


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.sample(list(NOTICES), 4)) for _ in range(20)]
    for signature in SIGNATURES:
        for alternative in signature.pattern.replace("[cs]", "s").split("|"):
            texts.append(re.sub(r"\(\?:[^()]*\)\?|\[\^ \]|\{[\d,]+\}", "", alternative))
    assert len(SIGNATURES) > 200
    assert_matches_brute_force(spark, texts, SIGNATURES)


def test_suppression_requires_containment_and_priority(spark):
    rng = random.Random(0)
    patterns = ["a", "a b", "a b", "b a", "a(?: b)+", "(?:c )?a b c", "a [^ ]+ [^ ]+ a"]
    signatures = [
        Signature("x", "a", pattern, rng.choice([1, 2])) for pattern in patterns
    ]
    texts = [" ".join(rng.choices("abbc", k=40)) for _ in range(50)]
    assert_matches_brute_force(spark, texts, signatures)


def test_handles_edge_case_rows(spark):
    data = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "_é-É_"),
        (3, generate_text(1, 200_000) + " cc-by"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*data, (4, "MIT license. " * 20_000)])
    )
    result_df = find_licenses(docs_df).selectExpr(
        "doc_id", "n_words", "size(detections)", "array_max(detections.start)", "score"
    )
    assert rows(result_df) == [
        (1, 0, 0, None, 0),
        (2, 0, 0, None, 0),
        (2, 0, 0, None, 0),
        (3, 200_002, 1, 200_000, 0.5),
        (4, 40_000, 40_000, 39_998, 0.5),
        (None, 2, 0, None, 0),
    ]
    assert find_licenses(documents(spark, [])).isEmpty()

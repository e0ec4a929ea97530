"""Column expressions for scanning text. All of them run inside the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    from_json,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def text_or_empty(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dictionaries as a single literal to keep the query plan small."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return transform(array(value), body)[0]


def _prefix_sums_from(start: Column, numbers: Column) -> Column:
    """Return the prefix sums of `numbers`, with `start` as the initial value and first element."""
    return aggregate(
        numbers, array(start), lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending copies the array, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def accumulate_block(block: Column, offset: Column) -> Column:
        return F.slice(_prefix_sums_from(offset, block), 2, size(block))

    def accumulate_all_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(_prefix_sums_from(lit(0), block_sums), 1, size(blocks))
        return flatten(zip_with(blocks, offsets, accumulate_block))

    return let(let(numbers, split_into_blocks), accumulate_all_blocks)


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return leftmost non-overlapping matches as structs of `start`, exclusive `end` and `match`.

    Offsets are in code points by default, or in whatever unit `length_fn` returns for a substring.
    The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            start = end - length_fn(match)
            return struct(start.alias("start"), end.alias("end"), match.alias("match"))

        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = zip_with(matches, running_totals(end_deltas), to_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_spans)

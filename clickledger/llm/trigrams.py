"""A trigram inverted index, and the translation of regular expressions into Boolean queries on it.

Posting lists are stored as one bitmap per block of 64 ids, marking the documents that contain the
trigram. This distributes frequent trigrams across tasks and lets bitwise AND and OR combine the
postings of 64 documents at once. Both the indexed text and the queries are lowercased.

The queries follow Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import re
import warnings
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as parser
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    exists,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
    zeroifnull,
)

AND, OR = "and", "or"

# A subpattern is expanded into exact strings only while it matches at most this many.
_MAX_EXACT_STRINGS = 12
_CHUNK_BYTES = 512


class Query(NamedTuple):
    """An AND or an OR of trigrams and subqueries."""

    operator: str
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(AND, frozenset())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(AND, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(OR, alternatives)


def _as_query(part: set[str] | Query) -> Query:
    """Convert a set of exact strings to a query requiring all trigrams of at least one string."""
    if isinstance(part, Query):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _expand_character_class(members: Sequence[tuple[Any, Any]]) -> set[str] | Query:
    chars = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = value if opcode is syntax.RANGE else (value, value)
        if last > 127:
            return MATCH_ALL
        chars.update(chr(code).lower() for code in range(first, last + 1))
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _parts(nodes: Iterable[tuple[Any, Any]]) -> Iterator[set[str] | Query]:
    """Yield each subpattern's exact strings, or a query that all of its matches satisfy."""
    for opcode, value in nodes:
        match opcode:
            case syntax.LITERAL:
                yield _expand_character_class([(opcode, value)])
            case syntax.IN:
                yield _expand_character_class(value)
            case syntax.SUBPATTERN:
                yield from _parts(value[-1])
            case syntax.ATOMIC_GROUP:
                yield from _parts(value)
            case syntax.BRANCH:
                yield _merge_alternatives(
                    [_analyze_sequence(branch) for branch in value[1]]
                )
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                min_repeats, max_repeats, body = value
                if (min_repeats, max_repeats) == (0, 1):
                    yield _merge_alternatives([{""}, _analyze_sequence(body)])
                    continue
                unroll_count = min(min_repeats, 3)
                yield from list(_parts(body)) * unroll_count
                if max_repeats > unroll_count:
                    yield MATCH_ALL
            case _:
                yield MATCH_ALL


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> set[str] | Query:
    """Return a sequence's exact strings if there are few, or a query that all matches satisfy."""
    conjuncts, exact_strings = [], {""}
    for part in _parts(nodes):
        if isinstance(part, Query):
            conjuncts += [_as_query(exact_strings), part]
            exact_strings = {""}
        elif len(part) > 1 and len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, part)
            }
    return (
        _all_of([*conjuncts, _as_query(exact_strings)]) if conjuncts else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match of the Java regex `pattern`.

    Returns `MATCH_ALL` if no trigram is required, or if Python might parse the pattern differently.
    """
    if re.search(r"\\v|\[(?:\\.|[^\]\\])*\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def block_and_bit(doc_id: Column) -> tuple[Column, Column]:
    """Map an id to its block and bit mask. Collisions, such as null and 0, only add candidates."""
    long_id = zeroifnull(doc_id.cast("long"))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), long_id.bitwiseAND(63).cast("int")
    )
    return shiftright(long_id, 6).alias("block"), bit.alias("bit")


def postings(docs: DataFrame, trigram_filter: Iterable[str] | None = None) -> DataFrame:
    """Build the index of `docs` (`doc_id`, `text`), with one `bitmap` per `trigram` and `block`.

    Trigrams are taken over UTF-8 bytes. For a one-off scan, `trigram_filter` limits the index to
    those that will be queried. Texts are first split into overlapping chunks to avoid copying a
    long text into every exploded row.
    """
    lowercased = docs.select(*block_and_bit(col("doc_id")), lower("text").alias("text"))
    chunks = lowercased.selectExpr("block", "bit", "binary(text) AS text").selectExpr(
        "block",
        "bit",
        f"""explode(transform(
            sequence(1, length(text) + 1, {_CHUNK_BYTES}),
            start -> substring(text, start, {_CHUNK_BYTES + 2})
        )) AS piece""",
    )
    offsets = chunks.filter("length(piece) >= 3").selectExpr(
        "*", "explode(sequence(1, length(piece) - 2)) AS place"
    )
    trigrams = offsets.selectExpr(
        "block", "bit", "string(substring(piece, place, 3)) AS trigram"
    )
    if trigram_filter is not None:
        trigrams = trigrams.filter(col("trigram").isin(sorted(trigram_filter)))
    return trigrams.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def _query_bitmap(term: Query | str, bitmaps: Column) -> Column:
    if isinstance(term, str):
        return zeroifnull(bitmaps[term])
    operands = (_query_bitmap(subterm, bitmaps) for subterm in term.terms)
    if term.operator == AND:
        return reduce(lambda a, b: a.bitwiseAND(b), operands, lit(-1).cast("long"))
    return reduce(lambda a, b: a.bitwiseOR(b), operands)


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` with a document matching any query, and one `bitmaps` entry per query."""
    query_trigrams = sorted(_all_of(queries).trigrams())
    entries = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(entries)
    )
    bitmaps = array(*(_query_bitmap(query, col("postings")) for query in queries))
    block_bitmaps = blocks.select("block", bitmaps.cast("array<long>").alias("bitmaps"))
    return block_bitmaps.filter(exists("bitmaps", lambda bitmap: bitmap != 0))

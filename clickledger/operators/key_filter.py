"""Prefilter join inputs with a Bloom filter, dropping non-matching rows before the shuffle."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

log = logging.getLogger(__name__)

# With this many keys per 64-bit word, the false positive rate is about 1 in 30.
KEYS_PER_WORD = 8
BITS_PER_KEY = 4

# Caps the broadcast size. Above 16 million keys, more false positives reach the join.
MAX_WORDS = 2**21


def _word_index_sql(key: str, num_words: int) -> str:
    return f"pmod(xxhash64(string({key})), {num_words})"


def _bit_mask_sql(key: str) -> str:
    bit_exprs = (
        f"shiftleft(1L, pmod(hash(string({key}), {n}), 64))"
        for n in range(BITS_PER_KEY)
    )
    return f"({' | '.join(bit_exprs)})"


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter that can be broadcast even when the key set itself is far too large.

    Attributes:
        key: Name of the key column in every table to be filtered.
        words: Filter size in 64-bit words, which scales with the number of keys.
        table: The bitmask (`filter_bits`) for each word index (`filter_word`).
    """

    key: str
    words: int
    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        """Build a filter from the non-null keys of `rows`.

        The keys are counted eagerly and read again on use, so `rows` must be deterministic.
        """
        keys = rows.select(key).dropna()
        required_words = (
            keys.select(approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1
        )
        if required_words > MAX_WORDS:
            log.warning(
                "The filter on %s is overfull, so its join shuffles more rows", key
            )
        num_words = min(required_words, MAX_WORDS)
        keys_by_word = keys.groupBy(
            expr(f"{_word_index_sql(key, num_words)} AS filter_word")
        )
        return cls(
            key,
            num_words,
            keys_by_word.agg(expr(f"bit_or({_bit_mask_sql(key)}) AS filter_bits")),
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose key may be in the filter. A later join must remove false positives."""
        may_match = expr(
            f"{_word_index_sql(self.key, self.words)} = filter_word"
            f" AND ({_bit_mask_sql(self.key)} & ~filter_bits) = 0"
        )
        return rows.join(broadcast(self.table), may_match, "left_semi")

"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current symbol and uses a random bit, determined by the step and the symbol, to
decide whether to advance. Walks over two similar sequences realign after each edit, so their
embeddings have a small Hamming distance. Sampling positions of the embedding gives a hash under
which similar sequences often collide, and repeating both steps raises recall to any target.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

MAX_SAMPLED_POSITIONS = 4
MAX_REPETITIONS = 256

_TRIALS = 400


def random_symbols(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Generate random odd 32-bit codes. The top bit of the product of two codes is unbiased."""
    return rng.integers(0, 2**32, shape, np.uint32) | np.uint32(1)


class LshParams(NamedTuple):
    """The number of sampled positions per embedding and the number of hash repetitions."""

    places: int
    repetitions: int


class CgkHasher(NamedTuple):
    """CGK hash functions, as walk multipliers and sample weights indexed by step and repetition."""

    coins: np.ndarray
    sample_weights: np.ndarray

    @classmethod
    def draw(cls, length: int, num_positions: int, repetitions: int) -> Self:
        """Create a hasher for sequences of `length` symbols, which take about two steps each."""
        rng = np.random.default_rng([length, num_positions])
        shape = (2 * length, repetitions)
        sample_mask = rng.random(shape).argsort(axis=0) < num_positions
        return cls(random_symbols(rng, shape), random_symbols(rng, shape) * sample_mask)

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Hash the sampled embedding positions into one key per repetition and sequence."""
        count, length = sequences.shape
        # The padding symbol 0 always yields a zero bit, so a finished walk never advances.
        padded = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(count) * (length + 1), (self.coins.shape[1], 1))
        keys = np.zeros(positions.shape, np.uint64)
        for multipliers, weights in zip(self.coins, self.sample_weights):
            symbols = padded.take(positions)
            sampled = np.flatnonzero(weights)
            keys[sampled] += symbols[sampled] * weights[sampled, None].astype(np.uint64)
            positions += symbols * multipliers[:, None] >> 31
        return keys


def _apply_random_edits(
    rng: np.random.Generator, sequence: np.ndarray, num_edits: int
) -> np.ndarray:
    """Return a randomly edited copy of `sequence`, padded or truncated to the original length."""
    segments = [[symbol] for symbol in sequence.tolist()]
    positions = rng.choice(len(sequence), num_edits, replace=False)
    for position, new_symbol in zip(positions, random_symbols(rng, num_edits).tolist()):
        segments[position] = ([], [new_symbol], [new_symbol, *segments[position]])[
            rng.integers(3)
        ]
    edited = [symbol for segment in segments for symbol in segment] + [1] * num_edits
    return np.array(edited[: len(sequence)], np.uint32)


def _tune_lsh_params(length: int, num_edits: int, recall: float) -> LshParams:
    rng = np.random.default_rng([length, num_edits])
    originals = random_symbols(rng, (_TRIALS, length))
    edited = np.array(
        [_apply_random_edits(rng, original, num_edits) for original in originals]
    )
    for num_positions in range(MAX_SAMPLED_POSITIONS, 0, -1):
        hasher = CgkHasher.draw(length, num_positions, MAX_REPETITIONS)
        collided = np.logical_or.accumulate(
            hasher.keys(originals) == hasher.keys(edited)
        )
        if (meets_recall := collided.mean(axis=1) >= recall).any():
            return LshParams(num_positions, int(meets_recall.argmax()) + 1)
    return LshParams(0, 1)


# Unlike `functools.cache`, a dict can be pickled for workers that cannot import this package.
_lsh_params_cache: dict[tuple[int, int, float], LshParams] = {}


def effort_for_recall(length: int, edit_share: float, recall: float) -> LshParams:
    """Return LSH parameters that achieve `recall` at the maximum edit ratio, `edit_share`.

    Parameters are tuned by simulation, with `length` rounded up to a standard size since longer
    sequences are harder to match. If too many repetitions are needed, fewer positions are sampled.
    With zero positions, all sequences collide.
    """
    rounded_length = math.ceil(2 ** (math.ceil(2 * math.log2(length)) / 2))
    cache_key = (rounded_length, math.ceil(rounded_length * edit_share), recall)
    if cache_key not in _lsh_params_cache:
        _lsh_params_cache[cache_key] = _tune_lsh_params(*cache_key)
    return _lsh_params_cache[cache_key]


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Uses Myers' bit-parallel algorithm (1999), which stores a column of the distance matrix as two
    bit vectors of positive and negative vertical deltas (`vp`, `vn`). `hp` and `hn` are the
    horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the exact edit distance, start and end of the best match of `pattern` in `text`."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end

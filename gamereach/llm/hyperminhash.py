"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets. A bucket stores only its minimum hash, in
floating-point form: the leading zero count and the ten bits after the first set bit. This takes a
16-bit register where MinHash needs 64 bits. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits that a double can represent exactly.
FRACTION_BITS = 53
SKETCH = np.dtype([("size", "<u4"), ("registers", "<u2", N_BUCKETS)])
# Registers of disjoint, equal-sized sets collide with this probability divided by 2^MANTISSA_BITS.
COLLISION_FACTOR = 0.17
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


# Densification order: entry (i, j) scores bucket i as a donor for empty bucket j, lowest first.
_DONOR_HASHES = _mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    N_BUCKETS, -1
)
_DONOR_RANKS = _DONOR_HASHES.argsort(axis=0).argsort(axis=0).astype(np.uint8)
_DONORS = _DONOR_HASHES.argsort(axis=0)
_BUCKETS = np.arange(N_BUCKETS, dtype=np.uint64)


def split_words(content: bytes) -> list[bytes]:
    """Lowercase A-Z in UTF-8 text and split it on ASCII whitespace."""
    return content.lower().split()


def shingle_set(content: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return all ``width``-word shingles. Shorter texts yield one, or none if they have no words."""
    words = split_words(content)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(content: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in ``shingle_set``, in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, split_words(content)), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(_mix64(hashes))
    return hashes[_is_run_start(hashes)]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers from hashes sorted in ascending order."""
    buckets = hashes >> (64 - BUCKET_BITS)
    is_bucket_min = _is_run_start(buckets)
    fractions = (hashes[is_bucket_min] << BUCKET_BITS) >> (64 - FRACTION_BITS)
    significand, exponent = np.frexp((fractions | 1).astype(np.float64))
    leading_zeros = FRACTION_BITS - exponent
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(N_BUCKETS, np.uint16)
    registers[buckets[is_bucket_min]] = (
        (leading_zeros + 1) << MANTISSA_BITS
    ) | mantissa
    return registers


def filled_registers(sketch: bytes) -> np.ndarray:
    """Pack the index and register value of each non-empty bucket into one integer."""
    registers = np.frombuffer(sketch, SKETCH)["registers"][0]
    return ((_BUCKETS << 16) | registers)[registers > 0].astype(np.int64)


def estimate_jaccard(sketch: np.void, others: np.ndarray) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of a non-empty sketch to ``others``."""
    registers = sketch["registers"]
    other_registers = others["registers"]
    both_filled = (registers > 0) & (other_registers > 0)
    n_matches = np.count_nonzero(both_filled & (registers == other_registers), axis=1)
    ratio = others["size"] / sketch["size"]
    p_collision = COLLISION_FACTOR / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    n_shared = (n_matches - p_collision * np.count_nonzero(both_filled, axis=1)) / (
        1 - p_collision
    )
    return np.maximum(n_shared, 0) / np.count_nonzero(
        registers | other_registers, axis=1
    )


def jaccard_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return an estimate cutoff whose false negative rate at ``similarity`` is <= ``miss_rate``."""
    cdf = 0.0
    for n_matches in range(N_BUCKETS + 1):
        probability = similarity**n_matches * (1 - similarity) ** (
            N_BUCKETS - n_matches
        )
        cdf += math.comb(N_BUCKETS, n_matches) * probability
        if cdf > miss_rate:
            break
    return (max(n_matches, 1) - 0.5) / N_BUCKETS


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme. Sets that match on every register of a band become candidate pairs."""

    n_bands: int
    width: int

    @classmethod
    def tuned(cls, similarity: float, miss_rate: float) -> Banding:
        """Choose the widest bands, then the fewest, that meet ``miss_rate`` at ``similarity``."""
        for width in range(N_BUCKETS, 0, -1):
            for n_bands in range(1, N_BUCKETS // width + 1):
                if (1 - similarity**width) ** n_bands <= miss_rate:
                    return cls(n_bands, width)
        raise ValueError(
            f"{N_BUCKETS} registers cannot find a similarity of {similarity}."
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, or no keys for the empty set.

        The sketch is densified first: each empty bucket is filled from a non-empty donor, chosen in
        the same order for all sets (Shrivastava, 2017). Otherwise, short texts would all collide on
        their empty bands.
        """
        is_filled = registers > 0
        if not is_filled.any():
            return np.empty(0, np.int64)
        donors = _DONORS[_DONOR_RANKS[is_filled].min(axis=0), _BUCKETS].astype(
            np.uint64
        )
        donors[is_filled] = _BUCKETS[is_filled]
        register_hashes = _mix64((_BUCKETS << 32) | (donors << 16) | registers[donors])
        bands = register_hashes[: self.n_bands * self.width].reshape(
            self.n_bands, self.width
        )
        return bands.sum(axis=1).view(np.int64)

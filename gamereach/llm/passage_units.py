"""Split text into hashed units and windows for passage deduplication, with code point offsets."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from enum import Enum

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

DIGEST_BYTES = 16
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
# U+3000 is the highest whitespace code point, so the last entry covers all higher code points.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

Span = tuple[int, int]


class Unit(Enum):
    """The delimiter that ends a unit. It belongs to the unit and is removed with it."""

    LINE = re.compile(r"\n")
    PARAGRAPH = re.compile(r"\n\s*\n")


def normalized_words(text: str) -> list[str]:
    """Split text on whitespace into NFKC-normalised, case-folded words."""
    if unicodedata.is_normalized("NFKC", text):
        return text.casefold().split()
    return [unicodedata.normalize("NFKC", word).casefold() for word in text.split()]


def split_units(text: str, unit: Unit) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield the start, end, digest and word count of each non-blank unit."""
    start = 0
    for end in [*(match.end() for match in unit.value.finditer(text)), len(text)]:
        if words := normalized_words(text[start:end]):
            digest = hashlib.blake2b(
                " ".join(words).encode(), digest_size=DIGEST_BYTES
            ).digest()
            yield start, end, digest, len(words)
        start = end


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


class Windows:
    """Sliding windows of ``width`` words over a text, ignoring line breaks.

    A window's *anchor* is the minimum hash of the shorter n-grams inside it, as in winnowing
    (Schleimer et al., 2003). Identical windows share an anchor, as do most adjacent windows, so
    there are few distinct anchors.
    """

    def __init__(self, text: str, width: int):
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, normalized_words(text))), np.uint64
        )
        self._n_inner = width - (2 * width + 4) // 5 + 1
        if len(word_hashes) < width:
            self.starts = self.ends = self.hashes = self.anchors = np.empty(0, np.int64)
            return
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(np.diff(_IS_SPACE.take(code_points, mode="clip")))
        self.starts = boundaries[::2][: len(word_hashes) - width + 1]
        self.ends = boundaries[1::2][width - 1 :]

        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(
            len(word_hashes), pow(HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

        def hash_ngrams(length: int) -> np.ndarray:
            differences = prefix_sums[length:] - prefix_sums[:-length]
            return (differences * inverse_powers[: len(differences)]).view(np.int64)

        self.hashes = hash_ngrams(width)
        inner_hashes = hash_ngrams(width - self._n_inner + 1)
        self.anchors = sliding_window_view(inner_hashes, len(self.hashes)).min(axis=0)

    def stretches(self) -> list[tuple[int, int, int, int]]:
        """Return ``(start, end, anchor, occurrences)`` for each run of windows sharing an anchor.

        ``occurrences`` is a lower bound on how many times the anchor occurs in the run.
        """
        if not len(self.anchors):
            return []
        changes = np.flatnonzero(self.anchors[1:] != self.anchors[:-1])
        first = np.append(0, changes + 1)
        last = np.append(changes, len(self.anchors) - 1)
        occurrences = (last - first) // self._n_inner + 1
        columns = self.starts[first], self.ends[last], self.anchors[first], occurrences
        return list(zip(*(column.tolist() for column in columns)))

    def within(self, bounds: Iterable[Span]) -> Iterator[tuple[int, int, bytes]]:
        """Return the start, end and digest of each window contained in any span in ``bounds``."""
        in_bounds = np.zeros(len(self.starts), bool)
        for start, end in bounds:
            in_bounds[
                self.starts.searchsorted(start) : self.ends.searchsorted(end, "right")
            ] = True
        digests = np.column_stack([self.anchors, self.hashes])[in_bounds].view(
            f"V{DIGEST_BYTES}"
        )
        columns = self.starts[in_bounds], self.ends[in_bounds], digests.ravel()
        return zip(*(column.tolist() for column in columns))

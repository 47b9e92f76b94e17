"""Text quality signals and the heuristic labelling functions that vote on them."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

GOOD, ABSTAIN, BAD = 1, 0, -1
SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = range(6)
# Characters treated as prose punctuation, in addition to all dashes, brackets and quotation marks.
PROSE_PUNCTUATION = ".,;:'\"?¿¡…、。，；：？"
CATEGORY_KINDS = {
    "Lu": UPPER,
    "L": LOWER,
    "M": LOWER,
    "N": DIGIT,
    "Z": SPACE,
} | dict.fromkeys(("Pd", "Ps", "Pe", "Pi", "Pf"), PUNCTUATION)
# Signals are thermometer-encoded into this many bins over [0, 1]: one feature per threshold reached.
SIGNAL_BINS = 20


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes on one signal, where lower values are better.

    Abstains between the two thresholds and on texts shorter than ``min_words``.
    """

    signal: str
    good_below: float
    bad_above: float
    min_words: int

    def vote(self, text: TextFeatures) -> int:
        if text.n_words < self.min_words:
            return ABSTAIN
        value = text.signals[self.signal]
        return (
            GOOD
            if value < self.good_below
            else BAD if value > self.bad_above else ABSTAIN
        )


# Several functions detect each kind of low-quality text; estimating their accuracies needs this overlap.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", 0.03, 0.08, 5),
    LabellingFunction("non_alphanumerics", 0.08, 0.12, 15),
    LabellingFunction("words_with_symbols", 0.1, 0.3, 10),
    LabellingFunction("words_without_letters", 0.02, 0.3, 15),
    LabellingFunction("capitals", 0.15, 0.6, 5),
    LabellingFunction("top_word", 0.1, 0.25, 20),
    LabellingFunction("small_vocabulary", 0.1, 0.25, 20),
    LabellingFunction("repeated_pairs", 0.15, 0.45, 20),
    LabellingFunction("repeated_fives", 0.05, 0.4, 20),
    LabellingFunction("repeated_lines", 0.01, 0.4, 20),
)


@cache
def _character_kinds() -> np.ndarray:
    def get_kind(category: str) -> int:
        return CATEGORY_KINDS.get(category, CATEGORY_KINDS.get(category[0], SYMBOL))

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(map(cache(get_kind), categories), np.uint8)
    kinds[[code for code in range(0x100) if chr(code).isspace()]] = SPACE
    kinds[list(map(ord, PROSE_PUNCTUATION))] = PUNCTUATION
    return kinds


def _duplicate_ngram_fraction(word_hashes: np.ndarray, width: int) -> float:
    """Return the fraction of ``width``-word n-grams that duplicate an earlier one."""
    n_ngrams = len(word_hashes) - width + 1
    if n_ngrams < 2:
        return 0.0
    ngram_hashes = word_hashes[:n_ngrams]
    for offset in range(1, width):
        ngram_hashes = ngram_hashes * 31 + word_hashes[offset : offset + n_ngrams]
    ngram_hashes = np.sort(ngram_hashes)
    return np.count_nonzero(ngram_hashes[1:] == ngram_hashes[:-1]) / n_ngrams


class TextFeatures:
    """Word hashes and quality ``signals`` for a full text. Each signal is a ratio in [0, 1]."""

    def __init__(self, text: str):
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().split()), np.uint64
        )
        self.n_words = len(word_hashes)
        self.words, self.word_counts = np.unique(word_hashes, return_counts=True)

        kinds = _character_kinds().take(
            np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
        )
        kind_counts = np.bincount(kinds, minlength=SYMBOL + 1).tolist()
        n_visible = max(len(kinds) - kind_counts[SPACE], 1)
        n_words = max(self.n_words, 1)
        word_starts = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE))
        word_masks = np.bitwise_or.reduceat(1 << kinds, word_starts)
        n_alnum_words = np.count_nonzero(
            word_masks & (1 << LOWER | 1 << UPPER | 1 << DIGIT)
        )
        line_counts = Counter(line.strip() for line in text.splitlines())
        self.signals = {
            "symbols": kind_counts[SYMBOL] / n_visible,
            "non_alphanumerics": (kind_counts[SYMBOL] + kind_counts[PUNCTUATION])
            / n_visible,
            "words_with_symbols": np.count_nonzero(word_masks >> SYMBOL)
            / max(len(word_masks), 1),
            "words_without_letters": (len(word_masks) - n_alnum_words)
            / max(len(word_masks), 1),
            "capitals": kind_counts[UPPER]
            / max(kind_counts[UPPER] + kind_counts[LOWER], 1),
            "top_word": (self.word_counts.max(initial=1) - 1) / n_words,
            # The log type-token ratio is nearly independent of text length.
            "small_vocabulary": 1
            - math.log(len(self.words) + 2) / math.log(self.n_words + 2),
            "repeated_pairs": _duplicate_ngram_fraction(word_hashes, 2),
            "repeated_fives": _duplicate_ngram_fraction(word_hashes, 5),
            "repeated_lines": sum(
                len(line) * (n - 1) for line, n in line_counts.items()
            )
            / len(kinds),
        }

    def features(self, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed feature indices, which may collide, and their values.

        Word values are square roots of relative term frequencies, giving them unit L2 norm
        regardless of text length.
        """
        length_signal = math.log2(self.n_words + 1) / SIGNAL_BINS
        signal_hashes = [
            _bin_hashes(name)[: int(value * SIGNAL_BINS)]
            for name, value in {**self.signals, "length": length_signal}.items()
        ]
        hashes = np.concatenate([self.words, *signal_hashes])
        values = np.ones(len(hashes))
        values[: len(self.words)] = np.sqrt(self.word_counts / max(self.n_words, 1))
        return (hashes % n_slots).astype(np.int32), values


@cache
def _bin_hashes(signal: str) -> np.ndarray:
    names = (f"{signal} {bin_idx}".encode() for bin_idx in range(SIGNAL_BINS))
    return np.fromiter(map(xxh3_64_intdigest, names), np.uint64)

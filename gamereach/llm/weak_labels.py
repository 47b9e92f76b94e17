"""Estimate labeller accuracy from agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gamereach.llm.quality_signals import BAD, GOOD

# The priors assume that a labeller accepts most good texts and flags half of the bad ones, and
# that most texts are good. Each prior has the weight of PRIOR_PSEUDOCOUNT observations.
PRIOR_ON_GOOD = 0.95
PRIOR_ON_BAD = 0.5
PRIOR_GOOD_SHARE = 0.8
PRIOR_PSEUDOCOUNT = 4
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """A latent label model with conditionally independent votes. Abstentions are ignored.

    Attributes:
        good_share: The fraction of texts that are good.
        accuracy_on_good: Each labeller's accuracy on the good texts it votes on.
        accuracy_on_bad: Each labeller's accuracy on the bad texts it votes on.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over distinct vote patterns and their counts."""
        p_good = 1 / (1 + np.count_nonzero(votes == BAD, axis=1) ** 3)
        for _ in range(MAX_ITERATIONS):
            model = cls._most_likely(votes, counts * p_good, counts * (1 - p_good))
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> LabelModel:
        def smoothed_rate(hits, misses, prior: float):
            return (hits + PRIOR_PSEUDOCOUNT * prior) / (
                hits + misses + PRIOR_PSEUDOCOUNT
            )

        return cls(
            smoothed_rate(n_good.sum(), n_bad.sum(), PRIOR_GOOD_SHARE),
            smoothed_rate(
                n_good @ (votes == GOOD), n_good @ (votes == BAD), PRIOR_ON_GOOD
            ),
            smoothed_rate(
                n_bad @ (votes == BAD), n_bad @ (votes == GOOD), PRIOR_ON_BAD
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        accuracy_good = self.accuracy_on_good
        accuracy_bad = self.accuracy_on_bad
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(accuracy_good / (1 - accuracy_bad))
            + (votes == BAD) @ np.log((1 - accuracy_good) / accuracy_bad)
        )
        return (1 + np.tanh(log_odds / 2)) / 2

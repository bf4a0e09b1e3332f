"""Estimate the reliability of weak labelers from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from orderlake.llm.logistic import sigmoid

# Priors: a labeler's firing rate on its target class, its firing rate on the other class, and the positive
# class rate. The last value is the strength of each prior, as a pseudo-count of candidates.
_FIRES_RIGHTLY = 0.5
_FIRES_WRONGLY = 0.02
_TRUE_SHARE = 0.1
_BELIEF = 20.0

_MAX_ITERATIONS = 2_000


@dataclass(frozen=True)
class LabelModel:
    """The positive class rate and each labeler's probability of firing on positive and negative candidates."""

    true_share: float
    on_true: np.ndarray
    on_false: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        is_positive_labeler: np.ndarray,
        known_labels: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote patterns using expectation-maximisation.

        Row ``i`` of ``votes`` marks the labelers that fired on ``counts[i]`` candidates. ``is_positive_labeler`` marks
        those that vote for the positive class. ``known_labels`` is 1 or 0 for a labeled pattern, and NaN otherwise.
        """
        prior_on_true = np.where(is_positive_labeler, _FIRES_RIGHTLY, _FIRES_WRONGLY)
        prior_on_false = np.where(is_positive_labeler, _FIRES_WRONGLY, _FIRES_RIGHTLY)
        model = cls(_TRUE_SHARE, prior_on_true, prior_on_false)
        for _ in range(_MAX_ITERATIONS):
            expected_positives = counts * model.truth(votes, known_labels)
            expected_negatives = counts - expected_positives
            previous_model = model
            model = cls(
                (expected_positives.sum() + _BELIEF * _TRUE_SHARE)
                / (counts.sum() + _BELIEF),
                (expected_positives @ votes + _BELIEF * prior_on_true)
                / (expected_positives.sum() + _BELIEF),
                (expected_negatives @ votes + _BELIEF * prior_on_false)
                / (expected_negatives.sum() + _BELIEF),
            )
            if np.abs(model.weights() - previous_model.weights()).max() < 1e-7:
                break
        return model

    def weights(self) -> np.ndarray:
        """Return the intercept (the log odds when no labeler fires), followed by each labeler's log-odds weight."""
        abstain_log_ratios = np.log((1 - self.on_true) / (1 - self.on_false))
        intercept = (
            np.log(self.true_share / (1 - self.true_share)) + abstain_log_ratios.sum()
        )
        return np.concatenate(
            [[intercept], np.log(self.on_true / self.on_false) - abstain_log_ratios]
        )

    def truth(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each vote pattern, using known labels where available."""
        weights = self.weights()
        return np.where(
            np.isnan(known_labels),
            sigmoid(weights[0] + votes @ weights[1:]),
            known_labels,
        )

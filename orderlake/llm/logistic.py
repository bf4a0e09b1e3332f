"""Logistic regression on small count tables that Spark aggregates from the training data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 200
_MAX_STEP_SIZE = 2.0
_MAX_LOG_ODDS = 30.0

# Calibration grid for binning raw scores: points per unit and maximum absolute score.
_GRID, _GRID_REACH = 200, 50.0


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps a raw score to a probability."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, df: DataFrame, score: Column, is_positive: Column) -> "Calibration":
        """Fit the curve to all rows. If there are no positive rows, every probability is close to zero."""
        binned_score = (
            F.round(
                F.least(F.greatest(score, F.lit(-_GRID_REACH)), F.lit(_GRID_REACH))
                * _GRID
            )
            / _GRID
        )
        labeled = df.select(binned_score.alias("point"), is_positive.alias("positive"))
        bin_counts = (
            labeled.groupBy("point")
            .agg(F.count_if("positive"), F.count_if(~F.col("positive")))
            .collect()
        )
        bin_scores, positives, negatives = (
            np.array(sorted(bin_counts), float).reshape(-1, 3).T
        )
        if not positives.any():
            return cls(-_MAX_LOG_ODDS, 0.0)
        # Platt's target smoothing keeps the coefficients finite when the classes are perfectly separable.
        soft_targets = positives * (positives.sum() + 1) / (
            positives.sum() + 2
        ) + negatives / (negatives.sum() + 2)
        features = np.column_stack([np.ones_like(bin_scores), bin_scores])
        return cls(
            *fit_logistic(
                features, soft_targets, positives + negatives, np.zeros(2), 1e-3
            ).tolist()
        )

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for a raw score."""
        return 1 / (1 + F.exp(-(self.intercept + self.slope * score)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior_mean: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights to ``positives`` out of ``totals`` per feature row, L2-regularised towards ``prior_mean``."""
    weights = prior_mean.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (positives - totals * probs) - ridge * (
            weights - prior_mean
        )
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max(initial=0.0)
        weights += step / max(max_logit_change / _MAX_STEP_SIZE, 1.0)
        if max_logit_change < 1e-9:
            break
    return weights

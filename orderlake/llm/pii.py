"""Detect and redact PII with weak supervision, using only built-in DataFrame functions.

Regexes generate candidate spans and labeling functions vote on them. Spark counts each combination of votes and
features across the corpus, producing a table of bounded size. Expectation-maximisation uses these counts to estimate
each labeler's reliability, and the resulting soft labels train a logistic regression span classifier that is applied
as a column expression. Text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm import spans
from orderlake.llm.label_model import LabelModel
from orderlake.llm.logistic import fit_logistic
from orderlake.llm.pii_labelers import DETECTORS, SHAPE_FEATURES, PiiDetector

_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """One detector's label model and its classifier weights for the intercept, votes and shape features."""

    finder: PiiDetector
    label_model: LabelModel
    weights: np.ndarray

    def reliabilities(self) -> dict[str, float]:
        """Return each labeler's contribution to a span's log odds under the label model."""
        names = [*self.finder.supporters, *self.finder.objectors]
        return dict(zip(names, self.label_model.weights()[1:].tolist()))


@dataclass(frozen=True)
class PiiModel:
    """Detects PII in the ``text`` column. Create an instance with ``fit``.

    Methods operate row by row on full texts of any length. Null text has no spans, duplicate rows get identical
    spans, and empty input produces empty output. No other column is read.
    """

    classifiers: Sequence[SpanClassifier]

    def find(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add each text's PII spans as ``output_col``, replacing any existing column of that name.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag set when its
        format alone is conclusive, and the predicted probability ``chance``. Spans are sorted by start, then by
        detector order. Spans from different detectors may overlap.
        """
        return docs.withColumn(output_col, self._spans())

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder like ``[EMAIL]``, preserving other text and nulls."""
        redacted = spans.replace(
            F.col("text"),
            self._spans(),
            lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        return docs.withColumn("text", redacted)

    def _spans(self) -> Column:
        finders = tuple(classifier.finder for classifier in self.classifiers)
        kinds = F.lit([detector.kind for detector in finders])
        weights = F.lit(
            [classifier.weights.tolist() for classifier in self.classifiers]
        )

        def score_candidate(candidate: Column) -> Column:
            contributions = F.transform(
                F.get(weights, candidate["finder"]),
                lambda weight, bit: weight * F.getbit(candidate["evidence"], bit),
            )
            log_odds = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
            return F.struct(
                F.get(kinds, candidate["finder"]).alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "certain")),
                (1 / (1 + F.exp(-log_odds))).alias("chance"),
            )

        scored_spans = F.transform(
            F.sort_array(_find_candidates(finders)), score_candidate
        )
        return F.filter(
            scored_spans, lambda span: span["certain"] | (span["chance"] > 0.5)
        )


def fit(docs: DataFrame, finders: Sequence[PiiDetector] = DETECTORS) -> PiiModel:
    """Fit a model on all candidate spans in ``text``, without labels. Fall back to the priors if none are found."""
    candidates = docs.select(F.inline(_find_candidates(tuple(finders))))
    # Safe to collect: at most one row per detector and combination of its dozen or so flags.
    patterns = sorted(
        candidates.groupBy("finder", "evidence", "certain").count().collect()
    )
    return PiiModel(
        [
            _train(detector, [row for row in patterns if row.finder == idx])
            for idx, detector in enumerate(finders)
        ]
    )


@cache
def _find_candidates(finders: tuple[PiiDetector, ...]) -> Column:
    """Build the candidate spans column. ``evidence`` bit 0 is the intercept (always set), then votes and shape features."""
    text = F.col("text")

    def coalesce_to_empty(array_col: Column) -> Column:
        return F.coalesce(array_col, F.array())

    def extract_candidates(detector: PiiDetector) -> Column:
        predicates = [
            *detector.supporters.values(),
            *detector.objectors.values(),
            *SHAPE_FEATURES.values(),
        ]

        def featurize(span: Column) -> Column:
            return F.struct(
                span["start"].alias("start"),
                F.lit(finders.index(detector)).alias("finder"),
                span["end"].alias("end"),
                (detector.certain(span) if detector.certain else F.lit(False)).alias(
                    "certain"
                ),
                sum(
                    (
                        fn(span).cast("INT") * (2 << bit)
                        for bit, fn in enumerate(predicates)
                    ),
                    1,
                ).alias("evidence"),
            )

        return coalesce_to_empty(
            F.transform(
                spans.matches(text, detector.pattern, _CONTEXT_CHARACTERS), featurize
            )
        )

    by_prefilter = groupby(sorted(finders, key=attrgetter("clue")), attrgetter("clue"))
    return F.concat(
        *(
            coalesce_to_empty(
                F.when(text.rlike(prefilter), F.concat(*map(extract_candidates, group)))
            )
            for prefilter, group in by_prefilter
        )
    )


def _train(detector: PiiDetector, patterns: Sequence[Row]) -> SpanClassifier:
    num_labelers = len(detector.supporters) + len(detector.objectors)
    _, evidence, certain, counts = np.array(patterns, np.int64).reshape(-1, 4).T
    features = (
        evidence[:, None] >> np.arange(1 + num_labelers + len(SHAPE_FEATURES)) & 1
    ).astype(float)
    votes = features[:, 1 : 1 + num_labelers]
    is_positive = np.arange(num_labelers) < len(detector.supporters)
    # Anchor the two latent classes: certain spans are positive, and spans with no positive votes are negative.
    known_labels = np.select(
        [certain == 1, votes @ is_positive == 0], [1.0, 0.0], np.nan
    )
    label_model = LabelModel.fit(votes, counts, is_positive, known_labels)
    # Regularize toward the label model's weights so that unseen patterns fall back to its predictions.
    prior_mean = np.concatenate([label_model.weights(), np.zeros(len(SHAPE_FEATURES))])
    weights = fit_logistic(
        features,
        counts * label_model.truth(votes, known_labels),
        counts,
        prior_mean,
        ridge=1.0,
    )
    return SpanClassifier(detector, label_model, weights)

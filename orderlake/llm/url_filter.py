"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models.

One Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is its length-normalized
log-likelihood ratio, which a calibration curve fitted on held-out URLs converts to a rejection probability.
The n-gram counts stay in Spark tables, so the models scale with the input.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.logistic import Calibration
from orderlake.llm.tasks import (
    lean_staging,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from orderlake.operators.joins import broadcast_if_small, null_safe_join
from orderlake.sources.scratch import Stage, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Safe as start and end markers because neither can occur in a host or path.
_START, _END = "?", "#"

# Uniform prior over characters, used as the base case for smoothing.
_UNIFORM_PROBABILITY = 1 / 256

_CALIBRATION_FOLDS = 5

# Training data filter for each model. The trial models are used for calibration.
_MODEL_FILTERS = {
    "accepted": "NOT is_rejected",
    "rejected": "is_rejected",
    "trial_accepted": "NOT is_rejected AND NOT held_out",
    "trial_rejected": "is_rejected AND NOT held_out",
}

# A broadcast row with a string key uses about as much memory as this many narrow rows.
_ROW_WIDTH = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MarkovModels:
    """Variable-order Markov models with Witten-Bell smoothing and up to ``order`` characters of context.

    For each model, ``grams`` holds n-gram counts and ``contexts`` holds total and distinct next-character counts.
    """

    grams: DataFrame
    contexts: DataFrame
    order: int

    def log_ratios(
        self, urls: DataFrame, accepted: str, rejected: str, stage: Stage
    ) -> DataFrame:
        """Return the rejected-to-accepted log-likelihood ratio for each ``url_key``, in nats per character."""
        padded = urls.select(
            _url_key().alias("url_key"), _pad_url(self.order).alias("padded")
        ).distinct()
        ngrams = stage(padded).select(
            "url_key",
            _explode_longest_ngrams(F.col("padded"), self.order).alias("longest"),
        )
        ratios = stage(
            self._gram_ratios(ngrams.select("longest").distinct(), accepted, rejected)
        )
        # Decimal sums are order-independent, so the join strategy cannot affect the result.
        mean = F.expr(
            "double(sum(CAST(ratio AS DECIMAL(28, 18)))) / count(*) AS log_ratio"
        )
        return (
            _join_lookup_table(ngrams, ratios, "longest").groupBy("url_key").agg(mean)
        )

    def _gram_ratios(
        self, ngrams: DataFrame, accepted: str, rejected: str
    ) -> DataFrame:
        suffixes = ngrams.withColumn(
            "gram", _endings("longest", self.order)
        ).withColumn("context", _ngram_context())
        stat_cols = [
            f"{model}_{stat}"
            for model in (accepted, rejected)
            for stat in ("total", "followers")
        ]
        suffixes = _join_lookup_table(
            suffixes, self.contexts.select("context", *stat_cols), "context"
        )
        suffixes = _join_lookup_table(
            suffixes, self.grams.select("gram", accepted, rejected), "gram"
        ).fillna(0)
        counts_by_length = F.sort_array(
            F.collect_list(F.struct(F.length("gram"), accepted, rejected, *stat_cols))
        )

        def estimate_prob(model: str) -> Column:
            def interpolate(lower_order_prob: Column, level: Column) -> Column:
                total = level[f"{model}_total"]
                successor_count = level[f"{model}_followers"]
                smoothed = (level[model] + successor_count * lower_order_prob) / (
                    total + successor_count
                )
                return F.when(successor_count > 0, smoothed).otherwise(lower_order_prob)

            return F.aggregate("levels", F.lit(_UNIFORM_PROBABILITY), interpolate)

        levels = suffixes.groupBy("longest").agg(counts_by_length.alias("levels"))
        return levels.select(
            "longest",
            F.log(estimate_prob(rejected) / estimate_prob(accepted)).alias("ratio"),
        )


@dataclass(frozen=True)
class UrlModel:
    """Scores URLs by their host and path. Create an instance with ``fit``."""

    models: MarkovModels
    calibration: Calibration

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and ``block_chance`` for each ``url``, replacing existing columns with those names."""
        with lean_staging(pages.sparkSession) as stage:
            ratios = materialize(
                self.models.log_ratios(pages, "accepted", "rejected", stage)
            )
        scored = _with_log_ratio(pages, ratios)
        return scored.withColumn(
            "block_chance", self.calibration.probability(F.col("log_ratio"))
        )


def fit(
    urls: DataFrame, is_rejected: Column, order: int = 5, min_count: int = 20
) -> UrlModel:
    """Train both models on the ``url`` of every row where ``is_rejected`` is not null.

    N-grams are not pruned. A context seen fewer than ``min_count`` times backs off to a shorter one. Calibration
    uses a held-out fifth of the URLs, scored by models trained on the rest. If no held-out URL was rejected,
    all predicted probabilities are near zero.
    """
    labelled = urls.select("url", is_rejected.alias("is_rejected")).filter(
        "is_rejected IS NOT NULL"
    )
    labelled = labelled.withColumn(
        "held_out", F.xxhash64(_pad_url(order)) % _CALIBRATION_FOLDS == 0
    )
    ngrams = labelled.select(
        "is_rejected",
        "held_out",
        _explode_longest_ngrams(_pad_url(order), order).alias("gram"),
    )
    # Shorter n-grams are suffixes of the longest ones, so derive their counts from the aggregated totals.
    ngrams = (
        ngrams.groupBy("is_rejected", "held_out", "gram")
        .count()
        .withColumn("gram", _endings("gram", order))
    )
    counts = [
        F.expr(f"sum(if({predicate}, count, 0))").alias(model)
        for model, predicate in _MODEL_FILTERS.items()
    ]
    totals = [F.sum(model).alias(f"{model}_total") for model in _MODEL_FILTERS]
    successor_counts = [
        F.count_if(F.col(model) > 0).alias(f"{model}_followers")
        for model in _MODEL_FILTERS
    ]
    with lean_staging(urls.sparkSession) as stage:
        ngram_counts = materialize(ngrams.groupBy("gram").agg(*counts))
        contexts = ngram_counts.groupBy(_ngram_context().alias("context")).agg(
            *totals, *successor_counts
        )
        contexts = materialize(
            contexts.filter(
                F.col("accepted_total") + F.col("rejected_total") >= min_count
            )
        )
        models = MarkovModels(ngram_counts, contexts, order)
        holdout = labelled.filter("held_out")
        scored = _with_log_ratio(
            holdout,
            stage(
                models.log_ratios(holdout, "trial_accepted", "trial_rejected", stage)
            ),
        )
        return UrlModel(
            models, Calibration.fit(scored, F.col("log_ratio"), F.col("is_rejected"))
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or
    has no ``://``. Ties in length go to the first rule listed. Existing columns with these names are replaced.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    host, path = _extract_host_and_path()
    no_match = F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    parsed = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(
        parsed, F.coalesce(*rule_matches, no_match), ["rule", "verdict"]
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Assign each row a ``verdict`` from its matching rule, falling back to a model trained on rule-matched URLs.

    Adds the columns from ``apply_rules`` and ``UrlModel.score``. The model blocks URLs whose probability exceeds
    ``threshold``. Null and malformed URLs are scored as empty, long URLs are not truncated, and duplicates get
    the same score. Empty input returns an empty DataFrame.
    """
    labelled = apply_rules(pages, rules)
    scored = fit(labelled, F.col("verdict") == BLOCK).score(labelled)
    model_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _pad_url(order: int) -> Column:
    return F.concat(F.lit(_START * order), *_extract_host_and_path(), F.lit(_END))


def _url_key() -> Column:
    """Hash the host and path to a fixed-size join key, so that n-gram rows need not carry the full URL."""
    return F.unhex(F.sha2(F.concat(*_extract_host_and_path()), 256))


def _explode_longest_ngrams(padded: Column, order: int) -> Column:
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _endings(col_name: str, order: int) -> Column:
    return F.explode(
        F.array(*(F.right(col_name, F.lit(length)) for length in range(1, order + 2)))
    )


def _ngram_context() -> Column:
    return F.expr("left(gram, length(gram) - 1)")


def _join_lookup_table(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a materialized lookup table with unique keys, broadcasting it if its row count is small enough."""
    return null_safe_join(
        df, broadcast_if_small(_ROW_WIDTH * lookup.count())(lookup), [key], "left"
    )


def _with_log_ratio(df: DataFrame, ratios: DataFrame) -> DataFrame:
    key_col = unique_column_name(df, "url_key")
    ratio_col = unique_column_name(df, "ratio")
    joined = _join_lookup_table(
        df.withColumn(key_col, _url_key()), ratios.toDF(key_col, ratio_col), key_col
    )
    return joined.withColumn("log_ratio", F.col(ratio_col)).drop(key_col, ratio_col)

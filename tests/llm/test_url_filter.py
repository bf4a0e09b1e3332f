import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, url_filter
from orderlake.llm.url_filter import Rule
from orderlake.operators import joins
from tests.builders import collect_sorted_rows


class MarkovModel:
    """Variable-order Markov model with Witten-Bell smoothing, interpolated up to the longest observed context."""

    def __init__(self, counts):
        self._counts = {ngram: count for ngram, count in counts.items() if count}
        self._totals = Counter()
        self._followers = Counter()
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._followers[ngram[:-1]] += 1

    def probability(self, ngram):
        """Return the probability of the n-gram's last character given the preceding characters."""
        prob = 1 / 256
        for start in reversed(range(len(ngram))):
            context = ngram[start:-1]
            if not (num_successors := self._followers[context]):
                break
            prob = (self._counts.get(ngram[start:], 0) + num_successors * prob) / (
                self._totals[context] + num_successors
            )
        return prob


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id BIGINT, url STRING"
    ).coalesce(2)
    return pages_df.selectExpr(
        "*", "0 AS host", "0 AS verdict", "0 AS gram", "0 AS log_ratio"
    ).checkpoint()


def generate_urls(count):
    """Generate gambling URLs at odd indices and educational URLs at even indices."""
    rng = random.Random(14)
    keywords = [
        ["library", "museum", "school", "atlas"],
        ["casino", "jackpot", "bet", "slots"],
    ]
    return [
        f"http://{'-'.join(rng.choices(keywords[i % 2], k=2))}{i}.test/{rng.randrange(99)}"
        for i in range(count)
    ]


URL_RULE_CASES = {
    "http://Shop.COM/x?a=/b": ("shop.com", "/x", "com/", "allow"),
    "http://com/": ("com", "/", "com/", "allow"),
    "https://m.example.com/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "://É.net/es/a://b\n": ("É.net", "/es/a://b\n", "net/es/", "block"),
    "http://a.net/ES/": ("a.net", "/ES/", None, None),
    "http://a.com:80/": ("a.com:80", "/", None, None),
    "http://a.com?/": ("a.com", "", None, None),
    "a.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    result_df = url_filter.apply_rules(
        make_pages_df(spark, URL_RULE_CASES), queries.URL_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(URL_RULE_CASES.values())
    with pytest.raises(ValueError, match="maybe"):
        url_filter.apply_rules(result_df, [Rule("maybe", "com")])


def test_smoothed_probabilities_sum_to_one_for_any_context():
    model = MarkovModel({"a": 3, "b": 1, "ab": 1, "aa": 2, "aab": 1})
    assert model.probability("ab") == pytest.approx((1 + 2 * (1 + 2 / 256) / 6) / 5)
    for context in ["", "a", "aa", "ba", "zz"]:
        assert sum(
            model.probability(context + chr(code)) for code in range(256)
        ) == pytest.approx(1)


def assert_ratios_match_reference_models(spark, urls, order):
    """Assert that log-likelihood ratios match the reference models and return them. Odd-indexed URLs are labelled blocked."""
    padded_urls = [f"{'?' * order}{url.partition('://')[2]}#" for url in urls]
    ngrams_per_url = [
        [url[i : i + order + 1] for i in range(len(url) - order)] for url in padded_urls
    ]
    allow_model, block_model = (
        MarkovModel(
            Counter(
                ngram[start:]
                for ngrams in class_ngrams
                for ngram in ngrams
                for start in range(order + 1)
            )
        )
        for class_ngrams in (ngrams_per_url[::2], ngrams_per_url[1::2])
    )
    pages_df = make_pages_df(spark, urls)
    scored_df = url_filter.fit(
        pages_df, F.col("page_id") % 2 == 1, order=order, min_count=1
    ).score(pages_df)
    log_ratios = collect_sorted_rows(scored_df, "page_id", "log_ratio")
    for ngrams, (_, log_ratio) in zip(ngrams_per_url, log_ratios, strict=True):
        total = sum(
            math.log(block_model.probability(ngram) / allow_model.probability(ngram))
            for ngram in ngrams
        )
        assert log_ratio == pytest.approx(total / len(ngrams))
    return log_ratios


def test_log_ratios_match_reference_with_and_without_broadcast_joins(
    spark, configure, monkeypatch
):
    urls = [*generate_urls(60), "x://😀é/😀"]
    log_ratios = assert_ratios_match_reference_models(spark, urls, order=2)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert assert_ratios_match_reference_models(spark, urls, order=2) == log_ratios


def test_rare_ngrams_are_retained_at_high_cardinality(spark):
    rng = random.Random(19)
    hosts = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=100))
        for _ in range(1_100)
    ]
    assert (
        len(
            {
                host[i : i + size]
                for host in hosts
                for i in range(100)
                for size in range(1, 7)
            }
        )
        > 330_000
    )
    assert_ratios_match_reference_models(
        spark, [f"http://{host}.test/" for host in hosts], order=5
    )


def test_unseen_urls_get_calibrated_probabilities_from_noisy_labels(spark):
    pages_df = make_pages_df(spark, generate_urls(6_000))
    is_gambling = F.col("page_id") % 2 == 1
    noisy_label = is_gambling != (F.pmod(F.xxhash64("page_id"), F.lit(10)) == 0)
    model = url_filter.fit(pages_df.filter("page_id % 12 >= 2"), noisy_label)
    scored_df = model.score(pages_df.filter("page_id % 12 < 2"))
    assert scored_df.filter((F.col("block_chance") > 0.5) != is_gambling).count() <= 25
    mean_block_probs = dict(
        scored_df.groupBy(is_gambling).avg("block_chance").collect()
    )
    assert mean_block_probs == pytest.approx({False: 0.1, True: 0.9}, abs=0.08)


def test_edge_case_urls_are_classified_and_rules_override_model(spark):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "http://a.org/" + "x" * 200_000]
    classified_rows = collect_sorted_rows(
        url_filter.classify_urls(make_pages_df(spark, urls), queries.URL_RULES),
        "page_id",
        "verdict",
        "block_chance",
    )
    assert len(classified_rows) == len(urls) and all(
        0 <= block_prob <= 1 for *_, block_prob in classified_rows
    )
    for (_, verdict, block_prob), url in zip(classified_rows, urls):
        assert verdict == (
            URL_RULE_CASES.get(url, [None])[-1]
            or ("block" if block_prob > 0.5 else "allow")
        )
    assert set(
        collect_sorted_rows(
            url_filter.classify_urls(make_pages_df(spark, URL_RULE_CASES), []),
            "verdict",
        )
    ) == {("allow",)}
    assert (
        url_filter.classify_urls(make_pages_df(spark, []), queries.URL_RULES).collect()
        == []
    )


def test_predictions_agree_with_rule_based_training_labels(spark, large_data):
    matched_df = queries.url_verdicts(spark, large_data).filter("rule IS NOT NULL")
    assert (
        matched_df.agg(
            F.expr("avg(int((block_chance > 0.5) = (verdict = 'block')))")
        ).first()[0]
        > 0.85
    )

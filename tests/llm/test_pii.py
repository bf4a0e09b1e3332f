"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import pii, queries
from orderlake.llm.label_model import LabelModel
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


STRUCTURED_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_structured_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRUCTURED_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return pii.fit(queries.read_corpus_table(spark, medium_data, "documents"))


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(10)
    fragments = [*"a_@@....-- +()😀\n٣", "0", "1", "00", "25", "255", "256", "1.2."]
    fragments += ["4111111111111111", "+1 555", "5550100", "b.c"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=40)) for _ in range(3_000)),
    ]
    rows = model.find(
        documents(spark, enumerate(texts)).withColumn("spans", F.lit(0))
    ).collect()
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_structured_pii_spans(row.text), row.text
    assert {span.kind for row in rows for span in row.spans if span.certain} == set(
        STRUCTURED_PII_RULES
    )


MASKING_CASES = {
    "Dear Jane Smith, welcome": "Dear [NAME], welcome",
    "ask Dr. Ilsa Varnhold today": "ask Dr. [NAME] today",
    "call me on (555) 555-0100.": "call me on [PHONE].",
    'token = "0f3a9c1d5e7b2468ace013579bdf02468ace1357"': 'token = "[SECRET]"',
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
    "write to jo [at] example [dot] org": "write to [EMAIL]",
    "she lives at 12 Alder Grove Road": "she lives at [ADDRESS]",
    "born on 1990-02-03": "born on [BIRTH_DATE]",
    "😀 a@example.com,10.0.0.1 é": "😀 [EMAIL],[IP] é",
    "x 4111111111111111@10.0.0.1 y": "x [EMAIL] y",
}
NON_PII_TEXTS = [
    "commit 0f3a9c1d5e7b2468ace013579bdf02468ace1357",
    "the GNU General Public License",
    "Ondra Ondra Ondra Ondra Ondra Ondra",
    "see Vermont Cheese for more",
    "order 4111111111111112 of 1990-02-03, version 300.1.2.3",
    "at 4111111111111112 or +1 234",
]


def test_redact_masks_pii_and_preserves_non_pii_text(spark, model):
    cases = [
        *MASKING_CASES.items(),
        *((text, text) for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]),
    ] * 2
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    redacted_df = model.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        expected for _, expected in cases
    ]


def test_redact_handles_long_and_adversarial_texts_without_truncation(spark, model):
    rng = random.Random(11)
    filler_texts = [
        f" {generate_text(rng, rng.choice([1, 2, 300]))} " for _ in range(3_000)
    ]
    adversarial_texts = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "1" * 300_000,
        "Ab " * 20_000,
    ]
    texts = ["a@b.c".join(filler_texts), "a@b" + ".c" * 150_000, *adversarial_texts]
    redacted_rows = collect_sorted_rows(
        model.redact(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows] == [
        "[EMAIL]".join(filler_texts),
        "[EMAIL]",
        *adversarial_texts,
    ]


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(4)
    rates_if_true = np.array([0.9, 0.6, 0.5, 0.05])
    rates_if_false = np.array([0.02, 0.1, 0.45, 0.7])
    is_true = rng.random(200_000) < 0.3
    votes = rng.random((200_000, 4)) < np.where(
        is_true[:, None], rates_if_true, rates_if_false
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns,
        counts,
        np.array([True, True, True, False]),
        np.full(len(counts), np.nan),
    )
    assert model.true_share == pytest.approx(0.3, abs=0.01)
    assert np.allclose(
        [model.on_true, model.on_false], [rates_if_true, rates_if_false], atol=0.02
    )


def test_contradicted_labeling_function_is_downweighted(spark):
    def fit_given_name_weight(texts):
        return (
            pii.fit(documents(spark, enumerate(texts)))
            .classifiers[-1]
            .reliabilities()["gazetteer: given name"]
        )

    person_texts = ["by Mr John Smith"] * 300
    place_texts = ["in Paul Street North Side"] * 300
    assert (
        fit_given_name_weight(person_texts + place_texts)
        < 1
        < fit_given_name_weight([])
        < fit_given_name_weight(person_texts)
    )


def test_personal_data_query_hashes_certain_spans_without_python_udf_or_shuffle(
    spark, medium_data
):
    texts_by_id = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
        )
    )
    result_df = queries.personal_data(spark, medium_data)
    for row in result_df.collect():
        spans = find_structured_pii_spans(texts_by_id.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRUCTURED_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts_by_id and not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )

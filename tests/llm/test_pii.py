"""Tests for PII detection. All addresses and numbers in this file are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import queries
from sheetmill.llm.pii import find_personal_data, fit_detector, build_weak_annotations
from sheetmill.llm.pii_examples import generate_synthetic_examples
from sheetmill.llm.pii_rules import KINDS, find_rule_spans
from sheetmill.llm.semi_crf import Segment, SemiCrf, compute_marginals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_results,
    read_table_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.findall("[0-9]", value)
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(build_weak_annotations(make_documents_df(spark, [])))


@given(
    st.lists(
        st.sampled_from(
            [*"a@.+-( é", "1.", "255.", "256", "0", "4242", "b.c", "+1 555"]
        )
    )
)
@settings(deadline=None, max_examples=1000)
def test_rules_match_reference_patterns(parts):
    assert find_rule_spans("".join(parts * 2)) == reference_pii_spans(
        "".join(parts * 2)
    )


def test_rules_take_linear_time_on_long_digit_runs():
    text = "7" * 300_000 + " a@b " + "0" * 5000 + "1.2.3.4"
    assert find_rule_spans(text) == [("ip", 300_005, 305_012)]


def test_marginals_and_decoding_match_brute_force():
    spans = [(0, 1), (0, 2), (1, 2), (1, 4), (2, 4), (3, 5), (4, 6)]
    scores = np.random.default_rng(0).normal(size=(len(spans), 2))
    labelling_weights = {}
    for kinds in product([None, 0, 1], repeat=len(spans)):
        labelling = tuple((i, kind) for i, kind in enumerate(kinds) if kind is not None)
        if all(
            spans[a][1] <= spans[b][0] for (a, _), (b, _) in combinations(labelling, 2)
        ):
            labelling_weights[labelling] = np.exp(
                sum(scores[index] for index in labelling)
            )
    expected = np.zeros_like(scores)
    for labelling, weight in labelling_weights.items():
        for index in labelling:
            expected[index] += weight / sum(labelling_weights.values())
    assert compute_marginals([0, 0, 1, 1, 3, 3, 5], scores) == pytest.approx(expected)

    model = SemiCrf(
        "ab", {str(i): span_scores for i, span_scores in enumerate(scores.tolist())}
    )
    decoded = model.decode(Segment(*span, [str(i)]) for i, span in enumerate(spans))
    best_labelling = max(labelling_weights, key=labelling_weights.get)
    assert decoded == [("ab"[kind], *spans[i]) for i, kind in best_labelling]


def test_detects_alternative_formats_and_ignores_non_pii_numbers(spark, detector):
    expected = {
        "🙂 Write to jo.doe [at] example [dot] org today.": [
            "email:jo.doe [at] example [dot] org"
        ],
        "Call (555) 555-0123 or 555-555-0199.": [
            "phone:(555) 555-0123",
            "phone:555-555-0199",
        ],
        "host 2001:db8:85a3::8a2e:370:7334 is down": [
            "ip:2001:db8:85a3::8a2e:370:7334"
        ],
        "paid with 4242.4242.4242.4242 today": ["card:4242.4242.4242.4242"],
        "ask jo@example.org from 192.0.2.7": ["email:jo@example.org", "ip:192.0.2.7"],
        "Version 2.0 of 2024-03-11 cost 1,250.00 at 10:30, see order 12345678.": [],
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    actual = collect_results(find_personal_data(docs_df, detector), "text", "spans")
    assert {
        text: [f"{kind}:{text[start:end]}" for kind, start, end in spans]
        for text, spans in actual
    } == expected


def test_recall_and_precision_on_held_out_examples(spark, detector):
    examples = dict(generate_synthetic_examples(600, seed=1))
    docs_df = make_documents_df(spark, enumerate(examples))
    actual = collect_results(find_personal_data(docs_df, detector), "text", "spans")
    true_spans = {(text, *span) for text, spans in examples.items() for span in spans}
    predicted_spans = {(text, *span) for text, spans in actual for span in spans}
    model_only_spans = predicted_spans - {
        (text, *span) for text in examples for span in find_rule_spans(text)
    }
    assert len(true_spans & predicted_spans) > 0.95 * len(true_spans)
    assert len(true_spans & model_only_spans) > 0.95 * len(model_only_spans)


def test_handles_edge_case_rows_and_empty_input(spark, detector):
    long_text = "word " * 50_000 + "jo@example.org"
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    docs_df = docs_df.withColumn("spans", docs_df.text)
    actual = collect_results(find_personal_data(docs_df, detector), "doc_id", "spans")
    assert (
        actual
        == [(doc_id, []) for doc_id in range(6)]
        + [(None, [("email", 250_000, 250_014)])] * 2
    )
    assert find_personal_data(make_documents_df(spark, []), detector).collect() == []


def test_untrained_detector_returns_only_rule_spans(spark):
    untrained_detector = fit_detector(
        build_weak_annotations(make_documents_df(spark, []), made_up=0)
    )
    result_df = find_personal_data(
        make_documents_df(spark, [(1, "(555) 555-0123 a@b.c")]), untrained_detector
    )
    assert collect_results(result_df, "spans") == [([("email", 15, 20)],)]


def test_sample_corpus_matches_reference(spark, corpus_dir):
    texts = dict(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    false_positives = 0
    assert len(rows) == len(texts)
    for row in rows:
        reference_spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in reference_spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans) and not reference_spans
    assert false_positives <= 2

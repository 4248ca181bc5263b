"""Tests for the toxicity and quality classifiers on held-out labels and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from sheetmill.llm import queries
from sheetmill.llm.labelled import sample_labelled_texts
from sheetmill.llm.quality import (
    FourierFeatures,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from sheetmill.llm.toxicity import fit_toxicity, score_toxicity
from sheetmill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_results,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal

LABELS_SCHEMA = "doc_id long, toxic int, quality int"


def rude(draw: random.Random, words: int) -> str:
    # "grubwit" is a made-up insult that serves as the toxic token.
    return " grubwit ".join(prose(draw, 15) for _ in range(words // 15))


def junk(draw: random.Random, words: int) -> str:
    return prose(draw, words).upper().replace(" ", "!! ")


def make_training_set(spark):
    """Return documents and labels that cycle through clean, toxic and low-quality texts."""
    rng = random.Random(0)
    texts = [
        (n, (prose, rude, junk)[n % 3](rng, rng.randint(30, 300))) for n in range(150)
    ]
    labels = [(n, int(n % 3 == 1), int(n % 3 != 2)) for n in range(150)]
    return make_documents_df(spark, texts), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_predicts_held_out_labels(spark, data_root, query, label, folds, fold):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", label))
    scored = query(spark, data_dir).collect()
    assert len(scored) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for true_class in (0, 1):
        class_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == true_class
        ]
        assert np.mean([row.predicted == true_class for row in class_rows]) > 0.9


def test_detects_toxicity_at_end_of_long_text(spark):
    model = fit_toxicity(*make_training_set(spark))
    rng = random.Random(1)
    clean_text = prose(rng, 10_000)
    assert (
        model.score(clean_text) < 0.3 < model.score(f"{clean_text} {rude(rng, 3000)}")
    )


def test_quality_model_separates_prose_from_junk(spark):
    model = fit_quality(*make_training_set(spark))
    rng = random.Random(1)
    assert model.score(junk(rng, 100)) < 0.3 < model.score(prose(rng, 100))


@pytest.mark.parametrize(
    ("fit", "score", "name"),
    [
        (fit_toxicity, score_toxicity, "toxicity"),
        (fit_quality, score_quality, "quality"),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, fit, score, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    docs_df = make_documents_df(spark, rows)
    labels_df = create_local_df(
        spark, [(n, n % 2, n % 2) for n in range(6)] + [(None, 1, None)], LABELS_SCHEMA
    )
    model = fit(docs_df, labels_df)
    scored = collect_results(
        score(docs_df.withColumn(name, docs_df.text), model), "text", name
    )
    assert len(scored) == len(rows) and all(0 <= value <= 1 for _, value in scored)
    assert dict(scored)[None] == dict(scored)[""]
    assert len({value for text, value in scored if text == "x"}) == 1

    assert fit(docs_df, labels_df.filter("toxic = 1")).score("anything") > 0.9
    untrained_model = fit(
        make_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score("anything") == 0.5
    assert score(make_documents_df(spark, []), untrained_model).collect() == []


def test_sampling_respects_limit_and_deduplicates_by_id(spark):
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 7, 0),
        (None, 1, 0),
    ]
    labels_df = create_local_df(spark, label_rows, LABELS_SCHEMA)
    examples_df = sample_labelled_texts(
        docs_df, labels_df, "toxic", 9, "doc_id", "text"
    )
    assert_rows_equal(examples_df, [(1, 1, "a"), (2, 0, "")])
    assert (
        sample_labelled_texts(
            docs_df, labels_df, "quality", 3, "doc_id", "text"
        ).count()
        == 3
    )


def test_fourier_features_approximate_rbf_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, 0).of(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_curve_pools_adjacent_violators():
    positives, counts = np.array([[0, 3, 1, 0, 2], [2, 4, 4, 0, 2]])
    scores, rates = fit_isotonic_curve(np.arange(5.0), positives, counts)
    assert scores.tolist() == [0, 1.5, 4] and rates.tolist() == [0, 0.5, 1]

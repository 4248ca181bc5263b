"""Tests for line deduplication against pure-Python and SQL reference implementations."""

from __future__ import annotations

import random
from importlib import resources

import pytest

from sheetmill.llm import queries
from sheetmill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_results,
)
from tests.support.compare import assert_equals_sql


def reference_line_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(doc_id, text):
        lines = text.split("\n") if text and doc_id is not None else []
        windows = (
            (tuple(lines[i : i + window_size]), i)
            for i in range(len(lines) - window_size + 1)
        )
        return [
            (window, (doc_id, i))
            for window, i in windows
            if "".join(window).strip(" \t")
        ]

    first_seen = dict(
        sorted((window for row in rows for window in get_windows(*row)), reverse=True)
    )
    expected = []
    for doc_id, text in rows:
        duplicate_starts = [
            pos[1]
            for window, pos in get_windows(doc_id, text)
            if pos > first_seen[window]
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        lines = text.split("\n") if text else []
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                deduped_text if removed_indices else text,
                len(lines),
                len(removed_indices),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize("size", [1, 3])
def test_matches_python_reference(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a ", "b", "c\r", "数据"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)]
    long_text = "\n".join(str(n % 7000) for n in range(20_000))
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, long_text], -3)]
    rows += [(None, texts[0]), (2, texts[5]), (2, texts[9])]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows), size)
    assert collect_results(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == reference_line_dedup(rows, size)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    deduped_df = queries.deduplicated_lines(spark, corpus_dir)
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    sql = (
        resources.files("sheetmill.llm")
        .joinpath("sql/deduplicated_lines.sql")
        .read_text()
    )
    assert_equals_sql(deduped_df, sql, corpus_dir)

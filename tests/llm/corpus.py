"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.session import create_local_df

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_match",
    "_fields",
    "_key_key",
    "version",
    "size",
    "start",
    "node",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "İstanbul ǅ ß 数据 🙂 \x00\x1c\x85  end",
    "a" * 70_000,
)


def prose(draw: random.Random, words: int) -> str:
    """Generate sentences from random syllables, with ``words`` words in total."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "on",
        "sha",
        "ble",
        "né",
        "ru",
        "ing",
        "ve",
        "ost",
    ]
    random_words = (
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (draw.random() < 0.1) for word in random_words)


def replace_random_words(draw: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in draw.sample(range(len(words)), num_replacements):
        words[i] = prose(draw, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that ``CONFLICTING_COLUMNS`` are intact."""
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` of a sample table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))

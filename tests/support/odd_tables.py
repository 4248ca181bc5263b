"""Small edge-case tables with many nulls, ties, cycles, duplicates and boundary values.

All values, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sheetmill.sources.tables import SCHEMAS

LARGE_ID = 2**53 + 1
MERCHANT_IDS = [LARGE_ID, LARGE_ID, LARGE_ID, LARGE_ID, -5, 0, 2, 3, 4, 99, None]
USER_IDS = [1, 1, 1, 1, 2, 3, 4, 7, 12, 999, None]
BRANCH_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, -8, 99, None]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 12, 30),
    datetime(2025, 3, 17),
    datetime(2025, 3, 23),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 22),
    datetime(2026, 1, 1),
    datetime(2026, 1, 19),
    datetime(2026, 3, 2),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 9),
    datetime(2026, 3, 13),
    datetime(2026, 3, 16),
    datetime(2026, 3, 16, 9),
    datetime(2026, 3, 20),
    datetime(2026, 3, 23),
    datetime(2026, 3, 30),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -0.000001,
    0.000001,
    0.6,
    60,
    60.5,
    -60,
    -86_400,
    86_400,
    9 * 3600,
]
AMOUNTS = [
    *map(Decimal, ["9.90", "9.90", "9.90", "-9.90", "0.00", "-0.50", "123456789.01"]),
    None,
]
CHANNELS = [
    "app",
    "APP",
    " app ",
    "qr",
    "小程序",
    "",
    " ",
    "É",
    "é",
    "a,b",
    "😀",
    "～",
    None,
]
STATUSES = ["success", "success", "success", "Success", "pending", "", None]
TEXTS = [
    *("", " ", " padded ", "=1+1", "<b>&amp;</b>", "a\r\nb\tc", "\x00\x07"),
    *("_x0041_", "_x0041\x07"),
    *("straße", "İstanbul", "ｆｕｌｌ", "None", "😀" * 60, chr(0xFFFF), "007", None),
]
DATE_STRINGS = [
    *(
        "2026-03-20",
        " 2026-03-20 ",
        "2026-03-08 02:30:00",
        "2026-03-20T23:59:59",
        "2026/3/2",
    ),
    *("20260320", "3/20/2026", "0001-01-01", "9999-12-31", "1582-10-10", "2024-02-29"),
    *(
        "0000-01-01",
        "2026-02-30",
        "25/3/2026",
        "2026-3-2",
        "2026-03-20 24:00:00",
        "2026-03-20\n",
    ),
    *("2026-03-20 late", "２０２６-03-20", "\t", "", " ", None),
]
NUMERIC_STRINGS = [
    *("25", " +7 ", "-3.9", "5.", ".5", "1e3", "1E-2"),
    *("0.125", "0.375", "1.015", "0.545", "-0.001"),
    *(
        "0",
        "007",
        "1,000",
        "1d",
        "2f",
        "0x1F",
        "inf",
        "NaN",
        "Infinity",
        "１２",
        "1e400",
        "7\n",
    ),
    *(".", "-", "e5", "", " ", None),
]
EXTREME_NUMERIC_STRINGS = [
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "1e13",
    "1e307",
]
EXTRA_JSON_VALUES = [
    '{"campaign": "a", "tags": ["x", "\\u0078", 1, null, ["y"], ""]}',
    '{"campaign": "a", "tags": "x"}',
    '{"campaign": "a", "tags": "[\\"x\\"]"}',
    ' {"campaign": "", "tags": []} ',
    '{"campaign": "7", "tags": ["7", 7, true]}',
    '{"campaign": 7}',
    '{"Campaign": "a"}',
    '{"till": {"campaign": "a"}}',
    '{"campaign": "a"} trailing',
    '{"campaign": "a"}}',
    '{"campaign": "a"}, "more": 1',
    '{"campaign": "a", "tags": ["x"',
    "{'campaign': 'a'}",
    '[{"campaign": "a"}]',
    "null",
    "",
    None,
]
TEMPLATE_CELLS = [("formula", "=A1", "0.0", 3), ("blank", None, None, None)]
REPORT_NAMES = [
    "",
    "statement",
    "xlsx",
    "merchant_rank",
    "my signups list",
    "Signups",
    "%",
    None,
]


def write_empty_tables(samples: Path, folder: Path) -> None:
    """Write an empty Parquet file for each table, using the sample schemas."""
    for table_name in SCHEMAS:
        _write(samples, folder, table_name, [])


def write_odd_tables(samples: Path, folder: Path) -> None:
    """Write the edge-case business tables and copy the sample scripts, templates and archive."""
    for table_name in (
        "report_scripts",
        "upkeep_scripts",
        "report_templates",
        "archived_workbooks",
    ):
        shutil.copyfile(
            samples / f"{table_name}.parquet", folder / f"{table_name}.parquet"
        )
    for table_name, rows in _generate_edge_case_rows(random.Random(7)).items():
        _write(samples, folder, table_name, rows)


def _write(samples: Path, folder: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pq.read_schema(samples / f"{table_name}.parquet")
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(table, folder / f"{table_name}.parquet", row_group_size=100)


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_timestamp(nullable: bool = True) -> datetime | None:
        timestamp = choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=choice(OFFSET_SECONDS)
        )
        return None if nullable and rng.random() < 0.08 else timestamp

    def random_flag() -> bool | None:
        return choice([True, True, False, None])

    def random_txn_id() -> int | None:
        return choice(
            [LARGE_ID, LARGE_ID + rng.randrange(30), -rng.randrange(10), None]
        )

    def random_entries() -> list | None:
        values_by_field = {
            "sold_on": DATE_STRINGS,
            "city": TEXTS,
            "City": TEXTS,
            "category": CHANNELS,
        }
        values_by_field |= {
            "units": NUMERIC_STRINGS,
            "amount": NUMERIC_STRINGS,
            None: TEXTS,
        }
        fields = rng.choices(list(values_by_field), k=rng.randrange(12))
        return choice(
            [
                None,
                *[
                    [
                        *[(field, choice(values_by_field[field])) for field in fields],
                        None,
                    ]
                ]
                * 9,
            ]
        )

    txns = [
        (
            *(
                LARGE_ID + n,
                choice(MERCHANT_IDS),
                choice(USER_IDS),
                choice(BRANCH_IDS),
                random_timestamp(),
                random_timestamp(False),
            ),
            *(
                choice(["pay", "pay", "pay", "refund", "Pay", None]),
                choice(STATUSES),
                choice(CHANNELS),
            ),
            *(
                choice(AMOUNTS),
                choice([0, 1, -2, None]),
                choice([0.5, 1.25, float("nan"), None]),
            ),
            *(
                random_flag(),
                random_txn_id(),
                choice(EXTRA_JSON_VALUES),
                choice(TEXTS) if n else "😀" * 40_000,
            ),
        )
        for n in rng.sample(range(900), 900)
    ]
    for n in range(12):
        amount = [None, Decimal("0.10")][n % 2]
        ids_and_timestamps = (
            LARGE_ID + 1000 + n,
            10 + n % 4 + n // 10 * 4,
            20 + n,
            30,
            random_timestamp(),
            random_timestamp(False),
        )
        txns.append((*ids_and_timestamps, None, None, None, amount, *[None] * 6))
    changes = [
        (
            *(
                n,
                random_txn_id(),
                choice(["insert", "update", "delete", "INSERT", "merge", None]),
            ),
            *(
                choice(BOUNDARY_TIMESTAMPS[:3]),
                choice(MERCHANT_IDS),
                random_timestamp(),
                choice(STATUSES),
                choice(AMOUNTS),
            ),
        )
        for n in range(150)
    ]
    branch_parents = {
        1: 2,
        2: 3,
        3: 1,
        4: 3,
        5: 4,
        6: 6,
        7: 98,
        -8: None,
        9: -8,
        10: 6,
        11: 12,
        12: 11,
    }
    referrers = {n: n - 1 for n in range(1, 70)} | {
        71: 71,
        72: 71,
        73: 74,
        74: 73,
        75: None,
    }
    logins = [
        (choice(USER_IDS), random_timestamp(False), choice(CHANNELS), random_flag())
        for _ in range(400)
    ]
    records = [(n, random_timestamp(False), random_entries()) for n in range(200)]
    sheets_by_merchant = {
        LARGE_ID: ["一览表", "a"],
        -5: ["b", "a"],
        2: ["😀", "～"],
        11: ["一览表"],
        10: ["z"],
        50: ["z"],
    }
    return {
        "txns": txns,
        "txn_changes": changes + changes[:20] + [changes[0]] * 60,
        "merchants": [
            (
                merchant_id,
                choice(TEXTS),
                choice(["tea", "Tea", None]),
                1,
                date(2025, 1, 1),
                choice(REPORT_NAMES),
            )
            for merchant_id in (LARGE_ID, -5, 0, *range(2, 30))
        ],
        "branches": [
            (
                branch_id,
                parent_id,
                choice(TEXTS),
                choice(["east", "East", "", "华北", None]),
            )
            for branch_id, parent_id in branch_parents.items()
        ],
        "app_users": [
            (
                *(
                    user_id,
                    choice(TEXTS),
                    choice(TEXTS),
                    choice(BRANCH_IDS),
                    random_timestamp(),
                    referrer_id,
                ),
                *(
                    choice(["gold", "Gold", "", None]),
                    choice([1.5, float("nan"), None]),
                    random_flag(),
                ),
            )
            for user_id, referrer_id in referrers.items()
        ],
        "logins": logins + [logins[0]] * 200,
        "ledger_lines": [
            (
                *(
                    n,
                    random_txn_id(),
                    choice(BRANCH_IDS),
                    choice(DATE_STRINGS),
                    choice(TEXTS),
                    choice(TEXTS),
                ),
                *(
                    choice(NUMERIC_STRINGS + EXTREME_NUMERIC_STRINGS),
                    choice(NUMERIC_STRINGS + EXTREME_NUMERIC_STRINGS),
                    choice(TEXTS),
                ),
            )
            for n in range(400)
        ],
        "fetched_records": records + records[:30] + [records[1]] * 80,
        "form_cells": [
            (merchant_id, sheet_name, row_no, col_no, *choice(TEMPLATE_CELLS))
            for merchant_id, sheet_names in sheets_by_merchant.items()
            for sheet_name in sheet_names
            for row_no in (1, 3, 4, 5, 90)
            for col_no in rng.sample(range(2, 9), 5)
        ],
    }

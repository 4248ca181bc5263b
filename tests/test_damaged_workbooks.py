"""Fuzz tests: file corruption must surface on first read, as an expected error type.

Any other failure would abort the job for all other files. The corruption is synthetic.
"""

import io
import random
import re
import zipfile

from sheetmill.xlsx.reader import WORKBOOK_READ_ERRORS, Workbook
from sheetmill.xlsx.template import SerializedCell, FillRegion, Template
from tests.support.workbooks import OVERVIEW_SHEET, make_workbook, sheet_data_xml

CELLS = {
    "B1": ("stamp", 2),
    "A4": (46101, 3),
    "E4": (1.5, 2),
    "F4": True,
    "G9": ("=SUM(E4:E8)", 1),
}
VALID_WORKBOOK = make_workbook(
    {
        "draft": sheet_data_xml(CELLS)
        + '<mergeCells><mergeCell ref="E2:H2"/></mergeCells>',
        "notes": '<sheetData><row r="1" ht="9"><c r="A1" t="s"><v>0</v></c></row></sheetData>',
    },
    strings="<si><t>note</t></si>",
)
CORRUPTION_PATTERNS = {
    "value": r'(?<==")[^"]*',
    "attribute": r' [\w:]+="[^"]*"',
    "element": r"<(\w+)[^<>]*(/>|>[^<>]*</\1>)",
    "text": r"(?<=>)[^<>]+",
    "character": ".",
    "part": ".+",
}


def damage_bytes(rng):
    offset = rng.randrange(len(VALID_WORKBOOK))
    return VALID_WORKBOOK[:offset] + rng.choice(
        [b"", bytes([rng.randrange(256)]) + VALID_WORKBOOK[offset + 1 :]]
    )


def damage_markup(rng):
    source = zipfile.ZipFile(io.BytesIO(VALID_WORKBOOK))
    stream = io.BytesIO()
    parts = {name: source.read(name).decode() for name in source.namelist()}
    name = rng.choice(list(parts))
    matches = list(
        re.finditer(rng.choice(list(CORRUPTION_PATTERNS.values())), parts[name])
    )
    if matches:
        start, end = rng.choice(matches).span()
        replacement = rng.choice(
            ["", "", "", "-1", "1", "99", "9" * 30, "A1", "ZZZ9", "x"]
        )
        parts[name] = parts[name][:start] + replacement + parts[name][end:]
    with zipfile.ZipFile(stream, "w") as archive:
        for name, xml in parts.items():
            if xml:
                archive.writestr(name, xml)
    return stream.getvalue()


def test_corrupt_template_is_rejected_or_renders_readable_workbook():
    rng, usable_count = random.Random(11), 0
    for corrupt in [damage_bytes, damage_markup, damage_markup] * 1500:
        try:
            template = Template(Workbook(corrupt(rng)), OVERVIEW_SHEET)
            template.check()
        except WORKBOOK_READ_ERRORS:
            continue
        usable_count += 1
        cell = SerializedCell(5, 5, "number", 0, "#,##0", "><v>7</v></c>")
        stream = io.BytesIO()
        template.write(stream, [cell], FillRegion(4, range(5, 6), (1, 2)))
        rendered = Workbook(stream.getvalue())
        assert dict(rendered.rows(rendered.target(OVERVIEW_SHEET)))[5][0][:3] == (
            5,
            "number",
            "7",
        )
        assert rendered.target(OVERVIEW_SHEET).name == OVERVIEW_SHEET
    assert 500 < usable_count < 4000

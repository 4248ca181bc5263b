"""Tests that content shared by workbooks is processed once, without leaking data between them.

The corrupt files are synthetic.
"""

import io
import zipfile
import zlib
from unittest.mock import patch

import pyarrow as pa
import pytest

from sheetmill import storage
from sheetmill.sources.workbooks import unpack
from sheetmill.xlsx.markup import encode
from sheetmill.xlsx.reader import WORKBOOK_READ_ERRORS, Workbook
from sheetmill.xlsx.template import SerializedCell, FillRegion, Template
from tests.support.workbooks import (
    OVERVIEW_SHEET,
    STYLES_XML,
    InspectedWorkbook,
    make_files_df,
    make_workbook,
)

NOTES_SHEET_XML = (
    '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" s="3"><v>61</v></c></row>'
    "</sheetData>"
)


def make_statement_workbook(value=0, note="note", **options):
    sheets = {OVERVIEW_SHEET: {"E4": value}, "notes": NOTES_SHEET_XML}
    return make_workbook(sheets, strings=f"<si><t>{note}</t></si>", **options)


def render_template(template, value, stream=None):
    stream = stream or io.BytesIO()
    cell = SerializedCell(4, 5, "number", 0, "#,##0", f"><v>{value}</v></c>")
    template.write(stream, [cell], FillRegion(4, range(5, 6), (1, 2)))
    return stream


def values(content):
    workbook = Workbook(content)
    return [
        cell[2]
        for sheet in workbook.sheets
        for _, cells in workbook.rows(sheet)
        for cell in cells
    ]


def extract_batches(spark, files, extract):
    """Return the Arrow batches that a single task yields for ``files``."""
    files_df = make_files_df(spark, {})
    with patch.object(type(files_df), "mapInArrow") as map_in_arrow:
        unpack(files_df, extract, "n int")
    map_func, _ = map_in_arrow.call_args.args
    return list(
        map_func(
            [pa.record_batch({"file_name": [*files], "content": [*files.values()]})]
        )
    )


def test_repeated_render_compresses_only_filled_sheet(tmp_path):
    logo = bytes(range(256)) * 400
    template = Template(
        Workbook(make_statement_workbook(extra={"xl/media/图.png": logo})),
        OVERVIEW_SHEET,
    )
    render_template(template, 1)
    path = tmp_path / "copy.xlsx"
    with (
        patch.object(zlib, "compressobj", wraps=zlib.compressobj) as compress_spy,
        storage.publishing(str(path)) as stream,
    ):
        render_template(template, 22, stream)
    assert compress_spy.call_count == 1
    assert InspectedWorkbook(path).values() == {"E4": 22}
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None and archive.read("xl/media/图.png") == logo


def test_encode_skips_escape_regex_for_line_breaks():
    with patch("sheetmill.xlsx.markup._NOT_IN_XML") as mock_pattern:
        assert encode("<?xml?>\n\t<a/>") == b"<?xml?>\n\t<a/>"
    mock_pattern.sub.assert_not_called()


def test_duplicate_and_blank_cells_are_merged_with_template_cells():
    template_cells = {
        "A2": 1,
        "D4": 2,
        "E4": 3,
        "H4": 4,
        "F5": 5,
        "H5": 6,
        "E7": 7,
        "A9": 8,
        "F9": 9,
    }
    template = Template(
        Workbook(make_workbook({OVERVIEW_SHEET: template_cells})), OVERVIEW_SHEET
    )
    updates = [(4, 5, 10), (4, 5, 11), (4, 6, 12), (6, 6, 13), (6, 6, 14)]
    cells = [
        SerializedCell(*position, "number", 0, None, f"><v>{n}</v></c>")
        for *position, n in updates
    ]
    cells.append(SerializedCell(7, 5, "blank", 0, None, "/>"))
    for input_cells, expected in [(cells, "1 2 11 12 4 6 14 8"), ([], "1 2 4 6 8")]:
        stream = io.BytesIO()
        template.write(stream, input_cells, FillRegion(4, range(5, 7), (1, 2)))
        assert " ".join(filter(None, values(stream.getvalue()))) == expected


def test_reading_workbooks_from_same_template_reparses_only_filled_sheet():
    template = Template(Workbook(make_statement_workbook()), OVERVIEW_SHEET)
    *earlier, last = [
        render_template(template, value).getvalue() for value in (31, 32, 33)
    ]
    assert [values(content)[0] for content in earlier] == ["31", "32"]
    spy_options = {"autospec": True, "side_effect": zipfile.ZipFile.open}
    with patch.object(zipfile.ZipFile, "open", **spy_options) as open_spy:
        assert values(last) == ["33", "note", "1900-03-01"]
    assert [call.args[1] for call in open_spy.call_args_list] == [
        "xl/worksheets/tab2.xml"
    ]


def test_identical_sheets_use_their_own_shared_strings_styles_and_date_system():
    cases = {
        make_statement_workbook(): ["0", "note", "1900-03-01"],
        make_statement_workbook(note="other"): ["0", "other", "1900-03-01"],
        make_statement_workbook(styles=STYLES_XML.replace("d/m/yyyy", "0.000")): [
            "0",
            "note",
            "61",
        ],
        make_statement_workbook(settings='<workbookPr date1904="1"/>'): [
            "0",
            "note",
            "1904-03-02",
        ],
    }
    for content, expected in [*cases.items()] * 3:
        assert values(content) == expected


def test_cache_does_not_mask_corrupt_zip_member():
    valid_content = make_statement_workbook()
    assert values(valid_content) == values(valid_content)
    offset = valid_content.index(b"xl/sharedStrings.xml") + 30
    with pytest.raises(WORKBOOK_READ_ERRORS):
        values(
            valid_content[:offset]
            + bytes([valid_content[offset] ^ 0xFF])
            + valid_content[offset + 1 :]
        )


def test_small_files_share_batches_of_bounded_size(spark):
    files = {f"{number}.xlsx": b"abc" for number in range(5_000)}
    batches = extract_batches(
        spark, files, lambda content: [(byte,) for byte in content]
    )
    assert sum(map(len, batches)) == 15_000
    assert 1 < len(batches) < 50


def test_failing_file_does_not_drop_records_of_other_files_in_batch(spark):
    files = {
        "small": b"1 2",
        "fails early": b"1 x",
        "overflows": b"1 99999999999",
        "empty": b"",
        "large": b"3 " * 25_000,
        "fails late": b"3 " * 25_000 + b"x",
        "last": b"4",
    }
    batches = extract_batches(
        spark, files, lambda content: ((int(n),) for n in content.split())
    )
    rows = pa.Table.from_batches(batches).to_pylist()
    assert [(row["file_name"], row["error"] is not None, row["n"]) for row in rows] == [
        *[("small", False, 1), ("small", False, 2)],
        *[("fails early", True, None), ("overflows", True, None)],
        *[("large", False, 3)] * 25_000,
        *[("fails late", True, None), ("last", False, 4)],
    ]


def test_encode_escapes_only_xml_unsafe_characters():
    for code_point in [*range(0x30), 0x4E00, 0xFFFD, 0xFFFE, 0xFFFF]:
        allowed = code_point in (0x09, 0x0A) or 0x20 <= code_point <= 0xFFFD
        assert encode(chr(code_point)).decode() == (
            chr(code_point) if allowed else f"_x{code_point:04X}_"
        )

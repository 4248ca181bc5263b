"""Tests for template rendering and exports, verified against the XML of the output files."""

import io
import os
import re
import zipfile
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from sheetmill import storage
from sheetmill.functions.cells import cell_ref
from sheetmill.operators.layout import FormLayout
from sheetmill.plans import exports, forms, weekly_reports
from sheetmill.sinks import sheets as sheet_sink
from sheetmill.sinks.editions import get_current_version_dir, new_edition
from sheetmill.sinks.packing import write_files
from sheetmill.sinks.sheets import renumber_across_parts, export_bundle, export_table
from sheetmill.sinks.templates import publish_report, stage_template_or_blank
from sheetmill.sources.tables import schema_of
from sheetmill.sources.workbooks import explode_cells, read_rows
from sheetmill.xlsx import writer
from sheetmill.xlsx.markup import MAX_COLUMNS, MAX_ROWS, MAX_TEXT_LENGTH, column_letters
from tests.support import expected_archive
from tests.support.compare import assert_rows_equal, executed_plans, settings
from tests.support.odd_tables import TEXTS
from tests.support.workbooks import (
    MAIN_NAMESPACE,
    OVERVIEW_SHEET,
    STYLES_XML,
    InspectedWorkbook,
    current_version_path,
    list_file_names,
    make_files_df,
    make_workbook,
    position,
    sheet_data_xml,
)

TEMPLATE_CELLS = {
    **{
        "B1": ("old stamp", 2),
        "A4": "label",
        "E3": ("region", 1),
        "I4": (9.5, 2),
        "J2": "=G9*2",
    },
    **{f"{letter}{row}": (1, 2) for letter in "EFGH" for row in (4, 5, 6)},
    "G9": ("=SUM(G4:G6)", 1),
}
PREFIXED_STYLES = re.sub("(</?)", r"\1x:", STYLES_XML).replace("xmlns", "xmlns:x")
SHEET_FORMATTING_XML = (
    '<mergeCells count="1"><mergeCell ref="E2:H2"/></mergeCells><conditionalFormatting'
    ' sqref="G4:G99"><cfRule type="top10" priority="1"/></conditionalFormatting>'
    '<pageSetup orientation="landscape"/>'
)


def create_regions_df(spark):
    rows = [("West", 7, None, -0.05), ("East", 1200, 3456.5, 0.125)]
    return spark.createDataFrame(
        rows, "region string, n long, amount double, `周增长率` double"
    )


def fill(spark, output_dir, template, report_df=None, **options):
    report_df = report_df or create_regions_df(spark)
    templates_df = make_files_df(spark, {"t20250101.xlsx": template})
    sort_columns = report_df.columns[:1]
    publish_report(
        report_df,
        templates_df,
        "t20250101.xlsx",
        output_dir,
        sort_columns,
        "2026-03-23",
        **options,
    )
    return {
        file_name: InspectedWorkbook(output_dir / file_name)
        for file_name in list_file_names(output_dir)
    }


def test_template_is_timestamped_cleared_filled_and_formatted(spark, tmp_path):
    template = make_workbook({"notes": {"E4": "kept"}, OVERVIEW_SHEET: TEMPLATE_CELLS})
    workbook = fill(spark, tmp_path, template)["t_20260323.xlsx"]
    assert workbook.values() == {
        **{
            "B1": "2026-03-23 00:00:00",
            "A4": "label",
            "E3": "region",
            "I4": 9.5,
            "J2": "=G9*2",
        },
        **{
            "E4": "East",
            "F4": 1200,
            "G4": 3456.5,
            "H4": 0.125,
            "E5": "West",
            "F5": 7,
            "H5": -0.05,
        },
    }
    cells = workbook.sheets[OVERVIEW_SHEET]
    formats = [
        cells[address].number_format for address in ("E4", "F4", "G4", "H4", "G5", "F6")
    ]
    assert formats == ["0.0", "#,##0", "#,##0.00", "0.00%", "0.0", "0.0"]
    assert {cells[address].fill for address in ("B1", "F4", "G5", "H6", "G9")} == {
        "FF00AA00"
    }
    assert (cells["B1"].bold, cells["B1"].size, cells["G9"].bold) == (True, "12", True)
    assert workbook.values("notes") == {"E4": "kept"}


def test_preserves_template_formatting_and_forces_formula_recalculation(
    spark, tmp_path
):
    sheet_views_xml = '<sheetViews><sheetView><pane ySplit="3" state="frozen"/></sheetView></sheetViews>'
    hidden_row_xml = '<row r="7" ht="40" hidden="1"/>'
    rows_xml = sheet_data_xml(TEMPLATE_CELLS).replace(
        '<row r="9">', f'{hidden_row_xml}<row r="9">'
    )
    sheets = {
        OVERVIEW_SHEET: f'<dimension ref="A1:J9"/>{sheet_views_xml}{rows_xml}{SHEET_FORMATTING_XML}',
        "sum": {"A1": "=1+1"},
    }
    template = make_workbook(sheets, extra={"xl/media/logo.png": bytes(range(256))})
    (workbook,) = fill(spark, tmp_path, template).values()
    xml = workbook.xml[OVERVIEW_SHEET]
    assert (
        sheet_views_xml in xml
        and SHEET_FORMATTING_XML in xml
        and '<row r="7" ht="40" hidden="1">' in xml
    )
    assert workbook.parts["xl/media/logo.png"] == bytes(range(256))
    assert b'fullCalcOnLoad="1"' in workbook.parts["xl/workbook.xml"]
    assert not any(
        b"calcChain" in part or b"</f><v>" in part for part in workbook.parts.values()
    )


def test_preserves_merged_ranges_and_warns_when_they_hide_data(spark, tmp_path):
    merged_ranges = ["B1:F1", "A4:D5", "E4:F4", "F5:G5", "H5:J5", "E6:H6"]
    merge_cells_xml = "".join(
        f'<mergeCell ref="{cell_range}"/>' for cell_range in merged_ranges
    )
    template = make_workbook(
        {OVERVIEW_SHEET: f"<sheetData/><mergeCells>{merge_cells_xml}</mergeCells>"}
    )
    templates_df = make_files_df(spark, {"t.xlsx": template})
    output_files = publish_report(
        create_regions_df(spark), templates_df, "t.xlsx", tmp_path, ["region"]
    )
    (output_file,) = output_files.listing.collect()
    assert (
        merge_cells_xml
        in InspectedWorkbook(tmp_path / output_file.file_name).xml[OVERVIEW_SHEET]
    )
    assert output_file.warning == "merged cells hide figures in E4:F4"


def test_template_is_not_shuffled_and_data_is_shuffled_once(spark, tmp_path):
    def get_shuffle_file_sizes():
        disk_block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        local_dirs = [
            Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
        ]
        return {
            f: f.stat().st_size
            for local_dir in local_dirs
            for f in local_dir.glob("*/shuffle_*.data")
        }

    image = os.urandom(500_000)
    filler_cells = {f"A{row}": os.urandom(50).hex() for row in range(1, 500)}
    template = make_workbook(
        {OVERVIEW_SHEET: filler_cells}, extra={"xl/media/logo.png": image}
    )
    templates_df = make_files_df(spark, {"t.xlsx": template})
    report_df = spark.range(40).selectExpr("id", "1 n")
    sizes_before = get_shuffle_file_sizes()
    with executed_plans(spark) as plans:
        publish_report(
            report_df,
            templates_df,
            "t.xlsx",
            tmp_path,
            ["n"],
            "2026-03-23",
            split_by=["id"],
        )
    assert (
        0
        < sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in sizes_before
        )
        < len(image) / 5
    )
    assert plans[-1].count("Exchange hashpartitioning(file_name") == 1
    assert (
        InspectedWorkbook(tmp_path / "t_39_20260323.xlsx").parts["xl/media/logo.png"]
        == image
    )


def test_renames_active_sheet_and_updates_formula_references(spark, tmp_path):
    sheets = {
        "sum": {"A1": "='my draft'!F4&\"'my draft'!F4\""},
        "my draft": {"E4": "old"},
    }
    defined_names_xml = "<definedNames><definedName name=\"a\">'my draft'!$E$4</definedName></definedNames>"
    (workbook,) = fill(
        spark, tmp_path, make_workbook(sheets, active=1, names=defined_names_xml)
    ).values()
    assert (
        list(workbook.sheets) == ["sum", OVERVIEW_SHEET]
        and workbook.values()["E4"] == "East"
    )
    assert workbook.values("sum") == {"A1": f"='{OVERVIEW_SHEET}'!F4&\"'my draft'!F4\""}
    assert f"'{OVERVIEW_SHEET}'!$E$4</definedName></definedNames><calcPr" in (
        workbook.parts["xl/workbook.xml"].decode()
    )


def test_handles_xml_saved_by_spreadsheet_applications(spark, tmp_path):
    root_tag = (
        f'<worksheet xmlns="{MAIN_NAMESPACE}" xmlns:mc="urn:mc" xmlns:x14ac="urn:ac" xmlns:xm="urn:xm"'
        ' mc:Ignorable="x14ac">'
    )
    sheet_xml = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
        {root_tag}<dimension ref="A1:J4"/><sheetFormatPr x14ac:dyDescent="0.25"/>
        <sheetData>
          <!-- <row r="2"> was here -->
          <row r="4" spans="1:10" x14ac:dyDescent="0.25">
            <c r="A4" t="str" cm="1"><f t="array" ref="A4">Sheet1!E4&amp;"&gt;"</f><v/></c>
            <c r="B4" t="inlineStr"><is><t><![CDATA[a </c> & b]]></t></is></c>
            <c r="E4" s="1" t="s"><v>0</v></c>
            <c r="J4" t="inlineStr"><is><t xml:space="preserve">two
lines</t></is></c>
          </row>
        </sheetData>
        <rowBreaks count="1"><brk id="9"/></rowBreaks>
        <extLst><ext><xm:f>Sheet1!F4:F9</xm:f></ext></extLst></worksheet>"""
    chart_xml = (
        '<c:chartSpace xmlns:c="urn:c"><c:f>Sheet1!$F$4:$F$9</c:f></c:chartSpace>'
    )
    template = make_workbook(
        {"Sheet1": sheet_xml.replace("\n", "\r\n")},
        strings="<si><t>old</t></si>",
        names='<calcPr calcId="191029" fullCalcOnLoad="0"/>',
        extra={"xl/charts/chart1.xml": chart_xml},
    )
    (workbook,) = fill(spark, tmp_path, template).values()
    expected = [f"='{OVERVIEW_SHEET}'!E4&\">\"", "a </c> & b", "East", "two\nlines"]
    assert [
        workbook.values()[address] for address in ("A4", "B4", "E4", "J4")
    ] == expected
    assert (
        root_tag in workbook.xml[OVERVIEW_SHEET]
        and '<row r="4" x14ac:dyDescent="0.25">' in workbook.xml[OVERVIEW_SHEET]
    )
    assert not any(
        b"Sheet1" in part or b"_x000D_" in part for part in workbook.parts.values()
    )
    assert (
        b'<calcPr fullCalcOnLoad="1" calcId="191029"/>'
        in workbook.parts["xl/workbook.xml"]
    )


@pytest.mark.parametrize(
    "styles", [None, PREFIXED_STYLES], ids=["no styles", "prefixed styles"]
)
def test_preserves_shared_formula_when_master_cell_is_cleared(spark, tmp_path, styles):
    sheet_xml = (
        f'<x:worksheet xmlns:x="{MAIN_NAMESPACE}"><x:sheetData><x:row r="9"><x:c r="H9">'
        '<x:f t="shared" si="0" ref="H9:I9">SUM(H4:H8)</x:f></x:c><x:c r="I9">'
        '<x:f t="shared" si="0"/><x:v>3</x:v></x:c></x:row></x:sheetData></x:worksheet>'
    )
    (workbook,) = fill(
        spark, tmp_path, make_workbook({OVERVIEW_SHEET: sheet_xml}, styles=styles)
    ).values()
    assert workbook.values()["I9"] == "=SUM(I4:I8)" and "H9" not in workbook.values()


def test_dates_use_template_formats_and_date_system(spark, tmp_path):
    dates_df = spark.sql(
        "SELECT DATE '2026-03-20' a, DATE '2026-03-20' b, DATE '1850-01-01' c"
    )
    sheets = {OVERVIEW_SHEET: {"E4": (None, 3), "F4": (1, 2)}}
    (workbook,) = fill(spark, tmp_path, make_workbook(sheets), dates_df).values()
    assert [
        workbook.sheets[OVERVIEW_SHEET][address][1:3] for address in ("E4", "F4", "G4")
    ] == [
        (date(2026, 3, 20), "d/m/yyyy"),
        ("2026-03-20", "0.0"),
        ("1850-01-01", "General"),
    ]
    template_1904 = make_workbook(sheets, settings='<workbookPr date1904="1"/>')
    (workbook,) = fill(spark, tmp_path, template_1904, dates_df).values()
    assert (
        f"<v>{(date(2026, 3, 20) - date(1904, 1, 1)).days}.0</v>"
        in workbook.xml[OVERVIEW_SHEET]
    )


def test_custom_layout_rolls_over_to_new_file_at_row_limit(spark, tmp_path):
    layout = FormLayout("data", f"Z{MAX_ROWS}", "C2", percent_marker="amount")
    workbooks = fill(
        spark, tmp_path, make_workbook({"data": "<sheetData/>"}), layout=layout
    )
    first_part = workbooks["t_20260323.xlsx"]
    second_part = workbooks["t_20260323.part2.xlsx"]
    assert [
        workbook.values("data")[f"Z{MAX_ROWS}"]
        for workbook in (first_part, second_part)
    ] == ["East", "West"]
    assert second_part.values("data")["C2"] == "2026-03-23 00:00:00"
    assert first_part.sheets["data"][f"AB{MAX_ROWS}"].number_format == "0.00%"


def test_empty_input_or_corrupt_template_writes_no_file(spark, tmp_path):
    template = make_workbook({OVERVIEW_SHEET: {}})
    assert fill(spark, tmp_path, template, create_regions_df(spark).limit(0)) == {}
    assert fill(spark, tmp_path, template[:200]) == {}
    fallback_template = stage_template_or_blank(
        make_files_df(spark, {"t.xlsx": template[:200]}), "t.xlsx"
    ).first()
    (workbook,) = fill(
        spark, tmp_path, storage.read_bytes(fallback_template.path)
    ).values()
    assert workbook.values()["E4"] == "East"


def test_failed_write_does_not_overwrite_existing_file(spark, tmp_path):
    def fail_mid_write(stream, _):
        stream.write(b"half")
        raise OSError("disk full")

    (tmp_path / "a.xlsx").write_bytes(b"earlier")
    with pytest.raises(PySparkException, match="disk full"):
        write_files(spark.sql("SELECT 'a.xlsx' AS file_name"), tmp_path, fail_mid_write)
    assert (
        list_file_names(tmp_path) == ["a.xlsx"]
        and (tmp_path / "a.xlsx").read_bytes() == b"earlier"
    )


def test_worker_crash_leaves_no_partial_files(spark, tmp_path):
    def crash_mid_write(stream, _):
        stream.write(b"half")
        stream.flush()
        os._exit(1)

    with pytest.raises(Exception, match="exited unexpectedly"):
        write_files(
            spark.sql("SELECT 'a.xlsx' AS file_name"), tmp_path, crash_mid_write
        )
    assert list(tmp_path.iterdir()) == []


def test_export_serializes_all_data_types(spark, tmp_path):
    df = spark.sql(
        "SELECT 9007199254740993 id, -0.50 money, double('NaN') nan, double('inf') inf, true flag,"
        " TIMESTAMP_NTZ '2026-03-08 02:30:59.9' at, array(1, 2) list, X'FF00' raw, NULL `a.b`"
    )
    export_table(df, tmp_path / "new", "types", ["id"])
    workbook = InspectedWorkbook(tmp_path / "new" / "types.xlsx")
    assert [cell.value for cell in workbook.sheets["数据"].values()] == [
        *df.columns,
        *(2.0**53, -0.5, None, "#NUM!", True, datetime(2026, 3, 8, 2, 30, 59)),
        *("[1,2]", "FF00", None),
    ]
    assert "<v>9007199254740993</v>" in workbook.xml["数据"]


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), ["n", "<t&\x01>"])
    export_table(
        df, tmp_path, "texts", ["n"], ["<t&\x01>"], sheet='a&"b"', styled=False
    )
    expected = {
        f"A{row}": text for row, text in enumerate(["<t&\x01>", *TEXTS], 1) if text
    }
    workbook = InspectedWorkbook(tmp_path / "texts.xlsx")
    assert workbook.values('a&"b"') == expected and "<f>" not in workbook.xml['a&"b"']


def test_text_exceeding_cell_length_limit_raises(spark, tmp_path):
    texts_df = spark.range(2).selectExpr(
        "id", f"repeat('x', {MAX_TEXT_LENGTH} + int(id)) AS text"
    )
    export_table(texts_df.filter("id = 0"), tmp_path, "fits", ["id"])
    assert (
        len(InspectedWorkbook(tmp_path / "fits.xlsx").values("数据")["B2"])
        == MAX_TEXT_LENGTH
    )
    with pytest.raises(Exception, match="long.xlsx: the text for cell B3 has 32768"):
        export_table(texts_df, tmp_path, "long", ["id"])
    assert list_file_names(tmp_path) == ["fits.xlsx"]


def test_write_archive_uses_zip64_only_for_large_entries(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40 << 20)
    stream = io.BytesIO()
    writer.write_archive(stream, [("small", ["x"]), ("large", ["x" * 1000] * 50_000)])
    archive = zipfile.ZipFile(stream)
    assert len(archive.read("large")) == 50_000_000
    assert archive.getinfo("small").extract_version < zipfile.ZIP64_VERSION


def test_renumbers_rows_consecutively_across_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sheet_sink, "ROWS_PER_FILE", 2)
    output_files = export_table(spark.range(5), tmp_path, "ids", ["id"])
    cells_df = explode_cells(
        renumber_across_parts(read_rows(output_files.load()))
    ).select("row_no", "number_value")
    assert output_files.count == 3
    assert_rows_equal(cells_df, [(1, None), *[(n + 2, float(n)) for n in range(5)]])


@pytest.mark.parametrize(("count", "widths"), [(2, [7, 50, 6, 3]), (0, [6, 6, 6, 3])])
def test_styled_sheet_has_header_borders_and_autofit_columns(
    spark, tmp_path, count, widths
):
    rows = [("Bob", "x" * 100, 1, 1), ("Alice", "", 1, None)][:count]
    df = spark.createDataFrame(rows, "name string, text string, `交易金额` int, n int")
    export_table(df, tmp_path, "people", ["name"])
    workbook = InspectedWorkbook(tmp_path / "people.xlsx")
    assert [
        int(width) for width in re.findall(r' width="(\d+)"', workbook.xml["数据"])
    ] == widths
    header = workbook.sheets["数据"]["A1"]
    assert (header.value, header.bold, header.fill) == ("name", True, "FF4472C4")
    assert len(workbook.sheets["数据"]) == 4 * (count + 1)


def test_split_key_does_not_collide_with_internal_column_names(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "id % 2 AS position", "id AS cells", "id AS file_name"
    )
    export_table(df, tmp_path, "part", ["cells"], split_by=["position"])
    cell_values = InspectedWorkbook(tmp_path / "part_1.xlsx").values("数据")
    assert list(cell_values.values()) == ["cells", "file_name", 1, 1, 3, 3]


def test_bundle_writes_one_sheet_per_table_including_empty_tables(spark, tmp_path):
    max_length_name = "x" * 31
    tables = {
        "none": spark.range(0),
        max_length_name + "b": spark.range(2),
        max_length_name + "a": spark.range(0),
    }
    export_bundle(tables, tmp_path, order_by={max_length_name + "b": [-col("id")]})
    (file_name,) = list_file_names(tmp_path)
    workbook = InspectedWorkbook(tmp_path / file_name)
    assert re.fullmatch(r"report_\d{8}_\d{6}\.xlsx", file_name)
    assert [
        (sheet, list(workbook.values(sheet).values())) for sheet in workbook.sheets
    ] == [
        ("none", ["id"]),
        ("x" * 29 + "_2", ["id", 1, 0]),
        (max_length_name, ["id"]),
    ]


def test_rerun_with_fewer_files_or_failure_leaves_no_stale_files(
    spark, sample_dir, tmp_path
):
    assert (
        exports.detail_export_rollover(spark, sample_dir, 300, str(tmp_path)).count()
        == 2000
    )
    assert (
        len(list_file_names(get_current_version_dir(spark, tmp_path, "details"))) == 7
    )
    exports.detail_export_rollover(spark, sample_dir, 1000, str(tmp_path))
    with pytest.raises(ZeroDivisionError), new_edition(spark, tmp_path, "details"):
        raise ZeroDivisionError
    assert list_file_names(current_version_path(tmp_path, "details")) == [
        "detail_1.xlsx",
        "detail_2.xlsx",
    ]
    with pytest.raises(ValueError):
        exports.detail_export_rollover(spark, sample_dir, MAX_ROWS, str(tmp_path))


def test_exports_one_workbook_per_branch_even_without_groups(spark, data_dir, tmp_path):
    exports.multi_sheet_export(spark, data_dir, output_dir=str(tmp_path))
    branches_df = (
        spark.read.parquet(f"{data_dir}/txns.parquet").select("branch_id").dropna()
    )
    version_dir = current_version_path(tmp_path, "branches")
    assert set(list_file_names(version_dir)) == {
        f"branch_{branch_id}.xlsx" for (branch_id,) in branches_df.collect()
    }
    for file_name in list_file_names(version_dir):
        workbook = InspectedWorkbook(version_dir / file_name)
        assert [workbook.values(sheet)["A1"] for sheet in workbook.sheets] == [
            "label"
        ] * 3


def test_cell_references_are_correct_up_to_max_column(spark, sample_dir):
    cells_df = spark.range(1, MAX_COLUMNS + 1).selectExpr(
        "int(id) AS col_no", "7 AS row_no"
    )
    for col_no, address in cells_df.select("col_no", cell_ref()).collect():
        assert (
            position(address) == (7, col_no) and address == f"{column_letters(col_no)}7"
        )
    layout_df = forms.cell_layout(spark, sample_dir, "Y2").filter("row_no = 2")
    assert {row.cell_ref for row in layout_df.collect()} == {
        "Y2",
        "Z2",
        "AA2",
        "AB2",
        "AC2",
    }


@pytest.mark.parametrize(
    ("job", "stem", "formats"),
    [
        (
            weekly_reports.transaction_summary_report,
            "txn_overview",
            ["#,##0"] + ["#,##0.00"] * 2,
        ),
        (weekly_reports.user_statistics_report, "member_overview", ["#,##0"] * 4),
    ],
)
def test_weekly_report_fills_template(spark, data_root, tmp_path, job, stem, formats):
    input_dir = str(data_root / "sf0.01")
    job(spark, input_dir, "2026-03-16", str(tmp_path))
    (report_dir,) = tmp_path.iterdir()
    previous_week_mtime = (
        (current_version_path(report_dir, "2026-03-16") / f"{stem}_20260316.xlsx")
        .stat()
        .st_mtime_ns
    )
    rows = (
        job(spark, input_dir, "2026-03-23", str(tmp_path))
        .orderBy("sheet_row")
        .collect()
    )
    assert (
        current_version_path(report_dir, "2026-03-16") / f"{stem}_20260316.xlsx"
    ).stat().st_mtime_ns == previous_week_mtime
    workbook = InspectedWorkbook(
        current_version_path(report_dir, "2026-03-23") / f"{stem}_20260323.xlsx"
    )
    for sheet_row, region, *metrics in rows:
        actual = [workbook.values().get(f"{letter}{sheet_row}") for letter in "EFGHIJ"]
        assert actual[: len(metrics) + 1] == [
            region,
            *[metric and float(metric) for metric in metrics],
        ]
    actual = [
        workbook.sheets[OVERVIEW_SHEET][f"{letter}4"].number_format
        for letter in "FGHIJ"[: len(formats) + 1]
    ]
    assert (
        actual == [*formats, "0.00%"]
        and workbook.values()["B1"] == "2026-03-23 00:00:00"
    )


def test_backfill_matches_single_week_run(spark, sample_dir, tmp_path):
    single_run_dir = str(tmp_path / "single")
    backfill_dir = str(tmp_path / "series")
    weekly_reports.transaction_summary_report(
        spark, sample_dir, "2026-03-16", single_run_dir
    )
    date_range = "2026-03-10", "2026-03-23"
    weekly_reports.transaction_summary_backfill(
        spark, sample_dir, *date_range, backfill_dir
    )
    single_run_dir = current_version_path(single_run_dir, "transactions", "2026-03-16")
    backfill_dir = current_version_path(
        backfill_dir, "transactions", "2026-03-16_2026-03-23"
    )
    first_file, _ = list_file_names(backfill_dir)
    assert (
        InspectedWorkbook(backfill_dir / first_file).sheets
        == InspectedWorkbook(single_run_dir / first_file).sheets
    )


def test_merchant_report_output_matches_manifest(spark, data_dir, tmp_path):
    manifest_df = weekly_reports.merchant_report_run(
        spark, data_dir, output_dir=str(tmp_path)
    )
    row_counts_by_file = dict(
        manifest_df.select("output", "row_count").dropna().collect()
    )
    version_dir = current_version_path(tmp_path, "merchants", "2026-03-23")
    assert list_file_names(version_dir) == sorted(row_counts_by_file)
    for file_name, row_count in row_counts_by_file.items():
        id_addresses = [
            address
            for address in InspectedWorkbook(version_dir / file_name).values()
            if address[0] == "F" and address != "F3"
        ]
        assert id_addresses == [f"F{4 + offset}" for offset in range(row_count)]


def test_statements_preserve_template_outside_data_region(spark, sample_dir, tmp_path):
    lines_df = weekly_reports.merchant_statement_workbooks(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    version_dir = current_version_path(tmp_path, "statements", "2026-03-30")
    assert list_file_names(version_dir) == sorted(
        {row.file_name for row in lines_df.collect()}
    )
    template = expected_archive.load_workbooks(sample_dir, "report_templates")[
        "statement.xlsx"
    ]
    for file_name in list_file_names(version_dir):
        assert_unchanged_outside_region(
            template, InspectedWorkbook(version_dir / file_name), "EFG"
        )


def test_statements_are_written_without_shuffle_or_sort_after_row_numbering(
    spark, sample_dir, tmp_path
):
    with executed_plans(spark) as plans:
        weekly_reports.merchant_statement_workbooks(
            spark, sample_dir, output_dir=str(tmp_path)
        )
    write_plan, _, aggregation_plan = plans[-1].partition("Window")
    assert "MapInArrow" in write_plan and not re.search("Sort|Exchange", write_plan)
    assert (
        aggregation_plan.count("Exchange hashpartitioning") == 2
        and "partial_sum" in aggregation_plan
    )
    assert "REPARTITION_BY_NUM" in aggregation_plan


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_statements_handle_nulls_and_duplicates(spark, tmp_path, broadcast_limit):
    first_week_time = datetime(2026, 3, 8, 23)
    second_week_time = datetime(2026, 3, 9)
    rows = [
        (1, second_week_time, 2),
        (-1, second_week_time, None),
        (1, first_week_time, None),
        (1, second_week_time, 2),
        (10, first_week_time, 5),
    ]
    rows += [(None, first_week_time, 1), (2, None, 1), (3, datetime(2026, 3, 30), 1)]
    txns_df = spark.createDataFrame(
        rows, "merchant_id long, txn_time timestamp_ntz, amount int"
    )
    txns_df.to(schema_of("txns")).write.parquet(str(tmp_path / "txns.parquet"))
    make_files_df(spark, {}).write.parquet(str(tmp_path / "report_templates.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        lines_df = weekly_reports.merchant_statement_workbooks(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.filter("stamp = '2026-03-30 00:00:00'").drop("stamp"),
        [
            ("statement_1_20260330.xlsx", 4, "2026-03-09", 1, 0.0),
            ("statement_1_20260330.xlsx", 5, "2026-03-16", 2, 4.0),
            ("statement_-1_20260330.xlsx", 4, "2026-03-16", 1, 0.0),
            ("statement_10_20260330.xlsx", 4, "2026-03-09", 1, 5.0),
        ],
    )


def assert_unchanged_outside_region(template, workbook, region_columns):
    for template_sheet, output_sheet in zip(
        template.sheets, workbook.sheets, strict=True
    ):
        xml_pair = template.xml[template_sheet], workbook.xml[output_sheet]
        formatting_xml = [
            re.sub("(?s)<sheetData.*sheetData/?>", "", xml) for xml in xml_pair
        ]
        assert formatting_xml[0] == formatting_xml[1]
        for address, cell in template.sheets[template_sheet].items():
            in_region = (
                address.rstrip("0123456789") in region_columns
                and position(address)[0] >= 4
            )
            if output_sheet != OVERVIEW_SHEET or not (in_region or address == "B1"):
                assert workbook.sheets[output_sheet][address] == cell

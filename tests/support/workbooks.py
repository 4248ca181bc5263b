"""Build and inspect xlsx files independently of the package's own reader and writer.

A round-trip test alone would miss a bug shared by the reader and the writer.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
OVERVIEW_SHEET = "一览表"

# Style indexes: 0 = default, 1 = bold with green fill, 2 = one decimal with green fill, 3 = date.
STYLES_XML = (
    f'<styleSheet xmlns="{MAIN_NAMESPACE}"><numFmts count="2"><numFmt numFmtId="164" formatCode="0.0"/>'
    '<numFmt numFmtId="165" formatCode="d/m/yyyy"/></numFmts><fonts count="2">'
    '<font><sz val="9"/><name val="Serif"/></font><font><b/><sz val="9"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill>'
    '<patternFill patternType="solid"><fgColor rgb="FF00AA00"/></patternFill></fill></fills>'
    '<borders count="1"><border/></borders><cellXfs count="4">'
    '<xf numFmtId="0" fontId="0" fillId="0"/><xf numFmtId="0" fontId="1" fillId="1"/>'
    '<xf numFmtId="164" fontId="0" fillId="1"/><xf numFmtId="165" fontId="0" fillId="0"/>'
    "</cellXfs></styleSheet>"
)
_BUILT_IN_FORMATS = {
    "0": "General",
    "3": "#,##0",
    "4": "#,##0.00",
    "10": "0.00%",
    "49": "@",
}


def position(address: str) -> tuple[int, int]:
    """Parse an A1-style address into 1-based row and column numbers."""
    letters = address.rstrip("0123456789")
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + ord(letter) - 64
    return int(address[len(letters) :]), col_no


def sheet_data_xml(cells: Mapping[str, object]) -> str:
    """Build ``sheetData`` XML from values or ``(value, style index)`` pairs keyed by address."""
    rows: dict[int, str] = {}
    for address in sorted(cells, key=position):
        value, style = (
            cells[address] if isinstance(cells[address], tuple) else (cells[address], 0)
        )
        if value is None:
            cell_suffix = "/>"
        elif isinstance(value, bool):
            cell_suffix = f' t="b"><v>{value:d}</v></c>'
        elif not isinstance(value, str):
            cell_suffix = f"><v>{value}</v></c>"
        elif value.startswith("="):
            cell_suffix = f"><f>{escape(value[1:])}</f><v>0</v></c>"
        else:
            cell_suffix = f' t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        row_no = position(address)[0]
        rows[row_no] = (
            rows.get(row_no, "") + f'<c r="{address}" s="{style}"{cell_suffix}'
        )
    body = "".join(f'<row r="{row_no}">{xml}</row>' for row_no, xml in rows.items())
    return f"<sheetData>{body}</sheetData>"


def make_workbook(
    sheets: Mapping[str, Mapping[str, object] | str],
    active: int = 0,
    strings: str | None = None,
    styles: str | None = STYLES_XML,
    settings: str = "",
    names: str = "",
    extra: Mapping[str, str | bytes] | None = None,
) -> bytes:
    """Build an xlsx file. Each sheet is a cell mapping, inner worksheet XML or a full XML part."""
    parts, rel_types, sheets_xml = {}, {}, ""
    for index, (name, body) in enumerate(sheets.items()):
        xml = body if isinstance(body, str) else sheet_data_xml(body)
        part = f"worksheets/tab{len(sheets) - index}.xml"
        parts[part] = (
            xml
            if "xmlns" in xml
            else f'<worksheet xmlns="{MAIN_NAMESPACE}">{xml}</worksheet>'
        )
        rel_types[part] = "worksheet"
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="id{index}"/>'
        )
    optional_parts = {
        "styles": styles,
        "sharedStrings": strings and f'<sst xmlns="{MAIN_NAMESPACE}">{strings}</sst>',
        "calcChain": f'<calcChain xmlns="{MAIN_NAMESPACE}"><c r="G9" i="1"/></calcChain>',
    }
    for rel_type, xml in optional_parts.items():
        if xml:
            parts[f"{rel_type}.xml"], rel_types[f"{rel_type}.xml"] = xml, rel_type
    workbook_rels = "".join(
        f'<Relationship Id="id{index}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{part}"/>'
        for index, (part, rel_type) in enumerate(rel_types.items())
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{settings}<bookViews>'
        f'<workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets>{names}</workbook>'
    )
    content_types = "".join(
        f'<Override PartName="/xl/{part}" ContentType="text/xml"/>' for part in parts
    )
    root_rel = f'<Relationship Id="a" Type="{RELATIONSHIPS_NAMESPACE}/officeDocument" Target="/xl/workbook.xml"/>'
    rels_template = (
        f'<Relationships xmlns="{PACKAGE_NAMESPACE}/relationships">{{}}</Relationships>'
    )
    members = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE_NAMESPACE}/content-types">{content_types}</Types>',
        "_rels/.rels": rels_template.format(root_rel),
        "xl/_rels/workbook.xml.rels": rels_template.format(workbook_rels),
        **{f"xl/{part}": xml for part, xml in parts.items()},
        **(extra or {}),
    }
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return stream.getvalue()


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Create a DataFrame with one ``(file_name, content)`` row per file."""
    return spark.createDataFrame(
        list(files.items()), "file_name string, content binary"
    )


def write_test_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files into ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_file_names(directory: Path | str) -> list[str]:
    """Return the sorted names of files directly in ``directory``, including hidden files."""
    path = Path(str(directory).removeprefix("file:"))
    return sorted(file.name for file in path.glob("*") if file.is_file())


def current_version_path(base_dir: Path | str, *subdirs: str) -> Path:
    """Return the version directory referenced by the ``CURRENT`` pointer file."""
    path = Path(base_dir, *subdirs)
    return path / (path / "CURRENT").read_text()


class InspectedCell(NamedTuple):
    """A cell's type, value and formatting, as a spreadsheet application would display them."""

    kind: str
    value: object
    number_format: str
    bold: bool
    size: str | None
    fill: str | None


def _text(node: minidom.Element, tag: str) -> str:
    elements = node.getElementsByTagName(tag)
    return "".join(child.data for element in elements for child in element.childNodes)


def _get_attribute(node: minidom.Element, tag: str, name: str) -> str | None:
    return next(
        (element.getAttribute(name) for element in node.getElementsByTagName(tag)), None
    )


class InspectedWorkbook:
    """A parsed workbook, checked for structural errors that spreadsheet applications reject."""

    def __init__(self, source: bytes | Path):
        archive = zipfile.ZipFile(
            io.BytesIO(source) if isinstance(source, bytes) else source
        )
        self.parts = {name: archive.read(name) for name in archive.namelist()}
        assert len(self.parts) == len(archive.namelist())
        dom = {
            name: minidom.parseString(xml)
            for name, xml in self.parts.items()
            if name[-4:] in ".xml.rels"
        }
        declared_parts = dom["[Content_Types].xml"].getElementsByTagName("Override")
        declared_parts = {
            entry.getAttribute("PartName")[1:] for entry in declared_parts
        }
        rel_targets = {
            rel.getAttribute("Id"): posixpath.join("/xl", rel.getAttribute("Target"))[
                1:
            ]
            for rel in dom["xl/_rels/workbook.xml.rels"].getElementsByTagName(
                "Relationship"
            )
        }
        assert set(rel_targets.values()) <= declared_parts <= set(self.parts)

        self._pools = {}
        for tag in ("numFmts", "fonts", "fills", "cellXfs"):
            for style_table in dom["xl/styles.xml"].getElementsByTagName(tag):
                self._pools[tag] = style_table.childNodes
                assert int(style_table.getAttribute("count")) == len(
                    style_table.childNodes
                )
        shared_strings = dom.get("xl/sharedStrings.xml")
        self._strings = (
            [_text(s, "t") for s in shared_strings.getElementsByTagName("si")]
            if shared_strings
            else []
        )

        self.xml, self.sheets = {}, {}
        for sheet in dom["xl/workbook.xml"].getElementsByTagName("sheet"):
            name, part = (
                sheet.getAttribute("name"),
                rel_targets[sheet.getAttribute("r:id")],
            )
            assert 0 < len(name) <= 31 and name.lower() not in map(
                str.lower, self.sheets
            )
            row_numbers = [
                int(row.getAttribute("r"))
                for row in dom[part].getElementsByTagName("row")
            ]
            cells = dom[part].getElementsByTagName("c")
            positions = [position(cell.getAttribute("r")) for cell in cells]
            assert row_numbers == sorted(set(row_numbers)) and positions == sorted(
                set(positions)
            )
            self.xml[name] = self.parts[part].decode()
            self.sheets[name] = {
                cell.getAttribute("r"): self._seen(cell) for cell in cells
            }

    def values(self, sheet: str = OVERVIEW_SHEET) -> dict[str, object]:
        """Return the values of a sheet's non-empty cells, keyed by address."""
        return {
            address: cell.value
            for address, cell in self.sheets[sheet].items()
            if cell.kind != "blank"
        }

    def _seen(self, cell: minidom.Element) -> InspectedCell:
        xf = self._pools["cellXfs"][int(cell.getAttribute("s") or 0)]
        custom_formats = {
            entry.getAttribute("numFmtId"): entry.getAttribute("formatCode")
            for entry in self._pools.get("numFmts", [])
        }
        format_code = (_BUILT_IN_FORMATS | custom_formats)[xf.getAttribute("numFmtId")]
        font = self._pools["fonts"][int(xf.getAttribute("fontId"))]
        fill = self._pools["fills"][int(xf.getAttribute("fillId"))]
        font_style = bool(font.getElementsByTagName("b")), _get_attribute(
            font, "sz", "val"
        )
        return InspectedCell(
            *self._content(cell, format_code),
            format_code,
            *font_style,
            _get_attribute(fill, "fgColor", "rgb"),
        )

    def _content(self, cell: minidom.Element, format_code: str) -> tuple[str, object]:
        cell_type = cell.getAttribute("t")
        raw_value = _text(cell, "v")
        if cell.getElementsByTagName("f"):
            return "formula", "=" + _text(cell, "f")
        if cell_type in ("s", "inlineStr"):
            text = (
                self._strings[int(raw_value)] if cell_type == "s" else _text(cell, "t")
            )
            text = re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
            )
            return ("string", text) if text else ("blank", None)
        if not raw_value:
            return "blank", None
        if cell_type in ("b", "e"):
            return (
                ("boolean", raw_value == "1")
                if cell_type == "b"
                else ("error", raw_value)
            )
        if "yy" not in format_code:
            return "number", float(raw_value)
        timestamp = datetime(1899, 12, 30) + timedelta(
            seconds=round(float(raw_value) * 86_400)
        )
        return (
            ("date", timestamp.date())
            if float(raw_value).is_integer()
            else ("timestamp", timestamp)
        )

"""Write a new workbook from sheet rows rendered by Spark."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from itertools import batched, chain
from typing import BinaryIO, NamedTuple

from sheetmill.xlsx.markup import (
    DATE_FORMATS,
    MAIN_NAMESPACE,
    RELATIONSHIPS_NAMESPACE,
    column_letters,
    encode,
    escape_text,
)

# Header colours for styled sheets: white on blue.
HEADER_FONT_COLOR = "FFFFFF"
HEADER_FILL_COLOR = "4472C4"

# Style indices in STYLESHEET. Each body style is followed by its date and timestamp variants.
PLAIN_BODY, STYLED_BODY, STYLED_HEADER = 0, 3, 6

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_BODY_FORMAT_IDS = (0, 164, 165)
_PLAIN_XF = '<xf numFmtId="{}" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
_BORDERED_XF = (
    '<xf numFmtId="{}" fontId="{}" fillId="{}" borderId="1" xfId="0" applyNumberFormat="1"'
    ' applyFont="1" applyFill="1" applyBorder="1" applyAlignment="1">'
    '<alignment horizontal="center" vertical="center"/></xf>'
)
STYLESHEET = (
    f'{_XML_DECLARATION}<styleSheet xmlns="{MAIN_NAMESPACE}"><numFmts count="2">'
    f'<numFmt numFmtId="164" formatCode="{DATE_FORMATS["date"]}"/>'
    f'<numFmt numFmtId="165" formatCode="{DATE_FORMATS["timestamp"]}"/></numFmts>'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    f'<font><b/><sz val="11"/><color rgb="FF{HEADER_FONT_COLOR}"/><name val="Calibri"/></font>'
    '</fonts><fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill><fill><patternFill patternType="solid">'
    f'<fgColor rgb="FF{HEADER_FILL_COLOR}"/></patternFill></fill></fills>'
    '<borders count="2"><border><left/><right/><top/><bottom/><diagonal/></border><border>'
    '<left style="thin"/><right style="thin"/><top style="thin"/><bottom style="thin"/>'
    '<diagonal/></border></borders><cellStyleXfs count="1">'
    '<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs><cellXfs count="7">'
    + "".join(_PLAIN_XF.format(format_id) for format_id in _BODY_FORMAT_IDS)
    + "".join(_BORDERED_XF.format(format_id, 0, 0) for format_id in _BODY_FORMAT_IDS)
    + _BORDERED_XF.format(0, 1, 2)
    + '</cellXfs><cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/>'
    "</cellStyles></styleSheet>"
)

# A member's size is not known in advance, and some programs reject small files that use ZIP64.
# ZIP64, which lifts the size limit, is therefore only used for members above this threshold.
_ZIP64_THRESHOLD_BYTES = 32 << 20

# A zip member: its name and its content, as either bytes or XML fragments.
ZipMember = tuple[str, bytes | Iterable[str]]


class DeflatedMembers(NamedTuple):
    """Precompressed zip members that can be reused across archives."""

    content: bytes
    entries: list[zipfile.ZipInfo]


def deflate(members: Iterable[ZipMember]) -> DeflatedMembers:
    """Precompress ``members`` in the format used by :func:`write_archive`."""
    stream = io.BytesIO()
    write_archive(stream, members)
    with zipfile.ZipFile(stream) as archive:
        return DeflatedMembers(
            stream.getvalue()[: archive.start_dir], archive.infolist()
        )


def write_archive(
    stream: BinaryIO, members: Iterable[ZipMember | DeflatedMembers]
) -> None:
    """Zip ``members`` into ``stream``, buffering only a bounded amount of each in memory."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for member in members:
            if isinstance(member, DeflatedMembers):
                _add_deflated(archive, member)
            else:
                _add_member(archive, *member)


def _add_member(
    archive: zipfile.ZipFile, name: str, content: bytes | Iterable[str]
) -> None:
    chunks = _iter_chunks(content)
    buffer = bytearray()
    while (
        len(buffer) <= _ZIP64_THRESHOLD_BYTES
        and (chunk := next(chunks, None)) is not None
    ):
        buffer += chunk
    with archive.open(
        name, "w", force_zip64=len(buffer) > _ZIP64_THRESHOLD_BYTES
    ) as member:
        for chunk in chain([buffer], chunks):
            member.write(chunk)


def _add_deflated(archive: zipfile.ZipFile, members: DeflatedMembers) -> None:
    """Append precompressed members to ``archive``.

    ``zipfile`` has no API for this, so the central directory entries are added manually.
    """
    for entry in members.entries:
        if archive.start_dir:
            entry = copy(entry)
            entry.header_offset += archive.start_dir
        archive.filelist.append(entry)
    archive.fp.write(members.content)
    archive.start_dir += len(members.content)


def _iter_chunks(content: bytes | Iterable[str]) -> Iterator[bytes]:
    if isinstance(content, bytes):
        return iter([content])
    return (encode("".join(fragments)) for fragments in batched(content, 1024))


def content_type_xml(part: str, role: str) -> str:
    """Return the ``Override`` element that declares a part's content type."""
    media_type = (
        f"application/vnd.openxmlformats-officedocument.spreadsheetml.{role}+xml"
    )
    return f'<Override PartName="/{part}" ContentType="{media_type}"/>'


def relationship_xml(rel_id: str, role: str, target: str) -> str:
    """Return a ``Relationship`` element that points to ``target``."""
    return f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{role}" Target="{target}"/>'


def _links(relationships: Iterable[str]) -> list[str]:
    header = (
        f'{_XML_DECLARATION}<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">'
    )
    return [header, *relationships, "</Relationships>"]


def _iter_package_parts(sheet_names: Sequence[str]) -> Iterator[ZipMember]:
    """Yield all zip members of a new workbook except the worksheets."""
    sheet_ids = range(1, len(sheet_names) + 1)
    content_types = [
        f'{_XML_DECLARATION}<Types xmlns="{_PACKAGE_NAMESPACE}/content-types"><Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>',
        content_type_xml("xl/workbook.xml", "sheet.main"),
        content_type_xml("xl/styles.xml", "styles"),
        *[
            content_type_xml(f"xl/worksheets/sheet{n}.xml", "worksheet")
            for n in sheet_ids
        ],
        "</Types>",
    ]
    workbook_xml = [
        f'{_XML_DECLARATION}<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>',
        *[
            f'<sheet name="{escape_text(name)}" sheetId="{n}" r:id="rId{n}"/>'
            for n, name in enumerate(sheet_names, 1)
        ],
        "</sheets></workbook>",
    ]
    sheet_rels = [
        relationship_xml(f"rId{n}", "worksheet", f"worksheets/sheet{n}.xml")
        for n in sheet_ids
    ]
    yield "[Content_Types].xml", content_types
    yield "_rels/.rels", _links(
        [relationship_xml("rId1", "officeDocument", "xl/workbook.xml")]
    )
    yield "xl/workbook.xml", workbook_xml
    yield "xl/_rels/workbook.xml.rels", _links(
        [*sheet_rels, relationship_xml("rId0", "styles", "styles.xml")]
    )
    yield "xl/styles.xml", STYLESHEET.encode()


def header_row_xml(
    headers: Sequence[str],
    row_no: int = 1,
    first_col: int = 1,
    style: int = STYLED_HEADER,
) -> str:
    """Return the XML for a row of column headers."""
    cells = "".join(
        f'<c r="{column_letters(col_no)}{row_no}" s="{style}" t="inlineStr">'
        f'<is><t xml:space="preserve">{escape_text(header)}</t></is></c>'
        for col_no, header in enumerate(headers, first_col)
    )
    return f'<row r="{row_no}">{cells}</row>'


def worksheet(rows: Iterable[str], widths: Sequence[int] = ()) -> Iterator[str]:
    """Yield the XML fragments of a worksheet containing ``rows``."""
    yield f'{_XML_DECLARATION}<worksheet xmlns="{MAIN_NAMESPACE}">'
    if widths:
        yield "<cols>"
        for col_no, width in enumerate(widths, 1):
            yield f'<col min="{col_no}" max="{col_no}" width="{width}" customWidth="1"/>'
        yield "</cols>"
    yield "<sheetData>"
    yield from rows
    yield "</sheetData></worksheet>"


def write_workbook(
    stream: BinaryIO, sheet_names: Sequence[str], sheets: Iterable[Iterable[str]]
) -> None:
    """Write a new workbook from one :func:`worksheet` result per sheet name."""
    parts = (
        (f"xl/worksheets/sheet{n}.xml", sheet) for n, sheet in enumerate(sheets, 1)
    )
    write_archive(stream, chain(_iter_package_parts(sheet_names), parts))


def build_single_sheet_workbook(sheet_name: str, rows: Iterable[str]) -> bytes:
    """Build a small single-sheet workbook in memory and return its bytes."""
    stream = io.BytesIO()
    write_workbook(stream, [sheet_name], [worksheet(rows)])
    return stream.getvalue()

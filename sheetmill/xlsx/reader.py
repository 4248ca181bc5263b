"""Parse a single workbook into sheets, rows and cells.

Workbooks created from the same template differ in only a sheet or two. Parse results for small zip
members are therefore kept in an LRU cache and reused when another file has a byte-identical member.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import cached_property, lru_cache
from itertools import count
from operator import attrgetter
from typing import NamedTuple, TypeVar
from urllib.parse import unquote
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

from sheetmill.xlsx.markup import MAX_ROWS, column_number, decode_text, shift_formula
from sheetmill.xlsx.styles import Style, read_styles

# Exceptions raised when a file is truncated, corrupt, encrypted or not a workbook.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_READ_CHUNK_BYTES = 1 << 14
_SMALL_MEMBER_BYTES = 1 << 16

# The zip central directory fields that determine how a member is extracted.
_get_zip_metadata = attrgetter(
    "filename",
    "orig_filename",
    "flag_bits",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)

Parsed = TypeVar("Parsed")

# A parsed cell: (column number, kind, value as text, style index).
Cell = tuple[int, str, str | None, int]


class Sheet(NamedTuple):
    """A worksheet's name and the path of its zip member."""

    name: str
    part: str


@lru_cache(maxsize=64)
def _get_parse_cache(*members: tuple) -> dict:
    """Return the cache of parse results for this exact combination of zip members."""
    return {}


def _read_small_members(archive: zipfile.ZipFile, content: bytes) -> dict[str, tuple]:
    """Return the raw bytes and zip metadata of each small member, keyed by name."""
    members, end = {}, archive.start_dir
    for entry in sorted(
        archive.infolist(), key=attrgetter("header_offset"), reverse=True
    ):
        start, name = entry.header_offset, entry.filename
        is_small = (
            entry.file_size <= _SMALL_MEMBER_BYTES
            and end - start <= _SMALL_MEMBER_BYTES
        )
        if is_small and 0 <= start < end and archive.getinfo(name) is entry:
            members[name] = content[start:end], _get_zip_metadata(entry)
        end = start
    return members


class Workbook:
    """A read-only xlsx workbook. Rows of large sheets are parsed incrementally."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self._small = _read_small_members(self.archive, content)
        self.main_part = dict(self._links("").values())["officeDocument"]
        self.parts_by_role = dict(self._links(self.main_part).values())
        self._index = self.main_part, self.links_part(self.main_part)
        metadata = self._recalled("outline", self._index, self._outline)
        self._tag, sheets, self.active, self.counts_from_1904 = metadata
        self.sheets = list(sheets)

    def _recalled(
        self, cache_key: str, parts: tuple[str, ...], parse: Callable[[], Parsed]
    ) -> Parsed:
        """Return the result of ``parse``, memoized if all ``parts`` are small zip members.

        The result must depend only on ``cache_key`` and the contents of ``parts``.
        """
        members = [*map(self._small.get, parts)]
        cache = _get_parse_cache(*members) if all(members) else {}
        if cache_key not in cache:
            cache[cache_key] = parse()
        return cache[cache_key]

    def _outline(self) -> tuple[dict[str, str], list[Sheet], Sheet, bool]:
        """Return the namespaced cell tags, sheets, active sheet and 1904 date system flag."""
        relationships = self._links(self.main_part)
        root = self.xml(self.main_part)
        namespace = root.tag[: root.tag.find("}") + 1]
        sheets = [
            Sheet(decode_text(element.attrib["name"]), relationships[rel_id][1])
            for element in root.iterfind("{*}sheets/{*}sheet")
            for key, rel_id in element.items()
            if key.endswith("}id") and rel_id
        ]
        if not sheets or any(len(set(field)) < len(field) for field in zip(*sheets)):
            raise ValueError("the file has no sheets, or lists one twice")
        view = root.find("{*}bookViews/*")
        properties = root.find("{*}workbookPr")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        return (
            {name: namespace + name for name in ("c", "f", "is", "r", "t", "v")},
            sheets,
            sheets[active_index if 0 <= active_index < len(sheets) else 0],
            properties is not None and properties.get("date1904") in ("1", "true"),
        )

    @staticmethod
    @lru_cache(maxsize=64)
    def links_part(part: str) -> str:
        """Return the path of the relationships (``.rels``) member for ``part``."""
        folder, name = posixpath.split(part)
        return posixpath.join(folder, "_rels", f"{name}.rels")

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        parts = (self.links_part(part),)
        return self._recalled(
            f"links of {part}", parts, lambda: self._parse_links(part)
        )

    def _parse_links(self, part: str) -> dict[str, tuple[str, str]]:
        relationships = {}
        for rel in self.xml(self.links_part(part)):
            target = posixpath.join(
                "/", posixpath.dirname(part), unquote(rel.attrib["Target"])
            )
            rel_type = rel.attrib["Type"].rsplit("/", 1)[-1]
            relationships[rel.attrib["Id"]] = rel_type, posixpath.normpath(
                target
            ).lstrip("/")
        return relationships

    def xml(self, part: str) -> ElementTree.Element:
        """Parse an entire zip member and return its root element."""
        return ElementTree.fromstring(self.archive.read(part))

    def _growing(self, part: str) -> Iterator[ElementTree.Element]:
        """Parse ``part`` incrementally, yielding the same wrapper element after each chunk."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while chunk := stream.read(_READ_CHUNK_BYTES):
                parser.feed(chunk)
                yield document
        parser.close()
        yield document

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """Yield the children of the element at ``path``, discarding consumed ones to save memory."""
        parent = None
        for document in self._growing(part):
            if (parent := document.find(path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
        yield from () if parent is None else parent

    def design(self, sheet: Sheet) -> ElementTree.Element:
        """Return a sheet's XML without its rows: column widths, merged cells, print setup, etc."""
        for document in self._growing(sheet.part):
            for sheet_data in document.iterfind("*/{*}sheetData"):
                del sheet_data[:]
        return document[0]

    def target(self, name: str) -> Sheet:
        """Return the sheet called ``name``, falling back to the active sheet."""
        return next((sheet for sheet in self.sheets if sheet.name == name), self.active)

    @cached_property
    def styles(self) -> tuple[Style, ...]:
        """The cell styles, ordered by style index."""
        part = self.parts_by_role.get("styles")
        if not part:
            return (Style(),)
        return self._recalled(
            "styles", (part,), lambda: read_styles(self.archive.read(part))
        )

    @cached_property
    def _strings(self) -> list[str]:
        part = self.parts_by_role["sharedStrings"]
        items = self._children(part, "*")
        return self._recalled("strings", (part,), lambda: [*map(self._text, items)])

    def _text(self, item: ElementTree.Element) -> str:
        """Extract the text of a plain or rich text string, excluding phonetic guides."""
        if len(item) == 1 and item[0].tag == self._tag["t"]:
            return decode_text(item[0].text or "")
        text = item.findtext(self._tag["t"], "")
        for run in item.findall(self._tag["r"]):
            text += run.findtext(self._tag["t"], "")
        return decode_text(text)

    def rows(self, sheet: Sheet) -> Iterator[tuple[int, list[Cell]]]:
        """Iterate over ``(row number, cells)`` pairs. Empty cells have the kind 'blank'."""
        lookup_parts = filter(
            None, map(self.parts_by_role.get, ("styles", "sharedStrings"))
        )
        parts = (sheet.part, *self._index, *lookup_parts)
        rows = self._parse_rows(sheet)
        # Most sheets occur only once, so rows are only cached from the second read onward.
        if next(self._recalled("readings", parts, count)) == 0:
            return rows
        cached_rows = self._recalled("rows", parts, lambda: list(rows))
        return ((row_no, cells.copy()) for row_no, cells in cached_rows)

    def _parse_rows(self, sheet: Sheet) -> Iterator[tuple[int, list[Cell]]]:
        cell_tag, formula_tag, value_tag, inline_tag = map(
            self._tag.get, ("c", "f", "v", "is")
        )
        styles = self.styles
        shared_formulas = {}
        row_no = 0
        for row in self._children(sheet.part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            col_no, cells = 0, []
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                cell_type = cell.get("t", "n")
                col_no = (
                    column_number(address.rstrip("0123456789"))
                    if address
                    else col_no + 1
                )
                style_no = int(cell.get("s", 0))
                raw_value = None
                formula = None
                inline_text = ""
                # A single pass over the few children is much cheaper than searching for each tag.
                for child in cell[::-1]:
                    if (tag := child.tag) == value_tag:
                        raw_value = child.text
                    elif tag == inline_tag:
                        inline_text = self._text(child) + inline_text
                    elif tag == formula_tag:
                        formula = child
                if formula is not None:
                    kind = "formula"
                    value = "=" + _resolve_formula(
                        formula, row_no, col_no, shared_formulas
                    )
                elif raw_value and cell_type == "n":
                    number = float(raw_value)
                    parsed_date = styles[style_no].is_date and self._from_serial(number)
                    kind, value = parsed_date or ("number", raw_value)
                elif cell_type == "inlineStr":
                    kind, value = (
                        ("string", inline_text) if inline_text else ("blank", None)
                    )
                else:
                    kind, value = self._other_value(cell_type, raw_value)
                cells.append((col_no, kind, value, style_no))
            yield row_no, cells

    def _other_value(
        self, cell_type: str, raw_value: str | None
    ) -> tuple[str, str | None]:
        if not raw_value:
            text = ""
        elif cell_type == "s":
            text = self._strings[int(raw_value)]
        elif cell_type == "b":
            return "boolean", "true" if raw_value.strip() in ("1", "true") else "false"
        elif cell_type == "e":
            return "error", raw_value
        elif cell_type == "d":
            return _format_date_cell(
                datetime.fromisoformat(raw_value).replace(tzinfo=None)
            )
        else:
            text = decode_text(raw_value)
        return ("string", text) if text else ("blank", None)

    def _from_serial(self, days: float) -> tuple[str, str] | None:
        """Convert an Excel serial date to ``(kind, text)``, or return None if it is out of range."""
        if self.counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel treats 1900 as a leap year, so serials before 29 February use an epoch one day later.
            epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
        try:
            return _format_date_cell(
                epoch + timedelta(milliseconds=round(days * 86_400_000))
            )
        except (OverflowError, ValueError):
            return None


def _format_date_cell(timestamp: datetime) -> tuple[str, str]:
    text = timestamp.isoformat(" ", "seconds")
    return ("date", text[:10]) if text.endswith("00:00:00") else ("timestamp", text)


def _resolve_formula(
    formula: ElementTree.Element,
    row_no: int,
    col_no: int,
    shared_formulas: dict[str, tuple[str, int, int]],
) -> str:
    """Return a cell's formula text, expanding shared formulas, which only their first cell stores."""
    if formula.get("t") != "shared":
        return formula.text or ""
    if formula.text:
        shared_formulas[formula.attrib["si"]] = formula.text, row_no, col_no
    text, first_row, first_col = shared_formulas[formula.attrib["si"]]
    return shift_formula(text, row_no - first_row, col_no - first_col)

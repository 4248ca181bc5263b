"""Write new cells into a copy of a template's target sheet.

Parts are edited as text and never re-serialised, so content this module does not handle,
such as images, frozen panes or print settings, is preserved.
"""

from __future__ import annotations

import codecs
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import escape, unescape

from sheetmill.xlsx import writer
from sheetmill.xlsx.markup import (
    DATE_FORMATS,
    MAIN_NAMESPACE,
    MAX_COLUMNS,
    column_letters,
    escape_text,
    parse_address,
)
from sheetmill.xlsx.reader import Workbook
from sheetmill.xlsx.styles import StyleVariant, add_variants, read_styles

_CONTENT_TYPES_PART = "[Content_Types].xml"
_DAYS_FROM_1900_TO_1904 = 1462
_PLACE, _ROW_NO = itemgetter(0, 1), itemgetter(0)

# A sheet row: its row number and a mapping of column number to SerializedCell fields.
Row = tuple[int, dict[int, tuple]]


def _compile_element_pattern(tag: str) -> re.Pattern:
    attributes = r"""(?:\s+[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*'))*"""
    return re.compile(
        rf"<{tag}(?P<attributes>{attributes})\s*(?:/>|>(?P<body>.*?)</{tag}>)", re.S
    )


_SHEET_DATA, _ROW, _CELL, _TAB = map(
    _compile_element_pattern, ("sheetData", "row", "c", "sheet")
)
_MERGE_CELLS_PATTERN = _compile_element_pattern("mergeCells")
_CACHED_RESULT_PATTERN = re.compile(r"(</f>|<f\s[^<>]*/>)\s*<v\b[^<>]*>[^<]*</v>")
_FORMULA_PATTERN = re.compile(
    r"(<(?:\w+:)?(?:f|formula[12]?|definedName)(?:\s[^<>]*)?>)([^<]+)"
)


class SerializedCell(NamedTuple):
    """A cell ready to be written.

    ``markup`` is the cell's XML after the address and style attributes. Cells read from the
    template have kind 'kept'. Column 0 is a sentinel whose markup holds the row-level attributes,
    such as the height. Date cells also set ``date_text``.
    """

    row_no: int
    col_no: int
    kind: str
    style_no: int
    number_format: str | None
    markup: str
    date_text: str | None = None


class FillRegion(NamedTuple):
    """The area to fill: ``columns`` from ``first_row`` down, plus the ``stamp`` cell's position."""

    first_row: int
    columns: range
    stamp: tuple[int, int]


def _normalize_xml(part: bytes) -> str:
    """Decode XML, normalise line endings, strip comments and convert CDATA to escaped text."""
    is_utf16 = part.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    xml = re.sub(r"\r\n?", "\n", part.decode("utf-16" if is_utf16 else "utf-8-sig"))
    xml = re.sub(r"\A(<\?xml[^>]*)utf-16", r"\1UTF-8", xml, flags=re.I)
    return re.sub(
        r"(?s)<!--.*?-->|<!\[CDATA\[(.*?)]]>", lambda match: escape(match[1] or ""), xml
    )


def _remove_attributes(attributes: str, name_pattern: str) -> str:
    return re.sub(
        rf"""\s+(?:{name_pattern})\s*=\s*(?:"[^"]*"|'[^']*')""", "", attributes
    )


def _rename_sheet_in_formulas(xml: str, old_name: str, new_name: str) -> str:
    old_quoted, new_quoted = (
        "'" + name.replace("'", "''") + "'" for name in (old_name, new_name)
    )
    reference_pattern = re.compile(
        rf"""(?<![\w.\]])({re.escape(old_quoted)}|{re.escape(old_name)})(?=!)|"[^"]*"|'[^']*'""",
        re.I,
    )

    def rewrite_formula(formula: re.Match) -> str:
        text = unescape(formula[2], {"&quot;": '"', "&apos;": "'"})
        renamed = reference_pattern.sub(
            lambda match: new_quoted if match[1] else match[0], text
        )
        return formula[0] if renamed == text else formula[1] + escape(renamed)

    return _FORMULA_PATTERN.sub(rewrite_formula, xml)


def _enable_recalc_on_load(workbook_xml: str) -> str:
    """Set ``fullCalcOnLoad`` so that every formula is recalculated when the file is opened."""
    if "<calcPr" in workbook_xml:
        stripped_xml = _remove_attributes(workbook_xml, "fullCalcOnLoad")
        return stripped_xml.replace("<calcPr", '<calcPr fullCalcOnLoad="1"')
    *_, last_tag = re.finditer(
        r"</?(?:sheets|functionGroups|externalReferences|definedNames)\b[^>]*>",
        workbook_xml,
    )
    return f'{workbook_xml[: last_tag.end()]}<calcPr fullCalcOnLoad="1"/>{workbook_xml[last_tag.end() :]}'


@lru_cache(maxsize=256)
def _compress_styles(
    part: str, xml: bytes, variants: tuple[StyleVariant, ...]
) -> writer.DeflatedMembers:
    return writer.deflate([(part, add_variants(xml, variants))])


class Template:
    """A template workbook whose sheet ``sheet_name`` is filled with data.

    If there is no such sheet, the active sheet is used and renamed to ``sheet_name``.
    """

    def __init__(self, workbook: Workbook, sheet_name: str):
        self._book = workbook
        self._sheet_name = sheet_name
        self._target = workbook.target(sheet_name)
        self._styles_part = workbook.parts_by_role.get("styles", "xl/styles.xml")
        sheet_xml = self._sheet_text(self._target.part)
        sheet_data = _SHEET_DATA.search(sheet_xml)
        if sheet_data is None:
            raise ValueError(f"sheet {self._target.name!r} is no worksheet")
        self._old_rows = sheet_data["body"] or ""
        self._opening = (
            _compile_element_pattern("dimension").sub(
                "", sheet_xml[: sheet_data.start()]
            )
            + "<sheetData>"
        )
        self._closing = "</sheetData>" + sheet_xml[sheet_data.end() :]
        merge_cells = _MERGE_CELLS_PATTERN.search(self._closing)
        range_refs = re.findall(
            r"[A-Z]+[0-9]+:[A-Z]+[0-9]+", merge_cells[0] if merge_cells else ""
        )
        self._merges = {
            ref: tuple(map(parse_address, ref.split(":"))) for ref in range_refs
        }

    def _text(self, part: str) -> str:
        """Return a part's XML with the spreadsheet namespace as the default namespace."""
        xml = _normalize_xml(self._book.archive.read(part))
        root = re.search(r"<(?:(\w+):)?\w+", xml)
        if root and root[1] and f'xmlns:{root[1]}="{MAIN_NAMESPACE}"' in xml:
            xml = f'{xml[: root.end()]} xmlns="{MAIN_NAMESPACE}"{xml[root.end() :]}'
            xml = re.sub(f"(</?){root[1]}:", r"\1", xml)
        if self._target.name != self._sheet_name:
            xml = _rename_sheet_in_formulas(xml, self._target.name, self._sheet_name)
        return xml

    def _sheet_text(self, part: str) -> str:
        """Return a sheet's XML without cached formula results, which new data would make stale."""
        return _CACHED_RESULT_PATTERN.sub(r"\1", self._text(part))

    def check(self) -> None:
        """Validate the template up front, while a failure affects only this template."""
        for sheet in self._book.sheets:
            if sheet != self._target:
                deque(self._book.rows(sheet), maxlen=0)
        stylesheet = self._parts[self._styles_part]
        add_variants(stylesheet, (StyleVariant(0, DATE_FORMATS["date"], True),))
        cells = self._cells
        style_ids = range(len(read_styles(stylesheet)))
        valid_positions = {
            c[:2] for c in cells if c.col_no <= MAX_COLUMNS and c.style_no in style_ids
        }
        if len(valid_positions) < len(cells):
            raise ValueError(
                "a cell is repeated, lies outside the sheet or has an unknown style"
            )

    @cached_property
    def _cells(self) -> list[SerializedCell]:
        return sorted(self._kept_cells(), key=_PLACE)

    def _kept_cells(self) -> Iterator[SerializedCell]:
        rows = zip(
            self._book.rows(self._target), _ROW.finditer(self._old_rows), strict=True
        )
        for (row_no, cells), row_match in rows:
            if attributes := _remove_attributes(row_match["attributes"], "r|spans"):
                yield SerializedCell(row_no, 0, "kept", 0, None, attributes)
            cell_matches = _CELL.finditer(row_match["body"] or "")
            for (col_no, kind, value, style_no), cell_match in zip(
                cells, cell_matches, strict=True
            ):
                body = cell_match["body"] or ""
                if kind == "formula" and re.search(r"""\st=["']shared""", body):
                    # Expand the shared formula, since the cell that defines it may be cleared.
                    body = f"<f>{escape(value[1:])}</f>"
                markup = (
                    f"{_remove_attributes(cell_match['attributes'], 'r|s')}>{body}</c>"
                )
                yield SerializedCell(row_no, col_no, "kept", style_no, None, markup)

    @cached_property
    def _parts(self) -> dict[str, bytes]:
        """All zip members of the output workbook except the target sheet."""
        book, sheet_counter = self._book, count()
        rels_part = book.links_part(book.main_part)

        def rename_target_sheet(sheet_match: re.Match) -> str:
            has_part = re.search(r""":id\s*=\s*["'][^"']""", sheet_match["attributes"])
            if not has_part or book.sheets[next(sheet_counter)] != self._target:
                return sheet_match[0]
            other_attributes = _remove_attributes(sheet_match["attributes"], "name")
            return f'<sheet name="{escape_text(self._sheet_name)}"{other_attributes}/>'

        edited = {
            name: self._text(name)
            for name in book.archive.namelist()
            if _is_chart(name)
        }
        edited |= {
            s.part: self._sheet_text(s.part) for s in book.sheets if s != self._target
        }
        edited[book.main_part] = _enable_recalc_on_load(
            _TAB.sub(rename_target_sheet, self._text(book.main_part))
        )
        # Drop the calculation chain: it may list cleared formulas and is rebuilt on load.
        for index_part in (_CONTENT_TYPES_PART, rels_part):
            entry = r"<(Override|Relationship)\s[^<>]*calcChain[^<>]*>(?:</\1>)?"
            edited[index_part] = re.sub(entry, "", self._text(index_part))
        if "styles" in book.parts_by_role:
            edited[self._styles_part] = self._text(self._styles_part)
        else:
            edited[self._styles_part] = writer.STYLESHEET
            for index_part, entry in (
                (
                    _CONTENT_TYPES_PART,
                    writer.content_type_xml(self._styles_part, "styles"),
                ),
                (
                    rels_part,
                    writer.relationship_xml(
                        "rIdStyles", "styles", f"/{self._styles_part}"
                    ),
                ),
            ):
                entries, _, closing_tag = edited[index_part].rpartition("</")
                edited[index_part] = f"{entries}{entry}</{closing_tag}"
        excluded = (self._target.part, book.parts_by_role.get("calcChain"))
        original_parts = {
            n: book.archive.read(n)
            for n in book.archive.namelist()
            if n not in excluded
        }
        return original_parts | {name: xml.encode() for name, xml in edited.items()}

    @cached_property
    def _common(self) -> writer.DeflatedMembers:
        """The precompressed zip members shared by every output workbook."""
        return writer.deflate(
            part for part in self._parts.items() if part[0] != self._styles_part
        )

    def write(
        self, stream: BinaryIO, cells: Iterable[SerializedCell], region: FillRegion
    ) -> list[str]:
        """Write a copy of the template with ``region`` cleared and ``cells`` overlaid.

        ``cells`` must be in row-major order. New cells inherit the style of the template cells
        they replace. Returns the merged ranges that hide a written value.
        """
        variants: dict[StyleVariant, int] = {}
        merge_conflicts: set[str] = set()
        stylesheet = self._parts[self._styles_part]
        rows = self._overlaid(self._watched(cells, region, merge_conflicts), region)

        def iter_members() -> Iterator[writer.ZipMember | writer.DeflatedMembers]:
            yield self._common
            yield self._target.part, self._sheet(rows, region.stamp, variants)
            # Styles go last: the variants in use are only known once the sheet is written.
            yield _compress_styles(self._styles_part, stylesheet, tuple(variants))

        writer.write_archive(stream, iter_members())
        return sorted(merge_conflicts)

    def _watched(
        self,
        cells: Iterable[SerializedCell],
        region: FillRegion,
        merge_conflicts: set[str],
    ) -> Iterable[SerializedCell]:
        """Pass ``cells`` through, adding merged ranges that hide a value to ``merge_conflicts``.

        A merged range displays only its top-left cell.
        """
        candidate_merges = [
            item for item in self._merges.items() if item[1][1][0] >= region.first_row
        ]

        def record_conflicts(cell: SerializedCell) -> SerializedCell:
            for range_ref, ((top, left), (bottom, right)) in candidate_merges:
                in_range = top <= cell[0] <= bottom and left <= cell[1] <= right
                if in_range and _PLACE(cell) != (top, left) and cell[2] != "blank":
                    merge_conflicts.add(range_ref)
            return cell

        return map(record_conflicts, cells) if candidate_merges else cells

    def _overlaid(
        self, cells: Iterable[SerializedCell], region: FillRegion
    ) -> Iterator[Row]:
        """Merge ``cells`` into the template rows, keeping the last value for each position."""
        template_rows = self._cleared(region)
        template_row = next(template_rows, None)
        for row_no, new_cells in groupby(cells, _ROW_NO):
            row = {}
            while template_row and template_row[0] <= row_no:
                if template_row[0] == row_no:
                    row = template_row[1]
                else:
                    yield template_row
                template_row = next(template_rows, None)
            for cell in new_cells:
                col_no = cell[1]
                row[col_no] = (
                    _inherit_style(row[col_no], cell) if col_no in row else cell
                )
            yield row_no, row
        if template_row:
            yield template_row
            yield from template_rows

    def _cleared(self, region: FillRegion) -> Iterator[Row]:
        for row_no, cells in groupby(self._cells, _ROW_NO):
            row = {cell[1]: cell for cell in cells}
            if row_no >= region.first_row:
                for col_no in row.keys() & region.columns:
                    row[col_no] = (
                        row_no,
                        col_no,
                        "blank",
                        row[col_no][3],
                        None,
                        "/>",
                        None,
                    )
            yield row_no, row

    def _sheet(
        self,
        rows: Iterable[Row],
        stamp_position: tuple[int, int],
        variants: dict[StyleVariant, int],
    ) -> Iterator[str]:
        styles = read_styles(self._parts[self._styles_part])
        style_cache = {}

        def resolve_style(
            style_no: int, number_format: str | None, is_stamp: bool
        ) -> int:
            if is_stamp or number_format not in (None, styles[style_no].number_format):
                variant = StyleVariant(style_no, number_format, is_stamp)
                return variants.setdefault(variant, len(styles) + len(variants))
            return style_no

        yield self._opening
        for row_no, row in rows:
            attributes = ""
            cell_fragments = []
            row_ref = str(row_no)
            stamp_col = stamp_position[1] if row_no == stamp_position[0] else 0
            for col_no in sorted(row):
                _, _, _, style_no, number_format, markup, date_text = row[col_no]
                if col_no == 0:
                    attributes = markup
                    continue
                if date_text and not styles[style_no].is_date:
                    # Without a date format, the date serial would display as a plain number.
                    markup = text_cell_xml(date_text)
                elif date_text and self._book.counts_from_1904:
                    markup = _convert_to_1904_epoch(markup)
                style_key = style_no, number_format, col_no == stamp_col
                if (style := style_cache.get(style_key)) is None:
                    style = style_cache[style_key] = str(resolve_style(*style_key))
                cell_fragments.append(
                    f'<c r="{column_letters(col_no)}{row_ref}" s="{style}"{markup}'
                )
            yield f'<row r="{row_ref}"{attributes}>{"".join(cell_fragments)}</row>'
        yield self._closing


def _inherit_style(base_cell: tuple, cell: tuple) -> tuple:
    """Return ``cell`` with the style of ``base_cell``."""
    return cell[:3] + base_cell[3:4] + cell[4:]


def text_cell_xml(text: str) -> str:
    """Return the markup for an inline string cell containing ``text``."""
    return (
        f' t="inlineStr"><is><t xml:space="preserve">{escape_text(text)}</t></is></c>'
    )


def _is_chart(part: str) -> bool:
    return bool(re.search(r"/charts/chart[^/]*\.xml$", part))


def _convert_to_1904_epoch(markup: str) -> str:
    return re.sub(
        "(?<=<v>)[^<]+",
        lambda match: repr(float(match[0]) - _DAYS_FROM_1900_TO_1904),
        markup,
    )

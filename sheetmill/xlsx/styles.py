"""Parse a workbook's stylesheet and add variants of its cell styles."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple
from xml.dom import minidom
from xml.etree import ElementTree

# Built-in number formats defined by ECMA-376, keyed by format ID.
BUILT_IN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)",
    39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    48: "##0.0E+0",
    49: "@",
}

# Format IDs reserved for locale-specific East Asian date and time formats.
_LOCAL_DATE_FORMATS = dict.fromkeys(
    [*range(27, 37), *range(50, 59)], 'yyyy"年"m"月"d"日"'
)
_FIRST_CUSTOM_FORMAT_ID = 164
_STAMP_FONT_SIZE = 12


class Style(NamedTuple):
    """The formatting properties of a cell style."""

    number_format: str = "General"
    is_date: bool = False
    bold: bool = False
    font_size: float | None = None
    font_color: str | None = None
    fill_color: str | None = None
    centred: bool = False
    thin_border: bool = False


class StyleVariant(NamedTuple):
    """A base style with a different number format, the bold stamp font, or both."""

    base: int
    number_format: str | None
    stamp: bool


def _is_date_format(format_code: str) -> bool:
    if re.search(r"\[(?:h+|m+|s+)\]", format_code, re.I):
        return False
    return bool(
        re.search(
            "[ymdhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code), re.I
        )
    )


def _get_attribute(
    parent: ElementTree.Element, path: str, name: str, default: str = ""
) -> str | None:
    """Return an attribute of the element at ``path``, or None if the element does not exist."""
    element = parent.find(path, {"": "*"})
    return None if element is None else element.get(name, default)


@lru_cache(maxsize=64)
def read_styles(xml: bytes) -> tuple[Style, ...]:
    """Parse the cell styles of a stylesheet, in order.

    Results are cached because files in the same folder usually share a stylesheet.
    """
    root = ElementTree.fromstring(xml)
    formats = BUILT_IN_FORMATS | _LOCAL_DATE_FORMATS
    for custom_format in root.iterfind("{*}numFmts/*"):
        formats[int(custom_format.attrib["numFmtId"])] = custom_format.attrib[
            "formatCode"
        ]
    elements_by_tag = {
        tag: root.findall(f"{{*}}{tag}s/*") for tag in ("font", "fill", "border")
    }

    def parse_style(xf: ElementTree.Element) -> Style:
        font, fill, border = (
            (
                elements[int(xf.get(f"{tag}Id", 0))]
                if elements
                else ElementTree.Element(tag)
            )
            for tag, elements in elements_by_tag.items()
        )
        format_code = formats.get(int(xf.get("numFmtId", 0)), "General")
        alignments = {
            _get_attribute(xf, "alignment", axis) for axis in ("horizontal", "vertical")
        }
        border_styles = {
            _get_attribute(border, side, "style")
            for side in ("left", "right", "top", "bottom")
        }
        return Style(
            number_format=format_code,
            is_date=_is_date_format(format_code),
            bold=_get_attribute(font, "b", "val", "1") in ("1", "true"),
            font_size=float(_get_attribute(font, "sz", "val") or 0) or None,
            font_color=(_get_attribute(font, "color", "rgb") or "")[-6:] or None,
            fill_color=(_get_attribute(fill, "patternFill/fgColor", "rgb") or "")[-6:]
            or None,
            centred=alignments == {"center"},
            thin_border=border_styles == {"thin"},
        )

    return tuple(parse_style(xf) for xf in root.iterfind("{*}cellXfs/*")) or (Style(),)


def _child_elements(parent: minidom.Element, *tags: str) -> list[minidom.Element]:
    children = (node for node in parent.childNodes if isinstance(node, minidom.Element))
    return [child for child in children if not tags or child.tagName in tags]


def _append_element(parent: minidom.Element, element: minidom.Element) -> str:
    """Append ``element``, update the parent's ``count`` attribute and return the new index."""
    index = len(_child_elements(parent))
    parent.appendChild(element)
    parent.setAttribute("count", str(index + 1))
    return str(index)


def _get_or_add_format_id(document: minidom.Document, format_code: str) -> str:
    root = document.documentElement
    if not _child_elements(root, "numFmts"):
        root.insertBefore(document.createElement("numFmts"), root.firstChild)
    (num_fmts,) = _child_elements(root, "numFmts")
    custom_formats = {
        int(e.getAttribute("numFmtId")): e.getAttribute("formatCode")
        for e in _child_elements(num_fmts)
    }
    for format_id, existing_code in (BUILT_IN_FORMATS | custom_formats).items():
        if existing_code == format_code:
            return str(format_id)
    used_ids = [
        int(e.getAttribute("numFmtId")) for e in root.getElementsByTagName("numFmt")
    ]
    element = document.createElement("numFmt")
    element.setAttribute(
        "numFmtId", str(max([_FIRST_CUSTOM_FORMAT_ID - 1, *used_ids]) + 1)
    )
    element.setAttribute("formatCode", format_code)
    _append_element(num_fmts, element)
    return element.getAttribute("numFmtId")


def _add_stamp_font(document: minidom.Document, base_font_id: int) -> str:
    (fonts,) = _child_elements(document.documentElement, "fonts")
    font = document.createElement("font")
    font.appendChild(document.createElement("b"))
    font.appendChild(document.createElement("sz")).setAttribute(
        "val", str(_STAMP_FONT_SIZE)
    )
    for font_property in _child_elements(
        _child_elements(fonts)[base_font_id], "name", "family", "charset"
    ):
        font.appendChild(font_property.cloneNode(True))
    return _append_element(fonts, font)


@lru_cache(maxsize=256)
def add_variants(xml: bytes, variants: tuple[StyleVariant, ...]) -> bytes:
    """Return the stylesheet XML with ``variants`` appended to its cell styles, in order."""
    document = minidom.parseString(xml)
    (cell_xfs,) = _child_elements(document.documentElement, "cellXfs")
    base_styles = _child_elements(cell_xfs)
    for variant in variants:
        xf = base_styles[variant.base].cloneNode(True)
        if variant.number_format:
            xf.setAttribute(
                "numFmtId", _get_or_add_format_id(document, variant.number_format)
            )
            xf.setAttribute("applyNumberFormat", "1")
        if variant.stamp:
            xf.setAttribute(
                "fontId", _add_stamp_font(document, int(xf.getAttribute("fontId") or 0))
            )
            xf.setAttribute("applyFont", "1")
        _append_element(cell_xfs, xf)
    return document.toxml("UTF-8")

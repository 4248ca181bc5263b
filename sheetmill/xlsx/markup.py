"""Cell addresses, text escaping and limits of the xlsx format (ECMA-376)."""

from __future__ import annotations

import re
from functools import cache
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_TEXT_LENGTH = 32_767
MAX_SHEET_NAME_LENGTH = 31

# Number formats that display a serial number as a date or timestamp.
DATE_FORMATS = {"date": "yyyy-mm-dd", "timestamp": "yyyy-mm-dd h:mm:ss"}

# Matches an underscore that could be misread as the start of an escape sequence such as _x000D_.
ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-Fa-f]{4})"

_NOT_IN_XML = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_CONTROL_BYTES = bytes(code for code in range(0x20) if _NOT_IN_XML.match(chr(code)))
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_FORMULA_TOKEN_PATTERN = re.compile(
    r""" "[^"]*" | '[^']*' | \[[^\]]*\]
    | (?<![\w.$]) (?P<address> \$?[A-Z]{1,3}\$?[0-9]+
                             | \$?[A-Z]{1,3}:\$?[A-Z]{1,3}
                             | \$?[0-9]+:\$?[0-9]+ ) (?![\w.(!])""",
    re.X,
)


@cache
def column_number(letters: str) -> int:
    """Convert column letters to a 1-based column number, e.g. A to 1 and AA to 27."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a column: {letters!r}")
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


@cache
def column_letters(number: int) -> str:
    """Convert a 1-based column number to column letters, e.g. 1 to A and 27 to AA."""
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"a sheet has no column {number}")
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(65 + remainder)


def parse_address(address: str) -> tuple[int, int]:
    """Parse a cell address such as ``E4`` into its row and column numbers."""
    match = re.fullmatch("([A-Z]{1,3})([1-9][0-9]*)", address.upper())
    if not match or int(match[2]) > MAX_ROWS or column_number(match[1]) > MAX_COLUMNS:
        raise ValueError(f"not a cell of a worksheet: {address!r}")
    return int(match[2]), column_number(match[1])


def shift_formula(formula: str, rows: int, columns: int) -> str:
    """Shift the relative references in ``formula`` down by ``rows`` and right by ``columns``."""

    def shift_coordinate(match: re.Match) -> str:
        if match[0].startswith("$"):
            return match[0]
        if match[0].isdigit():
            return str(int(match[0]) + rows)
        return column_letters(column_number(match[0]) + columns)

    def shift_token(token: re.Match) -> str:
        return (
            re.sub(r"\$?(?:[A-Z]+|[0-9]+)", shift_coordinate, token[0])
            if token["address"]
            else token[0]
        )

    return _FORMULA_TOKEN_PATTERN.sub(shift_token, formula)


def escape_text(text: str) -> str:
    """Escape ``text`` for use in XML element content and attribute values."""
    return escape(re.sub(ESCAPE_PREFIX_PATTERN, "_x005F_", text), {'"': "&quot;"})


def encode(xml: str) -> bytes:
    """Encode ``xml`` as UTF-8, escaping characters that XML cannot represent as ``_xHHHH_``."""
    data = xml.encode()
    # Fast path: most text needs no escaping, and a byte check is much cheaper than a regex search.
    if data.translate(None, _CONTROL_BYTES) == data and b"\xef\xbf" not in data:
        return data
    return _NOT_IN_XML.sub(lambda match: f"_x{ord(match[0]):04X}_", xml).encode()


def decode_text(text: str) -> str:
    """Decode the ``_xHHHH_`` escape sequences in cell text."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

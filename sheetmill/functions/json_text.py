"""Extract typed fields from JSON strings that may be truncated or have an unexpected schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from sheetmill.functions.columns import quote_identifier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of variants, or null unless ``text`` is a single object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel containing its hash. The sentinel is parsed
    as the second element only if the entire text is one valid JSON value.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(',{"_end":'), checksum, lit("}]"))
    fields_ddl = ", ".join(
        f"{quote_identifier(name)}: variant" for name in [*field_names, "_end"]
    )
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def extract_valid_payload(elements: Column) -> Column:
        is_valid = get(elements, 1)["_end"].try_cast("bigint") == checksum
        return when(is_valid, get(elements, 0).dropFields("_end"))

    # Bind the parsed value to a lambda variable to avoid re-parsing it on every reference.
    return get(transform(array(parsed), extract_valid_payload), 0)


def string_of(member: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for numbers and all other types."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def extract_distinct_strings(member: Column) -> Column:
    """Return the distinct strings in a JSON array variant, or null if it is not an array."""
    strings = transform(member.try_cast("array<variant>"), string_of)
    return array_distinct(array_compact(strings))

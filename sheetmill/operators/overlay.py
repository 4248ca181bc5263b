"""Stamp, clear and fill forms in bulk, represented as DataFrames of cells.

Each cell has its form's keys, ``sheet``, ``row_no``, ``col_no``, ``kind``, ``cell_value`` and
``number_format``. Any extra columns, such as a style ID, are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from sheetmill.operators.joins import join_group_summary
from sheetmill.operators.layout import DEFAULT_FORM_LAYOUT, FormLayout, place_cells
from sheetmill.storage import materialize
from sheetmill.xlsx.markup import parse_address


def _in_region(layout: FormLayout, width: int | Column) -> Column:
    return (
        (col("sheet") == layout.sheet)
        & (col("row_no") >= layout.first_row)
        & col("col_no").between(layout.first_col, layout.first_col + width - 1)
    )


def clear_region(
    cells: DataFrame, width: int | Column, layout: FormLayout = DEFAULT_FORM_LAYOUT
) -> DataFrame:
    """Clear ``width`` columns from the anchor down, including footers and formulas; keep styles."""
    in_region = _in_region(layout, width)
    return cells.withColumns(
        {
            "kind": when(in_region, "blank").otherwise(col("kind")),
            "cell_value": when(~in_region, col("cell_value")),
        }
    )


def get_first_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the line ``width`` from the first line of each form."""
    return lines.filter("position = 0").select(*columns, size("cells").alias("width"))


def overlay(
    forms: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
) -> DataFrame:
    """Upsert ``lines`` and their ``stamp`` into ``forms``, which must have the lines' ``width``.

    Precedence, highest first: new data, cleared region, stamp, original form. Blank new cells also
    overwrite existing values, and a new cell without a number format keeps the existing one.
    """
    stamp_row, stamp_col = parse_address(layout.stamp_cell)
    sheet = lit(layout.sheet)
    stamps_df = (
        get_first_lines(lines, *keys, "stamp")
        .withColumnRenamed("stamp", "cell_value")
        .withColumns(
            {"sheet": sheet, "row_no": lit(stamp_row), "col_no": lit(stamp_col)}
        )
        .filter(~_in_region(layout, col("width")))
        .withColumns({"kind": lit("string"), "number_format": lit(None).cast("string")})
        .drop("width")
    )
    data_cells_df = place_cells(lines, keys, layout.anchor).withColumn("sheet", sheet)
    aliases = {name: f"_new_{name}" for name in ("kind", "cell_value", "number_format")}
    updates_df = data_cells_df.unionByName(stamps_df).withColumnsRenamed(aliases)
    return (
        clear_region(forms, col("width"), layout)
        .join(updates_df, [*keys, "sheet", "row_no", "col_no"], "full")
        .withColumns(
            {
                "kind": coalesce("_new_kind", "kind"),
                "cell_value": expr(
                    "if(_new_kind IS NULL, cell_value, _new_cell_value)"
                ),
                "number_format": coalesce("_new_number_format", "number_format"),
            }
        )
        .drop("width", *aliases.values())
    )


def fill_forms(
    forms: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
) -> DataFrame:
    """Fill each key's form with its lines, dropping keys that have no form or no lines.

    If a form lacks the layout's sheet, the sheet whose name sorts first is renamed and used.
    """
    keys = list(keys)
    sheets_df = forms.select(*keys, "sheet").distinct()
    matching_sheet = when(col("sheet") == layout.sheet, col("sheet"))
    target_sheet = coalesce(F.min(matching_sheet), F.min("sheet"))
    targets_df = sheets_df.groupBy(*keys).agg(target_sheet.alias("_target"))
    renamed_sheet = when(col("sheet") == col("_target"), layout.sheet).otherwise(
        col("sheet")
    )
    lines = materialize(join_group_summary(lines, targets_df, keys))
    matched_forms_df = forms.join(get_first_lines(lines, *keys, "_target"), keys)
    return overlay(
        matched_forms_df.withColumn("sheet", renamed_sheet).drop("_target"),
        lines,
        keys,
        layout,
    )

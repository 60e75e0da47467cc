"""Template sheets held as a cell table.

Workbooks arrive as ``cells(workbook, sheet_idx, sheet, row, col, kind,
value)`` with 1-based positions and every value as text. A template sheet
has units in row 3, variable names in row 4 and data from row 5. These
readers turn cells into tables with conditional aggregation, so a sheet is
one shuffle keyed by ``(workbook, row)`` whatever its width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.functions.missing import non_blank

UNIT_ROW = 3
NAME_ROW = 4

# Template columns holding integer identifiers and counts.
INTEGER_COLUMNS = (
    "sampling_location_number",
    "treatment_number",
    "weather_station_id",
    "number_of_samples",
)
# Template columns holding calendar dates.
DATE_COLUMNS = ("date_of_measurement", "weather_date")
# Template columns holding a time of day as HH:mm:ss text.
TIME_COLUMNS = ("time_of_measurement",)

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def default_cell_type(name: str) -> str:
    """Spark type of a template column, decided by its standard name."""
    if name in INTEGER_COLUMNS:
        return "bigint"
    if name in DATE_COLUMNS:
        return "date"
    if name in TIME_COLUMNS:
        return "string"
    return "double"


def cast_cell(value: Column, type_name: str) -> Column:
    """Cast cell text; a value that does not fit its type becomes NULL."""
    v = F.when(non_blank(value), value)
    if type_name == "date":
        return F.when(v.rlike(DATE_TEXT), v.try_cast("date"))
    if type_name == "string":
        return v
    return v.try_cast(type_name)


def row_cells(cells: DataFrame, row: int) -> DataFrame:
    """``(workbook, sheet_idx, sheet, col, value)`` of one row of every sheet.

    Copies of a cell collapse to one row.
    """
    return (
        cells.where(F.col("row") == F.lit(row))
        .select("workbook", "sheet_idx", "sheet", "col", "value")
        .dropDuplicates(["workbook", "sheet_idx", "col"])
    )


def header_names(cells: DataFrame, sheet: str, header_row: int = NAME_ROW) -> DataFrame:
    """Non-blank header cells of one named sheet: ``(workbook, sheet_idx, col, name)``."""
    return (
        row_cells(cells.where(F.col("sheet") == F.lit(sheet)), header_row)
        .where(non_blank("value"))
        .select("workbook", "sheet_idx", "col", F.col("value").alias("name"))
    )


def sheet_table(
    cells: DataFrame,
    sheet: str,
    header_row: int = NAME_ROW,
    cell_type: Callable[[str], str] = default_cell_type,
) -> DataFrame:
    """One named sheet of every workbook as a typed table.

    Column names are the header-row cells exactly as stored, ordered by
    their column position. Data rows are the rows below the header with at
    least one non-blank cell; each gives one output row with ``workbook``
    and its row number ``_row``. Workbooks without the sheet give nothing.
    The header names are schema-sized and are read on the driver to fix the
    output schema.
    """
    headers = header_names(cells, sheet, header_row)
    ordered = (
        headers.groupBy("name")
        .agg(F.min("col").alias("pos"))
        .orderBy("pos", "name")
        .collect()
    )
    names = [r["name"] for r in ordered]
    data = (
        cells.where(
            (F.col("sheet") == F.lit(sheet))
            & (F.col("row") > F.lit(header_row))
            & non_blank("value")
        )
        .select("workbook", "sheet_idx", "row", "col", "value")
    )
    tagged = data.join(
        sized_broadcast(headers), ["workbook", "sheet_idx", "col"], "left"
    )
    aggs = [
        F.max(F.when(F.col("name") == F.lit(n), F.col("value"))).alias(n)
        for n in names
    ]
    wide = tagged.groupBy("workbook", "sheet_idx", "row").agg(
        *(aggs or [F.count(F.lit(1)).alias("_cells")])
    )
    typed = [cast_cell(F.col(f"`{n}`"), cell_type(n)).alias(n) for n in names]
    return wide.select(
        "workbook", F.col("row").alias("_row"), *typed
    )


def sheet_catalog(cells: DataFrame) -> DataFrame:
    """Every sheet with whether it is empty and its last non-blank row."""
    return cells.groupBy("workbook", "sheet_idx", "sheet").agg(
        (~F.max(non_blank("value"))).alias("empty"),
        F.max(F.when(non_blank("value"), F.col("row"))).cast("int").alias("max_row"),
    ).select(
        "workbook",
        "sheet_idx",
        "sheet",
        F.coalesce(F.col("empty"), F.lit(True)).alias("empty"),
        "max_row",
    )


def header_pairs(
    cells: DataFrame, unit_row: int = UNIT_ROW, name_row: int = NAME_ROW
) -> DataFrame:
    """Variable name and unit of every column of every sheet.

    One row per ``(workbook, sheet_idx, col)`` whose unit or name cell is
    non-blank; values are kept exactly as stored.
    """
    rows = cells.where(F.col("row").isin(unit_row, name_row))
    return (
        rows.groupBy("workbook", "sheet_idx", "sheet", "col")
        .agg(
            F.max(F.when(F.col("row") == F.lit(name_row), F.col("value"))).alias("variable_name"),
            F.max(F.when(F.col("row") == F.lit(unit_row), F.col("value"))).alias("unit_or_type"),
        )
        .where(non_blank("variable_name") | non_blank("unit_or_type"))
        .select("workbook", "sheet_idx", "sheet", "col", "variable_name", "unit_or_type")
    )

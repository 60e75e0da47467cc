"""Cell-by-cell merge of incoming values into an existing table.

Both sides pair on every key being equal or both NULL; the join is a full
outer join, so unpaired rows of either side stay and repeated keys multiply
rows. The existing table decides the output columns and their order.
Under ``fill`` an existing non-null cell always wins; under ``overwrite``
an incoming non-null value wins, and an incoming NULL never erases a cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestline.functions.missing import non_blank
from harvestline.sources.sheets import NAME_ROW, cast_cell, row_cells

MODES = ("fill", "overwrite")

# Standard column names a sensor export can merge on, in key order.
SENSOR_KEY_ROLES = (
    "sampling_location_number",
    "date_of_measurement",
    "time_of_measurement",
    "layer_top_depth",
)


# Key columns of the sheets that several people fill in: entity, date, level.
SHARED_SHEETS = {
    "FINAL_GROWTH": ("treatment_number", "date_of_measurement", None),
    "WEATHER_DAILY": ("weather_station_id", "weather_date", None),
    "SOIL_LAYERS": ("sampling_location_number", "date_of_measurement", "layer_top_depth"),
    "SOIL_EXTRA": ("sampling_location_number", "date_of_measurement", "layer_top_depth"),
}


def _q(name: str) -> str:
    return f"`{name}`"


def merge_cells(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], mode: str = "fill"
) -> DataFrame:
    """Full outer, null-safe merge of ``incoming`` into ``existing``.

    Key columns must exist on both sides; incoming columns the existing
    table lacks are dropped.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    keys = list(keys)
    if not keys:
        raise ValueError("a merge needs at least one key column")
    t_cols = existing.columns
    i_cols = set(incoming.columns)
    for k in keys:
        if k not in t_cols or k not in i_cols:
            raise ValueError(f"key column {k!r} must exist on both sides")
    shared = [c for c in t_cols if c in i_cols]
    t = existing.select(*[F.col(_q(c)).alias(f"t{i}") for i, c in enumerate(t_cols)])
    i_names = {c: f"i{n}" for n, c in enumerate(shared)}
    i = incoming.select(*[F.col(_q(c)).alias(i_names[c]) for c in shared])
    t_names = {c: f"t{n}" for n, c in enumerate(t_cols)}
    cond = reduce(
        lambda a, b: a & b,
        [F.col(t_names[k]).eqNullSafe(F.col(i_names[k])) for k in keys],
    )
    joined = t.join(i, cond, "full")
    out = []
    for c in t_cols:
        tc = F.col(t_names[c])
        if c in i_names:
            ic = F.col(i_names[c])
            if c in keys or mode == "fill":
                out.append(F.coalesce(tc, ic).alias(c))
            else:
                out.append(F.coalesce(ic, tc).alias(c))
        else:
            out.append(tc.alias(c))
    return joined.select(*out)


def infer_merge_keys(
    cells: DataFrame, roles: Sequence[str] = SENSOR_KEY_ROLES, name_row: int = NAME_ROW
) -> DataFrame:
    """Key columns a sensor export would merge on, per sheet.

    ``key_columns`` lists the role names found exactly in the sheet's
    variable-name row, in role order; ``usable`` is false when none is.
    """
    sheets = cells.select("workbook", "sheet_idx", "sheet").distinct()
    names = (
        row_cells(cells, name_row)
        .where(F.col("value").isin(*roles))
        .groupBy("workbook", "sheet_idx")
        .agg(F.collect_set("value").alias("names"))
    )
    role_arr = F.array(*[F.lit(r) for r in roles])
    joined = sheets.join(names, ["workbook", "sheet_idx"], "left")
    present = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    key_columns = F.filter(role_arr, lambda r: F.array_contains(present, r))
    return joined.select(
        "workbook",
        "sheet_idx",
        "sheet",
        key_columns.alias("key_columns"),
        (F.size(key_columns) > 0).alias("usable"),
    )


def common_keys(existing: DataFrame, incoming: DataFrame, roles: Sequence[str]) -> list[str]:
    """Roles both tables have, in role order; an empty result is an error."""
    t, i = set(existing.columns), set(incoming.columns)
    keys = [r for r in roles if r in t and r in i]
    if not keys:
        raise ValueError("the tables share no key column")
    return keys


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly ``schema``'s columns in its order.

    Columns ``df`` has keep their values (cast to the target type); missing
    ones are NULL; extra ones are dropped. Names match exactly.
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(_q(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def project_common_columns(df: DataFrame, template_columns: Sequence[str]) -> DataFrame:
    """Only the columns the template also has, in ``df``'s order (exact names)."""
    keep = set(template_columns)
    return df.select(*[F.col(_q(c)) for c in df.columns if c in keep])


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in key order, missing keys last: the order a published sheet shows.

    A global sort is a range-partitioned shuffle, so it is applied only when
    publishing, never between steps.
    """
    return df.orderBy(*[F.asc_nulls_last(F.col(_q(k))) for k in keys])


def combine_workbooks(
    cells: DataFrame, sheets: Mapping[str, Sequence[str | None]] = SHARED_SHEETS, name_row: int = NAME_ROW
) -> DataFrame:
    """One value per sheet name, key and variable over all workbooks.

    The first non-blank cell by workbook, row and column gives ``value``;
    ``n_values`` counts the distinct texts, so more than one tells that the
    workbooks disagree. A missing key column or cell is a NULL key, and NULL
    keys belong together. Only single sheet rows are gathered in one place.
    """
    cells = cells.where(F.col("sheet").isin(*sheets))
    names = row_cells(cells, name_row).select("workbook", "sheet_idx", "col", F.col("value").alias("variable"))
    data = cells.where((F.col("row") > name_row) & non_blank("value")).join(
        names.where(non_blank("variable")), ["workbook", "sheet_idx", "col"]
    )

    def is_key(place: int):
        named = [
            (F.col("sheet") == sheet) & (F.col("variable") == keys[place])
            for sheet, keys in sheets.items()
            if keys[place]
        ]
        return reduce(lambda a, b: a | b, named, F.lit(False))

    def key(place: int, type_name: str):
        return cast_cell(F.max(F.when(is_key(place), F.col("value"))), type_name)

    cell = F.struct("workbook", "row", "col", "value", "variable")
    rows = data.groupBy("workbook", "sheet_idx", "sheet", "row").agg(
        key(0, "bigint").alias("entity_id"),
        key(1, "date").alias("date"),
        key(2, "double").alias("level"),
        F.collect_list(F.when(~(is_key(0) | is_key(1) | is_key(2)), cell)).alias("found"),
    )
    found = rows.select("sheet", "entity_id", "date", "level", F.explode("found").alias("c"))
    return (
        found.groupBy("sheet", "entity_id", "date", "level", F.col("c.variable").alias("variable"))
        .agg(F.min("c").alias("first"), F.count_distinct("c.value").alias("n_values"))
        .select(
            "sheet", "entity_id", "date", "level", "variable",
            F.col("first.value").alias("value"), F.col("first.workbook").alias("workbook"), "n_values",
        )
    )

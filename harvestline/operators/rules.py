"""Export rules: parse them, route their variables to template sheets,
report the ones an export would skip, and lay rule results out wide."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.functions.aggregates import AGGREGATIONS
from harvestline.functions.missing import non_blank
from harvestline.functions.rules import rule_matches, strip_blanks
from harvestline.sources.sheets import NAME_ROW, header_pairs, row_cells

# Divisors that turn a value type's unit into a template's unit. Radiation is
# a mean power held for a day.
UNIT_DIVISORS = {("%", "m3/m3"): 100.0, ("hPa", "kPa"): 10.0, ("W/m2", "MJ/m2"): 11.574}


def extract_rules(valuetypes: DataFrame) -> DataFrame:
    """One row per rule found in a value type's comment.

    ``rule_idx`` numbers a comment's rules from 0 in text order. The
    variable loses surrounding whitespace, a missing factor or aggregate is
    NULL. ``problem`` flags a rule an export cannot use: ``zero_factor`` or
    ``unknown_aggregate`` (names are case-sensitive).
    """
    exploded = valuetypes.select(
        "valuetype_id", F.posexplode(rule_matches(F.col("comment"))).alias("rule_idx", "m")
    )
    factor = F.nullif(F.col("m.factor"), F.lit(""))
    aggregation = F.nullif(F.col("m.aggregation"), F.lit(""))
    divisor = factor.cast("double")
    allowed = F.array(*[F.lit(a) for a in AGGREGATIONS])
    problem = (
        F.when(divisor == F.lit(0.0), F.lit("zero_factor"))
        .when(
            aggregation.isNotNull() & ~F.array_contains(allowed, aggregation),
            F.lit("unknown_aggregate"),
        )
    )
    return exploded.select(
        "valuetype_id",
        F.col("rule_idx").cast("int").alias("rule_idx"),
        strip_blanks(F.col("m.variable")).alias("variable"),
        divisor.alias("divisor"),
        aggregation.alias("aggregation"),
        problem.alias("problem"),
    )


def route_variable(rules: DataFrame, cells: DataFrame, name_row: int = NAME_ROW) -> DataFrame:
    """Target sheet per ``(workbook, variable)``: the last sheet whose
    variable-name row holds the exact name. Unrouted variables give no row."""
    variables = rules.where(F.col("problem").isNull()).select("variable").distinct()
    names = row_cells(cells, name_row).select(
        "workbook", "sheet_idx", "sheet", F.col("value").alias("variable")
    )
    hits = names.join(sized_broadcast(variables), "variable", "inner")
    return hits.groupBy("workbook", "variable").agg(
        F.max_by(F.struct("sheet_idx", "sheet"), F.col("sheet_idx")).alias("s")
    ).select("workbook", "variable", F.col("s.sheet_idx").alias("sheet_idx"), F.col("s.sheet").alias("sheet"))


def skipped_rules(
    rules: DataFrame,
    obs_valuetypes: DataFrame,
    cells: DataFrame,
    workbook: str,
    date_column: str | Sequence[str],
    name_row: int = NAME_ROW,
) -> DataFrame:
    """Rules an export would skip, with the first reason that applies.

    ``obs_valuetypes`` holds the value types that have readings in the
    export's window. Reasons, in order: ``bad_rule``, ``no_data``,
    ``no_sheet``, ``no_date_column`` (the routed sheet names none of
    ``date_column``).
    """
    date_columns = [date_column] if isinstance(date_column, str) else list(date_column)
    wb_cells = cells.where(F.col("workbook") == F.lit(workbook))
    routes = route_variable(rules, wb_cells, name_row).select("variable", "sheet_idx")
    has_date = (
        row_cells(wb_cells, name_row)
        .where(F.col("value").isin(*date_columns))
        .select("sheet_idx")
        .distinct()
        .withColumn("has_date", F.lit(True))
    )
    with_data = obs_valuetypes.select("valuetype_id").distinct().withColumn("has_data", F.lit(True))
    r = (
        rules.join(F.broadcast(with_data), "valuetype_id", "left")
        .join(F.broadcast(routes), "variable", "left")
        .join(F.broadcast(has_date), "sheet_idx", "left")
    )
    reason = (
        F.when(F.col("problem").isNotNull(), F.lit("bad_rule"))
        .when(F.col("has_data").isNull(), F.lit("no_data"))
        .when(F.col("sheet_idx").isNull(), F.lit("no_sheet"))
        .when(F.col("has_date").isNull(), F.lit("no_date_column"))
    )
    return (
        r.select("valuetype_id", "rule_idx", "variable", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def first_non_null_by(value: Column, order: Sequence[Column]) -> Column:
    """Value of the lowest ``order`` among rows where ``value`` is non-null."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(*order)))


def last_non_null_by(value: Column, order: Sequence[Column]) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def rules_to_wide(
    daily: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """One row per key, one column per variable.

    A variable fed by several rules takes the value of the first rule, in
    ``(valuetype_id, rule_idx)`` order, that has a non-null value there.
    """
    order = [F.col("valuetype_id"), F.col("rule_idx")]
    cols = [
        first_non_null_by(
            F.when(F.col("variable") == F.lit(v), F.col("value")), order
        ).alias(v)
        for v in variables
    ]
    return daily.groupBy(*keys).agg(*cols)


def sequential_merge(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merging rule outputs one after another into an empty sheet.

    Under fill the first non-null value in ``(valuetype_id, rule_idx)`` order
    stays; under overwrite the last non-null value replaces earlier ones.
    """
    order = [F.col("valuetype_id"), F.col("rule_idx")]
    return daily.groupBy(*keys).agg(
        first_non_null_by(F.col("value"), order).alias("value_fill"),
        last_non_null_by(F.col("value"), order).alias("value_overwrite"),
    )


def rule_unit_conflicts(
    rules: DataFrame,
    valuetypes: DataFrame,
    cells: DataFrame,
    divisors: Mapping[tuple[str, str], float] = UNIT_DIVISORS,
) -> DataFrame:
    """Usable rules whose divisor does not lead to the template column's unit.

    One row per rule and workbook that has a sheet for its variable, if the
    rule's divisor (1 when it has none) is not the expected one, or none is
    known. Equal units expect 1, the pairs in ``divisors`` theirs. Units
    compare exactly as stored.
    """
    columns = (
        header_pairs(cells)
        .groupBy("workbook", "sheet_idx", F.col("variable_name").alias("variable"))
        .agg(F.min_by("unit_or_type", "col").alias("template_unit"))
    )
    targets = route_variable(rules, cells).join(columns, ["workbook", "sheet_idx", "variable"], "left")
    unit, template = F.col("unit"), F.col("template_unit")
    expected = F.when(non_blank(unit) & (unit == template), F.lit(1.0))
    for (source, target), divisor in divisors.items():
        expected = expected.when((unit == source) & (template == target), F.lit(divisor))
    return (
        rules.where(F.col("problem").isNull())
        .join(sized_broadcast(valuetypes.select("valuetype_id", "unit")), "valuetype_id")
        .join(sized_broadcast(targets), "variable")
        .withColumn("expected_divisor", expected)
        .where(~F.coalesce(F.col("divisor"), F.lit(1.0)).eqNullSafe(F.col("expected_divisor")))
        .select(
            "workbook", "valuetype_id", "rule_idx", "variable", "sheet",
            "unit", "template_unit", "divisor", "expected_divisor",
        )
    )

"""Sensor jobs over the observation store: fetch readings, apply the export
rules in value-type comments, and lay the daily results out as template
sheets expect them.

Each job takes a session and the folder holding the tables, plus its
parameters; the ``*_SQL`` constants state the same result in plain SQL over
tables of the same names, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.functions.aggregates import check_aggregation
from harvestline.functions.timeofday import within_days
from harvestline.operators import observations as obs_ops
from harvestline.operators import rules as rule_ops
from harvestline.operators import merge as merge_ops
from harvestline.operators.merge import merge_cells
from harvestline.sources import tables
from harvestline.plans.workbooks import sheet_cells_sql
from harvestline.sources.sheets import NAME_ROW, row_cells, sheet_table

# Standard names the templates use for the roles of a daily sensor value.
SOIL_ROLES = {
    "site_id": "sampling_location_number",
    "date": "date_of_measurement",
    "level": "layer_top_depth",
}
WEATHER_ROLES = {"site_id": "weather_station_id", "date": "weather_date"}


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return rule_ops.extract_rules(tables.valuetypes(spark, root))


def _routed_variables(
    spark: SparkSession, root: str, workbook: str, sheet: str
) -> list[str]:
    """Variables routed to ``sheet`` of ``workbook``, in the sheet's column order."""
    cells = tables.workbook_cells(spark, root).where(F.col("workbook") == F.lit(workbook))
    routes = rule_ops.route_variable(_rules(spark, root), cells).where(F.col("sheet") == F.lit(sheet))
    cols = row_cells(cells.where(F.col("sheet") == F.lit(sheet)), NAME_ROW).select(
        F.col("value").alias("variable"), "col"
    )
    rows = (
        routes.join(cols, "variable")
        .groupBy("variable")
        .agg(F.min("col").alias("col"))
        .orderBy("col")
        .collect()
    )
    return [r["variable"] for r in rows]


# ---------------------------------------------------------------- fetch


def observations_by_valuetype(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 2,
    project_id: int | None = 11,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-10",
) -> DataFrame:
    """Every reading of one quantity at all sites of a project over whole days."""
    o = obs_ops.observations(
        tables.records(spark, root),
        tables.datasets(spark, root),
        first_day,
        last_day,
        valuetype_id=valuetype_id,
        project_id=project_id,
    )
    return o.select("dataset_id", "site_id", "level", "date", "time_of_day_us", "value")


OBSERVATIONS_BY_VALUETYPE_SQL = """
SELECT r.dataset_id, d.site_id, d.level, CAST(r.time AS DATE) AS date,
       epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP)) AS time_of_day_us,
       CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
WHERE d.valuetype_id = 2 AND d.project_id = 11
  AND r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-06-11 00:00:00'
"""


def observations_by_site(
    spark: SparkSession,
    root: str,
    site_id: int = 100,
    project_id: int | None = None,
    first_day: str = "2024-07-01",
    last_day: str = "2024-07-08",
) -> DataFrame:
    """Every reading of all quantities at one site, every dataset and depth kept."""
    o = obs_ops.observations(
        tables.records(spark, root),
        tables.datasets(spark, root),
        first_day,
        last_day,
        site_id=site_id,
        project_id=project_id,
    )
    return o.select("dataset_id", "valuetype_id", "level", "date", "time_of_day_us", "value")


OBSERVATIONS_BY_SITE_SQL = """
SELECT r.dataset_id, d.valuetype_id, d.level, CAST(r.time AS DATE) AS date,
       epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP)) AS time_of_day_us,
       CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
WHERE d.site_id = 100
  AND r.time >= TIMESTAMP '2024-07-01 00:00:00' AND r.time < TIMESTAMP '2024-07-09 00:00:00'
"""


# ---------------------------------------------------------------- daily


def aggregate_daily(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 3,
    aggregation: str = "mean",
    divisor: float | None = None,
    project_id: int | None = None,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-30",
) -> DataFrame:
    """One quantity rolled up per site, level and day with a named aggregate."""
    check_aggregation(aggregation)
    o = obs_ops.observations(
        tables.records(spark, root),
        tables.datasets(spark, root),
        first_day,
        last_day,
        valuetype_id=valuetype_id,
        project_id=project_id,
    )
    return obs_ops.aggregate_daily(o, aggregation, divisor).select(
        "site_id", "level", "date", "time_of_day_us", "value"
    )


AGGREGATE_DAILY_SQL = """
WITH o AS (
  SELECT d.site_id, d.level, CAST(r.time AS DATE) AS date,
         epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP)) AS tod,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
  FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE d.valuetype_id = 3
    AND r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT site_id, level, date, CAST(floor(sum(tod) / count(*)) AS BIGINT) AS time_of_day_us,
       avg(value) AS value
FROM o GROUP BY site_id, level, date
"""


# ---------------------------------------------------------------- rules


def extract_rules(spark: SparkSession, root: str) -> DataFrame:
    """Export rules of every value type, with unusable ones flagged."""
    return _rules(spark, root)


def route_variable(spark: SparkSession, root: str) -> DataFrame:
    """Target sheet of every rule variable in every template workbook."""
    return rule_ops.route_variable(
        _rules(spark, root), tables.workbook_cells(spark, root)
    ).select("workbook", "variable", "sheet_idx", "sheet")


def apply_rules_daily(
    spark: SparkSession,
    root: str,
    project_id: int | None = None,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-07",
) -> DataFrame:
    """Every rule's target variable from raw readings in one pass."""
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        project_id=project_id,
    )
    return obs_ops.apply_rules_daily(o, _rules(spark, root)).select(
        "valuetype_id", "rule_idx", "variable", "site_id", "level", "date",
        "time_of_day_us", "value",
    )


def convert_units(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 12,
    first_day: str = "2024-05-01",
    last_day: str = "2024-05-03",
) -> DataFrame:
    """Readings of one value type in each rule's unit, every rule from raw values."""
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        valuetype_id=valuetype_id,
    )
    return obs_ops.convert_by_rules(o, _rules(spark, root)).select(
        "rule_idx", "variable", "dataset_id", "time", "value"
    )


def site_rules_daily(
    spark: SparkSession,
    root: str,
    site_id: int = 100,
    project_id: int | None = None,
    first_day: str = "2024-07-01",
    last_day: str = "2024-07-08",
) -> DataFrame:
    """Every rule's daily value at one site, each depth its own group."""
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        site_id=site_id, project_id=project_id,
    )
    return obs_ops.apply_rules_daily(o, _rules(spark, root)).select(
        "valuetype_id", "rule_idx", "variable", "level", "date", "time_of_day_us", "value"
    )


def skipped_rules(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_00.xlsx",
    project_id: int | None = 11,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-10",
    date_column: str = "date_of_measurement",
) -> DataFrame:
    """Rules an export would skip, with the reason."""
    ds = tables.datasets(spark, root)
    if project_id is not None:
        ds = ds.where(F.col("project_id") == F.lit(project_id))
    rec = tables.records(spark, root).where(within_days("time", first_day, last_day))
    # Value types with any record in the window: a semi join, so only the
    # distinct dataset ids of the window travel.
    seen = rec.select("dataset_id").distinct()
    with_data = ds.join(seen, "dataset_id", "left_semi").select("valuetype_id")
    return rule_ops.skipped_rules(
        _rules(spark, root), with_data, tables.workbook_cells(spark, root), workbook, date_column
    )


def site_variable_catalog(
    spark: SparkSession, root: str, workbook: str = "template_00_01.xlsx"
) -> DataFrame:
    """Template variables each site's sensors can feed, with the target sheet."""
    rules = _rules(spark, root).where(F.col("problem").isNull())
    routes = rule_ops.route_variable(
        rules, tables.workbook_cells(spark, root).where(F.col("workbook") == F.lit(workbook))
    ).select("variable", "sheet")
    ds = tables.datasets(spark, root).select("dataset_id", "site_id", "valuetype_id")
    fed = ds.join(F.broadcast(rules.select("valuetype_id", "variable")), "valuetype_id")
    return (
        fed.groupBy("site_id", "variable")
        .agg(F.count_distinct("dataset_id").alias("n_datasets"))
        .join(F.broadcast(routes), "variable", "left")
        .select("site_id", "variable", "sheet", "n_datasets")
    )


def sheet_matrix(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_01.xlsx",
    sheet: str = "SOIL_LAYERS",
    project_id: int | None = None,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-07",
) -> DataFrame:
    """Daily rule results routed to one sheet, one column per variable."""
    variables = _routed_variables(spark, root, workbook, sheet)
    rules = _rules(spark, root).where(
        F.col("aggregation").isNotNull() & F.col("variable").isin(*variables)
    )
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        project_id=project_id,
    )
    daily = obs_ops.apply_rules_daily(o, rules)
    wide = rule_ops.rules_to_wide(daily, ["site_id", "level", "date"], variables)
    return wide.select(
        F.col("site_id").alias(SOIL_ROLES["site_id"]),
        F.col("level").alias(SOIL_ROLES["level"]),
        F.col("date").alias(SOIL_ROLES["date"]),
        *variables,
    )


def weather_daily_matrix(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_01.xlsx",
    sheet: str = "WEATHER_DAILY",
    project_id: int | None = None,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-30",
) -> DataFrame:
    """Daily weather per station as the weather sheet expects it, levels pooled."""
    variables = _routed_variables(spark, root, workbook, sheet)
    rules = _rules(spark, root).where(
        F.col("aggregation").isNotNull() & F.col("variable").isin(*variables)
    )
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        project_id=project_id,
    )
    daily = obs_ops.apply_rules_daily(o, rules, keys=("site_id", "date"))
    wide = rule_ops.rules_to_wide(daily, ["site_id", "date"], variables)
    return wide.select(
        F.col("site_id").alias(WEATHER_ROLES["site_id"]),
        F.col("date").alias(WEATHER_ROLES["date"]),
        *variables,
    )


def rules_sequential_merge(
    spark: SparkSession,
    root: str,
    variable: str = "soil_moist",
    project_id: int | None = None,
    first_day: str = "2024-06-01",
    last_day: str = "2024-06-30",
) -> DataFrame:
    """Several rules feeding one variable, merged in rule order under both modes."""
    rules = _rules(spark, root).where(F.col("variable") == F.lit(variable))
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        project_id=project_id,
    )
    daily = obs_ops.apply_rules_daily(o, rules)
    return rule_ops.sequential_merge(daily, ["site_id", "level", "date"]).select(
        "site_id", "level", "date", "value_fill", "value_overwrite"
    )


def soil_depth_profile(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 1,
    depths: tuple[int, ...] = (5, 10, 20, 30, 60, 90),
) -> DataFrame:
    """Daily soil moisture per site with one column per standard depth."""
    o = obs_ops.observations(
        tables.records(spark, root),
        tables.datasets(spark, root).where(F.col("level").isNotNull()),
        valuetype_id=valuetype_id,
    )
    cols = [
        F.avg(F.when(F.col("level") == F.lit(float(d)), F.col("value"))).alias(f"d{d}")
        for d in depths
    ]
    return o.groupBy("site_id", "date").agg(*cols)


SOIL_DEPTH_PROFILE_SQL = """
WITH o AS (
  SELECT d.site_id, d.level, CAST(r.time AS DATE) AS date,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
  FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE d.valuetype_id = 1 AND d.level IS NOT NULL
)
SELECT site_id, date,
  avg(CASE WHEN level = 5 THEN value END) AS d5, avg(CASE WHEN level = 10 THEN value END) AS d10,
  avg(CASE WHEN level = 20 THEN value END) AS d20, avg(CASE WHEN level = 30 THEN value END) AS d30,
  avg(CASE WHEN level = 60 THEN value END) AS d60, avg(CASE WHEN level = 90 THEN value END) AS d90
FROM o GROUP BY site_id, date
"""


# ---------------------------------------------------------------- merges


def soil_extra_existing(spark: SparkSession, root: str, workbook: str) -> DataFrame:
    """SOIL_EXTRA rows of one workbook, as the sheet reader types them."""
    t = sheet_table(tables.workbook_cells(spark, root), "SOIL_EXTRA")
    return t.where(F.col("workbook") == F.lit(workbook)).drop("workbook")


def soil_temp_incoming(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 20,
    rule_idx: int = 0,
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
) -> DataFrame:
    """Daily results of one rule, named as the soil sheets name them."""
    rules = _rules(spark, root).where(
        (F.col("valuetype_id") == F.lit(valuetype_id)) & (F.col("rule_idx") == F.lit(rule_idx))
    )
    variable = rules.select("variable").first()["variable"]
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        valuetype_id=valuetype_id,
    )
    daily = obs_ops.apply_rules_daily(o, rules)
    return daily.select(
        F.col("site_id").alias(SOIL_ROLES["site_id"]),
        F.col("date").alias(SOIL_ROLES["date"]),
        F.col("level").alias(SOIL_ROLES["level"]),
        F.col("value").alias(variable),
    )


SOIL_KEYS = [SOIL_ROLES["site_id"], SOIL_ROLES["date"], SOIL_ROLES["level"]]


def merge_fill(
    spark: SparkSession, root: str, workbook: str = "template_00_00.xlsx"
) -> DataFrame:
    """Daily soil temperature filled into the gaps of an existing sheet."""
    existing = soil_extra_existing(spark, root, workbook).drop("_row")
    return merge_cells(existing, soil_temp_incoming(spark, root), SOIL_KEYS, "fill")


def merge_overwrite(
    spark: SparkSession, root: str, workbook: str = "template_00_00.xlsx"
) -> DataFrame:
    """Daily soil temperature overwriting an existing sheet where it has values."""
    existing = soil_extra_existing(spark, root, workbook).drop("_row")
    return merge_cells(existing, soil_temp_incoming(spark, root), SOIL_KEYS, "overwrite")


def daily_fill_slice(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_01.xlsx",
    valuetype_id: int = 1,
    project_id: int = 11,
    divisor: float = 100.0,
    first_day: str = "2024-05-01",
    last_day: str = "2024-05-31",
) -> DataFrame:
    """Gaps of a soil sheet filled with the converted daily mean per site and depth."""
    o = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        valuetype_id=valuetype_id, project_id=project_id,
    )
    incoming = obs_ops.aggregate_daily(o, "mean", divisor).select(
        F.col("site_id").alias(SOIL_ROLES["site_id"]),
        F.col("date").alias(SOIL_ROLES["date"]),
        F.col("level").alias(SOIL_ROLES["level"]),
        F.col("value").alias("soil_moist"),
    )
    existing = (
        sheet_table(tables.workbook_cells(spark, root), "SOIL_LAYERS")
        .where(F.col("workbook") == F.lit(workbook))
        .select(*SOIL_KEYS, "soil_moist")
    )
    merged = merge_cells(existing, incoming, SOIL_KEYS, "fill")
    return merged.select(
        SOIL_ROLES["site_id"], SOIL_ROLES["date"], SOIL_ROLES["level"], "soil_moist"
    )


DAILY_FILL_SLICE_SQL = """
WITH incoming AS (
  SELECT d.site_id, d.level, CAST(r.time AS DATE) AS date,
         avg((CASE WHEN isnan(r.value) THEN NULL ELSE r.value END) / 100.0) AS soil_moist
  FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE d.valuetype_id = 1 AND d.project_id = 11
    AND r.time >= TIMESTAMP '2024-05-01 00:00:00' AND r.time < TIMESTAMP '2024-06-01 00:00:00'
  GROUP BY ALL
), cells AS (
  SELECT DISTINCT c.workbook, c."row", c.col, c.value, h.value AS name
  FROM workbook_cells c JOIN workbook_cells h
    ON h.workbook = c.workbook AND h.sheet_idx = c.sheet_idx AND h.col = c.col AND h."row" = 4
  WHERE c.sheet = 'SOIL_LAYERS' AND c.workbook = 'template_00_01.xlsx' AND c."row" > 4
    AND c.value IS NOT NULL AND c.value <> ''
), existing AS (
  SELECT "row",
    TRY_CAST(max(CASE WHEN name = 'sampling_location_number' THEN value END) AS BIGINT) AS site_id,
    CASE WHEN regexp_matches(max(CASE WHEN name = 'date_of_measurement' THEN value END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(max(CASE WHEN name = 'date_of_measurement' THEN value END) AS DATE) END AS date,
    TRY_CAST(max(CASE WHEN name = 'layer_top_depth' THEN value END) AS DOUBLE) AS level,
    TRY_CAST(max(CASE WHEN name = 'soil_moist' THEN value END) AS DOUBLE) AS soil_moist
  FROM cells GROUP BY "row"
)
SELECT COALESCE(t.site_id, i.site_id) AS sampling_location_number,
       COALESCE(t.date, i.date) AS date_of_measurement,
       COALESCE(t.level, i.level) AS layer_top_depth,
       COALESCE(t.soil_moist, i.soil_moist) AS soil_moist
FROM existing t FULL JOIN incoming i
  ON t.site_id IS NOT DISTINCT FROM i.site_id AND t.date IS NOT DISTINCT FROM i.date
 AND t.level IS NOT DISTINCT FROM i.level
"""


def infer_merge_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key columns a sensor export would merge on, for every template sheet."""
    return merge_ops.infer_merge_keys(tables.workbook_cells(spark, root))


# Rules parsed with the same grammar in plain SQL (RE2: ``$`` stops before a
# line feed only, ``\s`` covers blanks, tabs, CR and LF).
RULES_CTE = r"""
m AS (
  SELECT valuetype_id,
    regexp_extract_all(coalesce(comment, ''), '(?m)ICASA:\s*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,\s*(\S+))?\s*$', 1) AS v,
    regexp_extract_all(coalesce(comment, ''), '(?m)ICASA:\s*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,\s*(\S+))?\s*$', 2) AS f,
    regexp_extract_all(coalesce(comment, ''), '(?m)ICASA:\s*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,\s*(\S+))?\s*$', 3) AS a
  FROM valuetypes
), x AS (
  SELECT valuetype_id, generate_subscripts(v, 1) - 1 AS i, unnest(v) AS v, unnest(f) AS f, unnest(a) AS a FROM m
), rules AS (
  SELECT valuetype_id, CAST(i AS INTEGER) AS rule_idx,
         regexp_replace(v, '^\s+|\s+$', '', 'g') AS variable,
         CAST(nullif(f, '') AS DOUBLE) AS divisor, nullif(a, '') AS aggregation,
         CASE WHEN CAST(nullif(f, '') AS DOUBLE) = 0 THEN 'zero_factor'
              WHEN nullif(a, '') IS NOT NULL AND a NOT IN ('mean', 'min', 'max', 'sum', 'median', 'std', 'var',
                   'count', 'size', 'nunique', 'prod', 'sem', 'first', 'last') THEN 'unknown_aggregate' END AS problem
  FROM x
)"""

EXTRACT_RULES_SQL = "WITH" + RULES_CTE + "\nSELECT * FROM rules"


def converted_rules_sql(where: str, own: str = "", level: str = "o.level", before: str = "") -> str:
    """Converted readings ``c`` and their ``daily`` values.

    ``own`` names further keys of a daily value, each with a comma; ``level`` may
    pool levels, with the help of the tables in ``before``.
    """
    return "WITH" + RULES_CTE + before + f""", o AS (
  SELECT d.valuetype_id, d.site_id, d.level, r.dataset_id, r.time, r.loaded_at, CAST(r.time AS DATE) AS date,
         epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP)) AS tod,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v
  FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE {where}
), c AS (
  SELECT u.valuetype_id, u.rule_idx, u.variable, u.aggregation, o.site_id, {level} AS level, o.date, o.tod,
         o.time, o.dataset_id, o.loaded_at, o.v / coalesce(u.divisor, 1.0) AS x
  FROM o JOIN rules u ON o.valuetype_id = u.valuetype_id WHERE u.problem IS NULL
), daily AS (
  SELECT valuetype_id, rule_idx, variable, {own}site_id, level, date,
    CAST(floor(sum(tod) / count(*)) AS BIGINT) AS time_of_day_us,
    CASE aggregation WHEN 'mean' THEN avg(x) WHEN 'min' THEN min(x) WHEN 'max' THEN max(x)
      WHEN 'sum' THEN coalesce(sum(x), 0.0) WHEN 'median' THEN median(x) WHEN 'std' THEN stddev_samp(x)
      WHEN 'var' THEN var_samp(x) WHEN 'count' THEN count(x) WHEN 'size' THEN count(*)
      WHEN 'nunique' THEN count(DISTINCT x) WHEN 'prod' THEN coalesce(product(x), 1.0)
      WHEN 'sem' THEN stddev_samp(x) / sqrt(count(x))
      WHEN 'first' THEN arg_min(x, (time, dataset_id, loaded_at, x))
      WHEN 'last' THEN arg_max(x, (time, dataset_id, loaded_at, -x)) END AS value
  FROM c WHERE aggregation IS NOT NULL
  GROUP BY valuetype_id, rule_idx, variable, aggregation, {own}site_id, level, date
  UNION ALL
  SELECT valuetype_id, rule_idx, variable, {own}site_id, level, date, tod, x FROM c WHERE aggregation IS NULL
)"""


_JUNE_WEEK = "r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-06-08 00:00:00'"

APPLY_RULES_DAILY_SQL = converted_rules_sql(_JUNE_WEEK) + """
SELECT valuetype_id, rule_idx, variable, site_id, level, date, time_of_day_us, value FROM daily
"""

SITE_RULES_DAILY_SQL = converted_rules_sql(
    "d.site_id = 100 AND r.time >= TIMESTAMP '2024-07-01 00:00:00' AND r.time < TIMESTAMP '2024-07-09 00:00:00'"
) + """
SELECT valuetype_id, rule_idx, variable, level, date, time_of_day_us, value FROM daily
"""

CONVERT_UNITS_SQL = converted_rules_sql(
    "d.valuetype_id = 12 AND r.time >= TIMESTAMP '2024-05-01 00:00:00' AND r.time < TIMESTAMP '2024-05-04 00:00:00'"
) + """
SELECT rule_idx, variable, dataset_id, time, x AS value FROM c
"""

RULES_SEQUENTIAL_MERGE_SQL = converted_rules_sql(
    "r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-07-01 00:00:00'"
) + """
SELECT site_id, level, date,
       arg_min(value, (valuetype_id, rule_idx)) AS value_fill,
       arg_max(value, (valuetype_id, rule_idx)) AS value_overwrite
FROM daily WHERE variable = 'soil_moist'
GROUP BY site_id, level, date
"""


ROUTES_CTE = r""", names AS (
  SELECT DISTINCT workbook, sheet_idx, sheet, value AS variable FROM workbook_cells WHERE "row" = 4
), routes AS (
  SELECT n.workbook, n.variable, max(n.sheet_idx) AS sheet_idx, arg_max(n.sheet, n.sheet_idx) AS sheet
  FROM names n WHERE n.variable IN (SELECT variable FROM rules WHERE problem IS NULL)
  GROUP BY n.workbook, n.variable
)"""

ROUTE_VARIABLE_SQL = "WITH" + RULES_CTE + ROUTES_CTE + """
SELECT workbook, variable, sheet_idx, sheet FROM routes
"""

SKIPPED_RULES_SQL = "WITH" + RULES_CTE + ROUTES_CTE + """, with_data AS (
  SELECT DISTINCT d.valuetype_id FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE d.project_id = 11
    AND r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-06-11 00:00:00'
), dated AS (
  SELECT DISTINCT sheet_idx FROM names
  WHERE workbook = 'template_00_00.xlsx' AND variable = 'date_of_measurement'
), classified AS (
  SELECT u.valuetype_id, u.rule_idx, u.variable,
    CASE WHEN u.problem IS NOT NULL THEN 'bad_rule'
         WHEN u.valuetype_id NOT IN (SELECT valuetype_id FROM with_data) THEN 'no_data'
         WHEN rt.sheet_idx IS NULL THEN 'no_sheet'
         WHEN rt.sheet_idx NOT IN (SELECT sheet_idx FROM dated) THEN 'no_date_column' END AS reason
  FROM rules u LEFT JOIN routes rt ON rt.variable = u.variable AND rt.workbook = 'template_00_00.xlsx'
)
SELECT * FROM classified WHERE reason IS NOT NULL
"""

SITE_VARIABLE_CATALOG_SQL = "WITH" + RULES_CTE + ROUTES_CTE + """
SELECT d.site_id, u.variable, rt.sheet, count(DISTINCT d.dataset_id) AS n_datasets
FROM datasets d JOIN rules u ON u.valuetype_id = d.valuetype_id AND u.problem IS NULL
LEFT JOIN routes rt ON rt.variable = u.variable AND rt.workbook = 'template_00_01.xlsx'
GROUP BY d.site_id, u.variable, rt.sheet
"""


def _soil_extra_merge_sql(mode: str) -> str:
    t, i = ("t", "i") if mode == "fill" else ("i", "t")
    return converted_rules_sql(
        "d.valuetype_id = 20 AND r.time >= TIMESTAMP '2024-04-01 00:00:00' AND r.time < TIMESTAMP '2024-10-01 00:00:00'"
    ) + ", " + sheet_cells_sql("SOIL_EXTRA", "AND c.workbook = 'template_00_00.xlsx'") + f""", existing AS (
  SELECT f."row",
    TRY_CAST(max(CASE WHEN name = 'sampling_location_number' THEN value END) AS BIGINT) AS site,
    CASE WHEN regexp_matches(max(CASE WHEN name = 'date_of_measurement' THEN value END), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(max(CASE WHEN name = 'date_of_measurement' THEN value END) AS DATE) END AS date,
    TRY_CAST(max(CASE WHEN name = 'layer_top_depth' THEN value END) AS DOUBLE) AS level,
    TRY_CAST(max(CASE WHEN name = 'soil_temp' THEN value END) AS DOUBLE) AS soil_temp,
    TRY_CAST(max(CASE WHEN name = 'gw_depth' THEN value END) AS DOUBLE) AS gw_depth
  FROM filled f LEFT JOIN cells c ON c.workbook = f.workbook AND c."row" = f."row"
  WHERE f.workbook = 'template_00_00.xlsx'
  GROUP BY f."row"
), incoming AS (
  SELECT site_id AS site, date, level, value AS soil_temp FROM daily WHERE valuetype_id = 20 AND rule_idx = 0
)
SELECT coalesce(t.site, i.site) AS sampling_location_number, coalesce(t.date, i.date) AS date_of_measurement,
       coalesce(t.level, i.level) AS layer_top_depth, coalesce({t}.soil_temp, {i}.soil_temp) AS soil_temp,
       t.gw_depth
FROM existing t FULL JOIN incoming i
  ON t.site IS NOT DISTINCT FROM i.site AND t.date IS NOT DISTINCT FROM i.date
 AND t.level IS NOT DISTINCT FROM i.level
"""


MERGE_FILL_SQL = _soil_extra_merge_sql("fill")
MERGE_OVERWRITE_SQL = _soil_extra_merge_sql("overwrite")

INFER_MERGE_KEYS_SQL = """
WITH sheets AS (SELECT DISTINCT workbook, sheet_idx, sheet FROM workbook_cells),
names AS (SELECT workbook, sheet_idx, list(DISTINCT value) AS names FROM workbook_cells WHERE "row" = 4 GROUP BY ALL)
SELECT s.workbook, s.sheet_idx, s.sheet,
  list_filter(['sampling_location_number', 'date_of_measurement', 'time_of_measurement', 'layer_top_depth'],
              lambda x: list_contains(coalesce(n.names, []), x)) AS key_columns,
  len(list_filter(['sampling_location_number', 'date_of_measurement', 'time_of_measurement', 'layer_top_depth'],
              lambda x: list_contains(coalesce(n.names, []), x))) > 0 AS usable
FROM sheets s LEFT JOIN names n ON n.workbook = s.workbook AND n.sheet_idx = s.sheet_idx
"""


SHEET_MATRIX_SQL = converted_rules_sql(_JUNE_WEEK) + ROUTES_CTE + """, routed AS (
  SELECT d.* FROM daily d JOIN rules u ON u.valuetype_id = d.valuetype_id AND u.rule_idx = d.rule_idx
  JOIN routes rt ON rt.variable = d.variable
  WHERE u.aggregation IS NOT NULL AND rt.workbook = 'template_00_01.xlsx' AND rt.sheet = 'SOIL_LAYERS'
)
SELECT site_id AS sampling_location_number, level AS layer_top_depth, date AS date_of_measurement,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'soil_moist') AS soil_moist,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'soil_temp_max') AS soil_temp_max,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'soil_temp_min') AS soil_temp_min,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'sw_tension') AS sw_tension,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'sw_tension_max') AS sw_tension_max
FROM routed GROUP BY site_id, level, date
"""

WEATHER_DAILY_MATRIX_SQL = "WITH" + RULES_CTE + ROUTES_CTE + """, o AS (
  SELECT d.valuetype_id, d.site_id, CAST(r.time AS DATE) AS date, r.time, r.dataset_id, r.loaded_at,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v
  FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE r.time >= TIMESTAMP '2024-06-01 00:00:00' AND r.time < TIMESTAMP '2024-07-01 00:00:00'
), u AS (
  SELECT rules.* FROM rules JOIN routes rt ON rt.variable = rules.variable
  WHERE rules.problem IS NULL AND rules.aggregation IS NOT NULL
    AND rt.workbook = 'template_00_01.xlsx' AND rt.sheet = 'WEATHER_DAILY'
), daily AS (
  SELECT u.valuetype_id, u.rule_idx, u.variable, o.site_id, o.date,
    CASE u.aggregation WHEN 'mean' THEN avg(o.v / coalesce(u.divisor, 1.0))
      WHEN 'min' THEN min(o.v / coalesce(u.divisor, 1.0)) WHEN 'max' THEN max(o.v / coalesce(u.divisor, 1.0))
      WHEN 'sum' THEN coalesce(sum(o.v / coalesce(u.divisor, 1.0)), 0.0)
      WHEN 'median' THEN median(o.v / coalesce(u.divisor, 1.0))
      WHEN 'count' THEN count(o.v) END AS value
  FROM o JOIN u ON o.valuetype_id = u.valuetype_id
  GROUP BY u.valuetype_id, u.rule_idx, u.variable, u.aggregation, o.site_id, o.date
)
SELECT site_id AS weather_station_id, date AS weather_date,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'air_t_max') AS air_t_max,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'air_t_min') AS air_t_min,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'air_t_mean') AS air_t_mean,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'rain_sum') AS rain_sum,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'rad_sum') AS rad_sum,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'rh_mean') AS rh_mean,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'wind_max') AS wind_max,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'press_mean') AS press_mean,
  arg_min(value, (valuetype_id, rule_idx)) FILTER (WHERE variable = 'evap_sum') AS evap_sum
FROM daily GROUP BY site_id, date
"""


def rule_unit_check(spark: SparkSession, root: str) -> DataFrame:
    """Export rules whose divisor does not fit the units of both sides."""
    return rule_ops.rule_unit_conflicts(
        _rules(spark, root), tables.valuetypes(spark, root), tables.workbook_cells(spark, root)
    )


RULE_UNIT_CHECK_SQL = "WITH" + RULES_CTE + ROUTES_CTE + """, units AS (
  SELECT n.workbook, n.sheet_idx, n.value AS variable, arg_min_null(u.value, n.col) AS template_unit
  FROM workbook_cells n LEFT JOIN workbook_cells u
    ON u.workbook = n.workbook AND u.sheet_idx = n.sheet_idx AND u.col = n.col AND u."row" = 3
  WHERE n."row" = 4 GROUP BY ALL
), checked AS (
  SELECT t.workbook, r.valuetype_id, r.rule_idx, r.variable, t.sheet, v.unit, u.template_unit, r.divisor,
         CASE WHEN v.unit = '' OR u.template_unit = '' THEN NULL
              WHEN v.unit = u.template_unit THEN 1.0::DOUBLE
              WHEN v.unit = '%' AND u.template_unit = 'm3/m3' THEN 100.0
              WHEN v.unit = 'hPa' AND u.template_unit = 'kPa' THEN 10.0
              WHEN v.unit = 'W/m2' AND u.template_unit = 'MJ/m2' THEN 11.574 END AS expected_divisor
  FROM rules r JOIN valuetypes v USING (valuetype_id) JOIN routes t ON t.variable = r.variable
  LEFT JOIN units u ON u.workbook = t.workbook AND u.sheet_idx = t.sheet_idx AND u.variable = r.variable
  WHERE r.problem IS NULL
)
SELECT * FROM checked WHERE expected_divisor IS NULL OR coalesce(divisor, 1) <> expected_divisor
"""

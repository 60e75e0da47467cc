"""Rule-driven export of sensor readings into template sheets.

One export reads the rules of the selected value types and their readings
over whole days, converts and rolls them up per rule,
routes every variable to the last sheet of the target workbook that names
it, lays each sheet's variables out wide and merges them into the sheet's
existing rows (filling gaps or overwriting). Each merged sheet is published
as a new version; rules that cannot be exported are reported with a reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import new_work_dir, write_once
from harvestline.functions.timeofday import day_of, format_hms, time_of_day_us, within_days
from harvestline.operators import observations as obs_ops
from harvestline.plans import sensor
from harvestline.plans.workbooks import sheet_cells_sql, sheet_time_us
from harvestline.operators import rules as rule_ops
from harvestline.operators.merge import MODES, common_keys, merge_cells, order_by_keys
from harvestline.sources import publish as pub
from harvestline.sources import tables
from harvestline.sources.sheets import NAME_ROW, default_cell_type, row_cells, sheet_table

# Template names that the key columns of a sheet can have, in preference order.
KEY_COLUMNS = {
    "site_id": ("sampling_location_number", "weather_station_id"),
    "date": ("date_of_measurement", "weather_date"),
    "time": ("time_of_measurement",),
    "level": ("layer_top_depth",),
}
KEY_TYPES = {"site_id": "bigint", "date": "date", "time": "string", "level": "double"}
SITE_COLUMNS, DATE_COLUMNS = KEY_COLUMNS["site_id"], KEY_COLUMNS["date"]


def _sheet_roles(header: list[str], names: Mapping[str, Sequence[str]]) -> dict[str, str] | None:
    """Template names of the roles a sheet has; ``None`` without a date."""
    found = {role: next((c for c in given if c in header), None) for role, given in names.items()}
    return {role: c for role, c in found.items() if c} if found["date"] else None


def export_sheets(
    obs: DataFrame,
    rules: DataFrame,
    cells: DataFrame,
    workbook: str,
    mode: str = "fill",
    time_in_key: bool = True,
    key_columns: Mapping[str, Sequence[str]] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merged table per target sheet of ``workbook``, and the rules left out.

    ``key_columns`` names the columns that stand for ``site_id``, ``date``,
    ``time`` and ``level``, where they differ from ``KEY_COLUMNS``.
    Sheets without a level column pool levels; with a time column and
    ``time_in_key`` the rule's mean time of day is part of the merge key.
    A sheet without a site column merges on the keys it has, each site's
    values staying rows of their own.
    Several rules feeding one variable are applied in ``(valuetype_id,
    rule_idx)`` order: the first non-null value wins under fill, the last
    under overwrite. Rules without an aggregate keep every reading as a row;
    readings of several such rules share it if place and instant are the same.

    All aggregated rules of all sheets share one grouping. The observations are
    read once: where more than one step needs them, they are written down first.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    names = {**KEY_COLUMNS, **(key_columns or {})}
    wb_cells = cells.where(F.col("workbook") == F.lit(workbook))
    usable = obs_ops.collect_rules(rules)
    headers: dict[int, list[tuple[int, str]]] = {}
    for r in row_cells(wb_cells, NAME_ROW).select("sheet_idx", "col", "value").collect():
        headers.setdefault(r["sheet_idx"], []).append((r["col"], r["value"]))
    routes = rule_ops.route_variable(rules.where(F.col("problem").isNull()), wb_cells)
    targets: dict[tuple[int, str], list[str]] = {}
    for r in routes.select("variable", "sheet_idx", "sheet").collect():
        targets.setdefault((r["sheet_idx"], r["sheet"]), []).append(r["variable"])
    sheets = {}
    for (sheet_idx, sheet), variables in sorted(targets.items()):
        header = [v for _, v in sorted(headers.get(sheet_idx, []))]
        roles = _sheet_roles(header, names)
        if roles is not None:
            sheets[sheet] = roles, [v for v in header if v in variables]
    pooled = {v for roles, variables in sheets.values() if "level" not in roles for v in variables}

    single = [r for r in usable if r[4] is None]
    grouped = [r for r in usable if r[4] is not None]
    if (single and grouped) or any(r[4] == "median" for r in grouped):
        obs = write_once(obs, "observations")
    daily = write_once(obs_ops.apply_rules_daily(obs, grouped, pooled=pooled), "daily")
    readings = obs_ops.convert_by_rules(obs, single, pooled)

    out = {}
    for sheet, (roles, variables) in sheets.items():
        clock = "time" in roles and time_in_key
        keys = [roles[k] for k in ("site_id", "level", "date") if k in roles]
        keys += [roles["time"]] if clock else []

        def keyed(values: DataFrame) -> DataFrame:
            named = [F.col(k).alias(roles.get(k, k)) for k in ("site_id", "level", "date")]
            named += [format_hms("time_of_day_us").alias(roles["time"])] if clock else []
            rest = [c for c in values.columns if c not in ("site_id", "level", "date", "time_of_day_us")]
            return values.select(*named, *rest)

        kinds = {roles[role]: kind for role, kind in KEY_TYPES.items() if role in roles}
        existing = sheet_table(wb_cells, sheet, cell_type=lambda c: kinds.get(c) or default_cell_type(c))
        existing = existing.drop("workbook", "_row")
        order = [F.col("valuetype_id"), F.col("rule_idx")]
        pick = rule_ops.first_non_null_by if mode == "fill" else rule_ops.last_non_null_by
        wide = (
            keyed(daily.where(F.col("variable").isin(variables)))
            .groupBy(*{*keys, roles.get("site_id", "site_id")})
            .agg(*[pick(F.when(F.col("variable") == F.lit(v), F.col("value")), order).alias(v) for v in variables])
        )
        merged = merge_cells(existing, wide, keys, mode)
        own = [v for v in variables if any(r[2] == v for r in single)]
        if own:
            first = F.struct(*[-c for c in order]) if mode == "fill" else F.struct(*order)
            paired = obs_ops.pair_readings(
                readings.where(F.col("variable").isin(own)), own, ("site_id", "level"), first, numbered=True
            )
            timed = paired.withColumns({"date": day_of("time"), "time_of_day_us": time_of_day_us("time")})
            merged = merge_cells(merged, keyed(timed.drop("time")), keys, mode)
        out[sheet] = order_by_keys(merged, keys)
    with_data = daily.select("valuetype_id").union(readings.select("valuetype_id")).distinct()
    return out, rule_ops.skipped_rules(rules, with_data, cells, workbook, names["date"])


def export_rules(*args, **options) -> dict[str, DataFrame]:
    """The merged sheets of :func:`export_sheets` alone."""
    return export_sheets(*args, **options)[0]


def publish_export(
    spark: SparkSession,
    merged: dict[str, DataFrame],
    out: str,
    workbook: str,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Publish each merged sheet as a new version, and the skip report beside
    them; return the sheets stacked by name."""
    if skipped is not None:
        pub.publish(spark, skipped, out, f"{workbook}__skipped_rules")
    result = None
    for sheet, df in merged.items():
        name = f"{workbook}__{sheet}"
        pub.publish(spark, df, out, name)
        back = pub.read_latest(spark, out, name).withColumn("sheet", F.lit(sheet))
        result = back if result is None else result.unionByName(back, allowMissingColumns=True)
    if result is None:
        return spark.createDataFrame([], "sheet string")
    return result.select("sheet", *[c for c in result.columns if c != "sheet"])


def export_by_valuetype(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 1,
    project_id: int | None = 11,
    first_day: str = "2024-05-01",
    last_day: str = "2024-05-31",
    workbook: str = "template_00_01.xlsx",
    mode: str = "fill",
    time_in_key: bool = True,
    key_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One quantity of all sites of a project exported into template sheets.

    ``key_columns`` are the sheets' names for site, date, time and level, as in
    :func:`export_sheets`.
    """
    rules = rule_ops.extract_rules(tables.valuetypes(spark, root)).where(
        F.col("valuetype_id") == F.lit(valuetype_id)
    )
    obs = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        valuetype_id=valuetype_id, project_id=project_id,
    )
    merged, skipped = export_sheets(
        obs, rules, tables.workbook_cells(spark, root), workbook, mode, time_in_key, key_columns
    )
    return publish_export(spark, merged, new_work_dir(spark, "export"), workbook, skipped)


def export_by_site(
    spark: SparkSession,
    root: str,
    site_id: int = 100,
    project_id: int | None = None,
    first_day: str = "2024-07-01",
    last_day: str = "2024-07-08",
    workbook: str = "template_00_01.xlsx",
    mode: str = "fill",
    time_in_key: bool = True,
    key_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """All quantities of one site exported into template sheets.

    Every dataset of the site is kept (each depth its own group) and every
    rule starts from the raw readings. ``key_columns`` are the sheets' names
    for site, date, time and level, as in :func:`export_sheets`.
    """
    rules = rule_ops.extract_rules(tables.valuetypes(spark, root))
    obs = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day,
        site_id=site_id, project_id=project_id,
    )
    merged, skipped = export_sheets(
        obs, rules, tables.workbook_cells(spark, root), workbook, mode, time_in_key, key_columns
    )
    return publish_export(spark, merged, new_work_dir(spark, "export"), workbook, skipped)


def export_skipped_by_site(
    spark: SparkSession,
    root: str,
    site_id: int = 100,
    project_id: int | None = None,
    first_day: str = "2024-07-01",
    last_day: str = "2024-07-08",
    workbook: str = "template_00_01.xlsx",
    date_columns=DATE_COLUMNS,
) -> DataFrame:
    """Rules a site export would skip: unusable rule, no readings at the site
    in the window, no target sheet, or no date column there."""
    rules = rule_ops.extract_rules(tables.valuetypes(spark, root))
    ds = tables.datasets(spark, root).where(F.col("site_id") == F.lit(site_id))
    if project_id is not None:
        ds = ds.where(F.col("project_id") == F.lit(project_id))
    seen = tables.records(spark, root).where(within_days("time", first_day, last_day)).select("dataset_id").distinct()
    with_data = ds.join(seen, "dataset_id", "left_semi").select("valuetype_id")
    return rule_ops.skipped_rules(
        rules, with_data, tables.workbook_cells(spark, root), workbook, date_columns
    )


def _existing_rows(spark: SparkSession, root: str, workbook: str, sheet: str) -> DataFrame:
    """A template sheet's rows, with every column that any workbook has there."""
    rows = sheet_table(tables.workbook_cells(spark, root), sheet)
    return rows.where(F.col("workbook") == F.lit(workbook)).drop("workbook", "_row")


def _published(spark: SparkSession, merged: DataFrame, keys: list[str], workbook: str, sheet: str) -> DataFrame:
    out, name = new_work_dir(spark, "export"), f"{workbook}__{sheet}"
    pub.publish(spark, order_by_keys(merged, keys), out, name)
    return pub.read_latest(spark, out, name)


def export_single_readings(
    spark: SparkSession,
    root: str,
    valuetype_id: int = 1,
    variable: str = "soil_moist",
    divisor: float = 100.0,
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
    workbook: str = "template_00_00.xlsx",
    sheet: str = "SOIL_LAYERS",
    site: str = "sampling_location_number",
    date: str = "date_of_measurement",
    time: str = "time_of_measurement",
    level: str = "layer_top_depth",
) -> DataFrame:
    """Every reading of one quantity as a row of its own in a template sheet.

    ``site``, ``date``, ``time`` and ``level`` name the sheet's key columns.
    Times are microseconds since midnight, so readings within one second
    stay apart. Existing values win, readings fill gaps and add rows.
    """
    obs = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day, valuetype_id=valuetype_id
    )
    readings = obs.select(
        F.col("site_id").alias(site),
        F.col("date").alias(date),
        F.col("time_of_day_us").alias(time),
        F.col("level").alias(level),
        (F.col("value") / F.lit(divisor)).alias(variable),
    )
    existing = _existing_rows(spark, root, workbook, sheet).withColumn(time, sheet_time_us(F.col(time)))
    keys = [site, date, time, level]
    existing = existing.select(*keys, *[c for c in existing.columns if c not in keys])
    return _published(spark, merge_cells(existing, readings, keys), keys, workbook, sheet)


EXPORT_SINGLE_READINGS_SQL = "WITH " + sheet_cells_sql("SOIL_LAYERS", "AND c.workbook = 'template_00_00.xlsx'") + """,
texts AS (
  SELECT f."row", max(value) FILTER (name = 'sampling_location_number') AS site,
         max(value) FILTER (name = 'date_of_measurement') AS day, max(value) FILTER (name = 'time_of_measurement') AS clock,
         max(value) FILTER (name = 'layer_top_depth') AS level, max(value) FILTER (name = 'soil_moist') AS soil_moist
  FROM filled f LEFT JOIN cells c ON c.workbook = f.workbook AND c."row" = f."row"
  WHERE f.workbook = 'template_00_00.xlsx' GROUP BY f."row"
), existing AS (
  SELECT TRY_CAST(site AS BIGINT) AS s, TRY_CAST(day AS DATE) AS d, epoch_us(TRY_CAST(clock AS TIME)) AS t,
         TRY_CAST(level AS DOUBLE) AS l, TRY_CAST(soil_moist AS DOUBLE) AS v FROM texts
), incoming AS (
  SELECT d.site_id AS s, CAST(r.time AS DATE) AS d,
         epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP)) AS t, d.level AS l,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END / 100 AS v
  FROM records r JOIN datasets d USING (dataset_id)
  WHERE d.valuetype_id = 1 AND r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'
)
SELECT coalesce(e.s, i.s) AS sampling_location_number, coalesce(e.d, i.d) AS date_of_measurement,
       coalesce(e.t, i.t) AS time_of_measurement, coalesce(e.l, i.l) AS layer_top_depth,
       coalesce(e.v, i.v) AS soil_moist
FROM existing e FULL JOIN incoming i
  ON e.s IS NOT DISTINCT FROM i.s AND e.d IS NOT DISTINCT FROM i.d
 AND e.t IS NOT DISTINCT FROM i.t AND e.l IS NOT DISTINCT FROM i.l
"""


# Variable, value type and divisor of quantities that are exported together.
SOIL_PROBE = (("soil_moist", 1, 100.0), ("soil_temp", 2, 1.0), ("sw_tension", 12, 10.0))


def export_paired_readings(
    spark: SparkSession,
    root: str,
    quantities: Sequence[tuple[str, int, float]] = SOIL_PROBE,
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
    workbook: str = "template_00_00.xlsx",
    sheet: str = "SOIL_LAYERS",
    site: str = "sampling_location_number",
    date: str = "date_of_measurement",
    time: str = "time_of_measurement",
    level: str = "layer_top_depth",
) -> DataFrame:
    """Readings of several quantities, one row for each place and instant.

    Quantities that were read at the same site, level and exact time share a
    row, so their number never multiplies rows, even in a sheet without a time
    column. A reading that was received again counts once, as it came last.
    ``site``, ``date``, ``time`` and ``level`` name the sheet's key columns;
    times are microseconds since midnight. Existing values win.
    """
    datasets = tables.datasets(spark, root).where(F.col("valuetype_id").isin([q[1] for q in quantities]))
    obs = obs_ops.observations(
        tables.records(spark, root), datasets, first_day, last_day, dataset_ids=obs_ops.selected_ids(datasets)
    )
    rules = [(valuetype, 0, variable, divisor, None) for variable, valuetype, divisor in quantities]
    paired = obs_ops.pair_readings(
        obs_ops.convert_by_rules(obs, rules), [q[0] for q in quantities], ("site_id", "level"), F.struct("loaded_at", "value")
    )
    incoming = paired.select(
        F.col("site_id").alias(site),
        day_of("time").alias(date),
        time_of_day_us("time").alias(time),
        F.col("level").alias(level),
        *[q[0] for q in quantities],
    )
    existing = _existing_rows(spark, root, workbook, sheet)
    if time in existing.columns:
        existing = existing.withColumn(time, sheet_time_us(F.col(time)))
    keys = common_keys(existing, incoming, [site, date, time, level])
    existing = existing.select(*keys, *[c for c in existing.columns if c not in keys])
    return _published(spark, merge_cells(existing, incoming, keys), keys, workbook, sheet)


EXPORT_PAIRED_READINGS_SQL = "WITH " + sheet_cells_sql("SOIL_LAYERS", "AND c.workbook = 'template_00_00.xlsx'") + """,
texts AS (
  SELECT f."row", max(value) FILTER (name = 'sampling_location_number') AS site,
         max(value) FILTER (name = 'date_of_measurement') AS day, max(value) FILTER (name = 'time_of_measurement') AS clock,
         max(value) FILTER (name = 'layer_top_depth') AS level, max(value) FILTER (name = 'soil_moist') AS moist,
         max(value) FILTER (name = 'soil_temp') AS temp, max(value) FILTER (name = 'sw_tension') AS tension
  FROM filled f LEFT JOIN cells c ON c.workbook = f.workbook AND c."row" = f."row"
  WHERE f.workbook = 'template_00_00.xlsx' GROUP BY f."row"
), existing AS (
  SELECT TRY_CAST(site AS BIGINT) AS s, TRY_CAST(day AS DATE) AS d, epoch_us(TRY_CAST(clock AS TIME)) AS t,
         TRY_CAST(level AS DOUBLE) AS l, TRY_CAST(moist AS DOUBLE) AS moist, TRY_CAST(temp AS DOUBLE) AS temp,
         TRY_CAST(tension AS DOUBLE) AS tension
  FROM texts
), readings AS (
  SELECT d.site_id, d.level, r.time, d.valuetype_id AS q, CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v, r.loaded_at
  FROM records r JOIN datasets d USING (dataset_id)
  WHERE d.valuetype_id IN (1, 2, 12) AND r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'
), incoming AS (
  SELECT site_id AS s, CAST(time AS DATE) AS d, epoch_us(time) - epoch_us(CAST(CAST(time AS DATE) AS TIMESTAMP)) AS t, level AS l,
         arg_max(v, (loaded_at, v)) FILTER (q = 1 AND v IS NOT NULL) / 100 AS moist,
         arg_max(v, (loaded_at, v)) FILTER (q = 2 AND v IS NOT NULL) AS temp,
         arg_max(v, (loaded_at, v)) FILTER (q = 12 AND v IS NOT NULL) / 10 AS tension
  FROM readings GROUP BY site_id, level, time
)
SELECT coalesce(e.s, i.s) AS sampling_location_number, coalesce(e.d, i.d) AS date_of_measurement,
       coalesce(e.t, i.t) AS time_of_measurement, coalesce(e.l, i.l) AS layer_top_depth,
       coalesce(e.moist, i.moist) AS soil_moist, coalesce(e.temp, i.temp) AS soil_temp,
       coalesce(e.tension, i.tension) AS sw_tension
FROM existing e FULL JOIN incoming i
  ON e.s IS NOT DISTINCT FROM i.s AND e.d IS NOT DISTINCT FROM i.d
 AND e.t IS NOT DISTINCT FROM i.t AND e.l IS NOT DISTINCT FROM i.l
"""


def export_station_sheet(
    spark: SparkSession,
    root: str,
    site_id: int = 100,
    variables: tuple[str, ...] = ("soil_temp", "gw_depth"),
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
    workbook: str = "template_00_00.xlsx",
    sheet: str = "SOIL_EXTRA",
    site: str = "weather_station_id",
    date: str = "date_of_measurement",
    time: str = "time_of_measurement",
    level: str = "layer_top_depth",
) -> DataFrame:
    """One station's daily values in a sheet that holds this station alone.

    The sheet's site column, if it has one, is left out, and the rest merges
    on the key columns that both sides share; a sheet without any is an error.
    """
    rules = sensor.extract_rules(spark, root).where(
        F.col("problem").isNull() & F.col("aggregation").isNotNull() & F.col("variable").isin(*variables)
    )
    obs = obs_ops.observations(
        tables.records(spark, root), tables.datasets(spark, root), first_day, last_day, site_id=site_id
    )
    daily = rule_ops.rules_to_wide(obs_ops.apply_rules_daily(obs, rules), ["date", "level"], variables)
    incoming = daily.withColumnsRenamed({"date": date, "level": level})
    existing = _existing_rows(spark, root, workbook, sheet).drop(*SITE_COLUMNS, site)
    keys = common_keys(existing, incoming, [site, date, time, level])
    return _published(spark, merge_cells(existing, incoming, keys), keys, workbook, sheet)


EXPORT_STATION_SHEET_SQL = sensor.converted_rules_sql(
    "d.site_id = 100 AND r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'"
) + ", " + sheet_cells_sql("SOIL_EXTRA", "AND c.workbook = 'template_00_00.xlsx'") + """,
existing AS (
  SELECT f."row", TRY_CAST(max(value) FILTER (name = 'date_of_measurement') AS DATE) AS d,
         TRY_CAST(max(value) FILTER (name = 'layer_top_depth') AS DOUBLE) AS l,
         TRY_CAST(max(value) FILTER (name = 'soil_temp') AS DOUBLE) AS soil_temp,
         TRY_CAST(max(value) FILTER (name = 'gw_depth') AS DOUBLE) AS gw_depth
  FROM filled f LEFT JOIN cells c ON c.workbook = f.workbook AND c."row" = f."row"
  WHERE f.workbook = 'template_00_00.xlsx' GROUP BY f."row"
), incoming AS (
  SELECT date AS d, level AS l,
         arg_min(value, (valuetype_id, rule_idx)) FILTER (variable = 'soil_temp') AS soil_temp,
         arg_min(value, (valuetype_id, rule_idx)) FILTER (variable = 'gw_depth') AS gw_depth
  FROM daily WHERE (valuetype_id, rule_idx) IN (SELECT (valuetype_id, rule_idx) FROM rules WHERE aggregation IS NOT NULL)
    AND variable IN ('soil_temp', 'gw_depth') GROUP BY date, level
)
SELECT coalesce(e.d, i.d) AS date_of_measurement, coalesce(e.l, i.l) AS layer_top_depth,
       coalesce(e.soil_temp, i.soil_temp) AS soil_temp, coalesce(e.gw_depth, i.gw_depth) AS gw_depth
FROM existing e FULL JOIN incoming i ON e.d IS NOT DISTINCT FROM i.d AND e.l IS NOT DISTINCT FROM i.l
"""


# ------------------------------------------------------------ backfill

SOIL_KEYS = ("sampling_location_number", "date_of_measurement", "layer_top_depth")


def _unique_start(spark: SparkSession, root: str, workbook: str, sheet: str) -> DataFrame:
    """A sheet's rows reduced to one per key, the lowest row winning."""
    t = sheet_table(tables.workbook_cells(spark, root), sheet).where(F.col("workbook") == F.lit(workbook))
    cols = [c for c in t.columns if c not in ("workbook", "_row")]
    first = F.min_by(F.struct(*cols), F.col("_row"))
    return t.groupBy(*SOIL_KEYS).agg(first.alias("r")).select(*[F.col(f"r.`{c}`").alias(c) for c in cols])


def weekly_windows(first_day: str, last_day: str, days: int = 7) -> list[tuple[str, str]]:
    start = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    out = []
    while start <= end:
        stop = min(start + dt.timedelta(days=days - 1), end)
        out.append((start.isoformat(), stop.isoformat()))
        start = stop + dt.timedelta(days=1)
    return out


def backfill(
    spark: SparkSession,
    root: str,
    out: str,
    name: str = "soil_extra",
    valuetype_id: int = 20,
    rule_idx: int = 0,
    workbook: str = "template_00_00.xlsx",
    sheet: str = "SOIL_EXTRA",
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-29",
) -> DataFrame:
    """Merge one window of daily values at a time into the sheet.

    The first version of ``name`` is the starting sheet, and each window adds
    one. The last day merged is published beside it once its version is
    complete, and a stopped backfill resumes on the day after. A window that is
    merged again changes nothing.
    """
    progress = f"{name}__merged"
    if not pub.completed_versions(spark, out, name):
        pub.publish(spark, _unique_start(spark, root, workbook, sheet), out, name)
    if pub.completed_versions(spark, out, progress):
        merged = pub.read_latest(spark, out, progress).first()["last_day"]
        first_day = (merged + dt.timedelta(days=1)).isoformat()
    rules = obs_ops.collect_rules(
        rule_ops.extract_rules(tables.valuetypes(spark, root)).where(
            (F.col("valuetype_id") == F.lit(valuetype_id)) & (F.col("rule_idx") == F.lit(rule_idx))
        )
    )
    if not rules:
        raise ValueError(f"value type {valuetype_id} has no usable rule {rule_idx}")
    variable = rules[0][2]
    datasets = tables.datasets(spark, root)
    ids = obs_ops.selected_ids(datasets.where(F.col("valuetype_id") == F.lit(valuetype_id)))
    for w0, w1 in weekly_windows(first_day, last_day):
        obs = obs_ops.observations(
            tables.records(spark, root), datasets, w0, w1, valuetype_id=valuetype_id, dataset_ids=ids
        )
        daily = obs_ops.apply_rules_daily(obs, rules).select(
            F.col("site_id").alias(SOIL_KEYS[0]),
            F.col("date").alias(SOIL_KEYS[1]),
            F.col("level").alias(SOIL_KEYS[2]),
            F.col("value").alias(variable),
        )
        current = pub.read_latest(spark, out, name)
        pub.publish(spark, merge_cells(current, daily, list(SOIL_KEYS), "fill"), out, name)
        through = spark.range(1).select(F.lit(w1).cast("date").alias("last_day"))
        pub.publish(spark, through, out, progress)
    return pub.read_latest(spark, out, name)


def export_incremental_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Week-by-week backfill of the SOIL_EXTRA sheet with daily soil temperature."""
    return backfill(spark, root, new_work_dir(spark, "backfill"))


# The backfill's result equals one fill merge of the whole range into the
# starting sheet (one row per key, the lowest sheet row winning).
EXPORT_INCREMENTAL_RERUN_SQL = sensor.converted_rules_sql(
    "d.valuetype_id = 20 AND r.time >= TIMESTAMP '2024-04-01 00:00:00' AND r.time < TIMESTAMP '2024-09-30 00:00:00'"
) + ", " + sheet_cells_sql("SOIL_EXTRA", "AND c.workbook = 'template_00_00.xlsx'") + """, rows AS (
  SELECT f."row",
    TRY_CAST(max(CASE WHEN name = 'sampling_location_number' THEN value END) AS BIGINT) AS site,
    CASE WHEN regexp_matches(max(CASE WHEN name = 'date_of_measurement' THEN value END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(max(CASE WHEN name = 'date_of_measurement' THEN value END) AS DATE) END AS date,
    TRY_CAST(max(CASE WHEN name = 'layer_top_depth' THEN value END) AS DOUBLE) AS level,
    TRY_CAST(max(CASE WHEN name = 'soil_temp' THEN value END) AS DOUBLE) AS soil_temp,
    TRY_CAST(max(CASE WHEN name = 'gw_depth' THEN value END) AS DOUBLE) AS gw_depth
  FROM filled f LEFT JOIN cells c ON c.workbook = f.workbook AND c."row" = f."row"
  WHERE f.workbook = 'template_00_00.xlsx'
  GROUP BY f."row"
), start AS (
  SELECT site, date, level, soil_temp, gw_depth
  FROM (SELECT *, row_number() OVER (PARTITION BY site, date, level ORDER BY "row") AS k FROM rows)
  WHERE k = 1
), incoming AS (
  SELECT site_id AS site, date, level, value AS soil_temp FROM daily WHERE valuetype_id = 20 AND rule_idx = 0
)
SELECT coalesce(t.site, i.site) AS sampling_location_number, coalesce(t.date, i.date) AS date_of_measurement,
       coalesce(t.level, i.level) AS layer_top_depth, coalesce(t.soil_temp, i.soil_temp) AS soil_temp, t.gw_depth
FROM start t FULL JOIN incoming i
  ON t.site IS NOT DISTINCT FROM i.site AND t.date IS NOT DISTINCT FROM i.date
 AND t.level IS NOT DISTINCT FROM i.level
"""

EXPORT_SKIPPED_BY_SITE_SQL = "WITH" + sensor.RULES_CTE + sensor.ROUTES_CTE + """, with_data AS (
  SELECT DISTINCT d.valuetype_id FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
  WHERE d.site_id = 100
    AND r.time >= TIMESTAMP '2024-07-01 00:00:00' AND r.time < TIMESTAMP '2024-07-09 00:00:00'
), dated AS (
  SELECT DISTINCT sheet_idx FROM names
  WHERE workbook = 'template_00_01.xlsx' AND variable IN ('date_of_measurement', 'weather_date')
), classified AS (
  SELECT u.valuetype_id, u.rule_idx, u.variable,
    CASE WHEN u.problem IS NOT NULL THEN 'bad_rule'
         WHEN u.valuetype_id NOT IN (SELECT valuetype_id FROM with_data) THEN 'no_data'
         WHEN rt.sheet_idx IS NULL THEN 'no_sheet'
         WHEN rt.sheet_idx NOT IN (SELECT sheet_idx FROM dated) THEN 'no_date_column' END AS reason
  FROM rules u LEFT JOIN routes rt ON rt.variable = u.variable AND rt.workbook = 'template_00_01.xlsx'
)
SELECT * FROM classified WHERE reason IS NOT NULL
"""

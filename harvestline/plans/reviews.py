"""Reports to look at before and after an export, and checks of the sensors behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast, write_once
from harvestline.functions.aggregates import correlation
from harvestline.operators import observations as obs_ops
from harvestline.operators import rules as rule_ops
from harvestline.plans import sensor
from harvestline.plans.export import DATE_COLUMNS, KEY_COLUMNS, SITE_COLUMNS
from harvestline.sources import tables
from harvestline.sources.sheets import sheet_table

REVIEWED_SHEETS = ("SOIL_LAYERS", "SOIL_EXTRA", "WEATHER_DAILY")


def _aggregated_rules(spark: SparkSession, root: str) -> DataFrame:
    return sensor.extract_rules(spark, root).where(F.col("problem").isNull() & F.col("aggregation").isNotNull())


def _same(a: DataFrame, b: DataFrame, *names: str) -> list[Column]:
    return [a[n].eqNullSafe(b[n]) for n in names]


def export_preview(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_01.xlsx",
    sheets: tuple[str, ...] = REVIEWED_SHEETS,
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
) -> DataFrame:
    """Every cell that an export would add, fill or replace, with old and new value.

    A daily value meets the sheet's rows of the same site, date and level, and
    gives one line for each of them, or one ``add`` without a row. Sheets
    without a level column pool levels. ``fill`` goes into a blank cell, or one
    that holds no number; ``replace`` meets a number, even an equal one.
    """
    cells = tables.workbook_cells(spark, root).where(F.col("workbook") == F.lit(workbook))
    rules = _aggregated_rules(spark, root)
    routed: dict[str, list[str]] = {}
    for r in rule_ops.route_variable(rules, cells).where(F.col("sheet").isin(*sheets)).collect():
        routed.setdefault(r["sheet"], []).append(r["variable"])
    existing, pooled = None, set()
    for sheet, variables in sorted(routed.items()):
        table = sheet_table(cells, sheet)

        def key(names: tuple[str, ...], kind: str) -> Column:
            own = next((c for c in names if c in table.columns), None)
            return (F.col(own) if own else F.lit(None)).cast(kind)

        if not set(KEY_COLUMNS["level"]) & set(table.columns):
            pooled |= set(variables)
        old = [F.struct(F.lit(v).alias("variable"), F.expr(f"try_cast(`{v}` AS double)").alias("old_value")) for v in variables]
        rows = table.select(
            F.col("_row").alias("row"),
            key(SITE_COLUMNS, "bigint").alias("site_id"),
            key(DATE_COLUMNS, "date").alias("date"),
            key(KEY_COLUMNS["level"], "double").alias("level"),
            F.explode(F.array(*old)).alias("cell"),
        ).select("row", "site_id", "date", "level", "cell.*")
        existing = rows if existing is None else existing.unionByName(rows)
    names = [(v, sheet) for sheet, variables in routed.items() for v in variables]
    targets = spark.createDataFrame(names, "variable string, sheet string")
    obs = obs_ops.observations(tables.records(spark, root), tables.datasets(spark, root), first_day, last_day)
    daily = obs_ops.apply_rules_daily(obs, rules.where(F.col("variable").isin([v for v, _ in names])), pooled=pooled)
    first = rule_ops.first_non_null_by(F.col("value"), [F.col("valuetype_id"), F.col("rule_idx")])
    new = (
        daily.groupBy("variable", "site_id", "date", "level")
        .agg(first.alias("new_value"))
        .where("new_value IS NOT NULL")
        .join(F.broadcast(targets), "variable")
    )
    if existing is None:
        existing = new.limit(0).select(F.lit(0).alias("row"), "site_id", "date", "level", "variable", F.col("new_value").alias("old_value"))
    action = F.when(F.col("row").isNull(), "add").when(F.col("old_value").isNull(), "fill").otherwise("replace")
    return new.join(existing, _same(new, existing, "variable", "site_id", "date", "level"), "left").select(
        "sheet", F.col("row").cast("int").alias("row"), new["site_id"], new["date"], new["level"], new["variable"],
        "old_value", "new_value", action.alias("action"),
    )


_REVIEWED = "workbook = 'template_00_01.xlsx' AND sheet IN ('SOIL_LAYERS', 'SOIL_EXTRA', 'WEATHER_DAILY')"

EXPORT_PREVIEW_SQL = sensor.converted_rules_sql(
    "r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'",
    level=f"""CASE WHEN u.variable NOT IN
      (SELECT variable FROM routes WHERE {_REVIEWED} AND sheet = 'WEATHER_DAILY') THEN o.level END""",
    before=sensor.ROUTES_CTE,
) + f""", incoming AS (
  SELECT t.sheet, d.variable, d.site_id, d.date, d.level,
         arg_min(d.value, (d.valuetype_id, d.rule_idx)) FILTER (d.value IS NOT NULL) AS new_value
  FROM daily d JOIN (SELECT variable, sheet FROM routes WHERE {_REVIEWED}) t USING (variable)
  WHERE (d.valuetype_id, d.rule_idx) IN (SELECT (valuetype_id, rule_idx) FROM rules WHERE aggregation IS NOT NULL)
  GROUP BY ALL HAVING new_value IS NOT NULL
), cells AS (
  SELECT c.sheet, c."row", h.value AS name, max(c.value) AS value
  FROM workbook_cells c JOIN workbook_cells h ON h.workbook = c.workbook AND h.sheet_idx = c.sheet_idx AND h.col = c.col AND h."row" = 4
  WHERE c.{_REVIEWED.replace("AND sheet", "AND c.sheet")} AND c."row" > 4 AND c.value <> '' GROUP BY ALL
), keyed AS (
  SELECT sheet, "row",
    TRY_CAST(max(value) FILTER (name IN ('sampling_location_number', 'weather_station_id')) AS BIGINT) AS site_id,
    TRY_CAST(max(value) FILTER (name IN ('date_of_measurement', 'weather_date')) AS DATE) AS date,
    TRY_CAST(max(value) FILTER (name = 'layer_top_depth') AS DOUBLE) AS level
  FROM cells GROUP BY sheet, "row"
)
SELECT i.sheet, k."row", i.site_id, i.date, i.level, i.variable, TRY_CAST(c.value AS DOUBLE) AS old_value, i.new_value,
  CASE WHEN k."row" IS NULL THEN 'add' WHEN TRY_CAST(c.value AS DOUBLE) IS NULL THEN 'fill' ELSE 'replace' END AS action
FROM incoming i
LEFT JOIN keyed k ON k.sheet = i.sheet AND k.site_id IS NOT DISTINCT FROM i.site_id
  AND k.date IS NOT DISTINCT FROM i.date AND k.level IS NOT DISTINCT FROM i.level
LEFT JOIN cells c ON c.sheet = k.sheet AND c."row" = k."row" AND c.name = i.variable
"""


def export_revisions(
    spark: SparkSession,
    root: str,
    exported_at: str = "2024-08-01 00:00:00",
    first_day: str = "2024-04-01",
    last_day: str = "2024-07-31",
) -> DataFrame:
    """Daily values of an earlier export that late readings have changed since.

    The export saw what the store had received before ``exported_at``. Only
    groups with readings received since are worked out again, once with these
    readings and once without. ``n_new`` counts them, repeats included. Values
    that differ by a millionth or less count as equal.
    """
    obs = obs_ops.observations(tables.records(spark, root), tables.datasets(spark, root), first_day, last_day)
    late = F.col("loaded_at") >= F.lit(exported_at).cast("timestamp_ntz")
    place = ["valuetype_id", "site_id", "level", "date"]
    touched = write_once(obs.where(late).groupBy(*place).agg(F.count("*").alias("n_new")), "touched")
    known = sized_broadcast(touched.withColumnsRenamed({c: f"_{c}" for c in place}))
    affected = obs.join(known, [obs[c].eqNullSafe(known[f"_{c}"]) for c in place]).drop(*[f"_{c}" for c in place])
    states = affected.withColumn(
        "state", F.explode(F.when(late, F.array(F.lit("new"))).otherwise(F.array(F.lit("old"), F.lit("new"))))
    )
    daily = obs_ops.apply_rules_daily(
        states, _aggregated_rules(spark, root), keys=("site_id", "level", "date", "n_new", "state")
    )

    def value(state: str) -> Column:
        return F.max(F.when(F.col("state") == state, F.col("value"))).alias(f"{state}_value")

    old, new = F.col("old_value"), F.col("new_value")
    apart = F.abs(old - new) > 1e-6 * F.greatest(F.abs(old), F.abs(new))
    return (
        daily.groupBy("valuetype_id", "rule_idx", "variable", "site_id", "level", "date", "n_new")
        .agg(value("old"), value("new"))
        .where((old.isNull() != new.isNull()) | apart)
        .select("valuetype_id", "rule_idx", "variable", "site_id", "level", "date", "old_value", "new_value", "n_new")
    )


_EXPORTED_DAYS = "r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-08-01'"

EXPORT_REVISIONS_SQL = f"""
WITH now AS ({sensor.converted_rules_sql(_EXPORTED_DAYS)} SELECT * FROM daily),
before AS ({sensor.converted_rules_sql(_EXPORTED_DAYS + " AND r.loaded_at < TIMESTAMP '2024-08-01'")} SELECT * FROM daily),
kinds AS ({sensor.EXTRACT_RULES_SQL}),
late AS (
  SELECT d.valuetype_id, d.site_id, d.level, CAST(r.time AS DATE) AS date, count(*) AS n_new
  FROM records r JOIN datasets d USING (dataset_id)
  WHERE {_EXPORTED_DAYS} AND r.loaded_at >= TIMESTAMP '2024-08-01' GROUP BY ALL
)
SELECT n.valuetype_id, n.rule_idx, n.variable, n.site_id, n.level, n.date, b.value AS old_value, n.value AS new_value, l.n_new
FROM now n
JOIN kinds k ON k.valuetype_id = n.valuetype_id AND k.rule_idx = n.rule_idx AND k.aggregation IS NOT NULL
LEFT JOIN before b ON b.valuetype_id = n.valuetype_id AND b.rule_idx = n.rule_idx AND b.site_id = n.site_id
  AND b.level IS NOT DISTINCT FROM n.level AND b.date = n.date
LEFT JOIN late l ON l.valuetype_id = n.valuetype_id AND l.site_id = n.site_id
  AND l.level IS NOT DISTINCT FROM n.level AND l.date = n.date
WHERE (b.value IS NULL) <> (n.value IS NULL) OR abs(b.value - n.value) > 1e-6 * greatest(abs(b.value), abs(n.value))
"""


def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How sensors that feed one variable at one place agree, pair by pair.

    Daily values are worked out for each series and compared on the days that
    both have one. ``mean_difference`` is the second series minus the first;
    ``correlation`` is null under three days or if either side never changes.
    If a value type has several rules for a variable, the first one counts.
    """
    rules = _aggregated_rules(spark, root)
    first = rules.groupBy("valuetype_id", "variable").agg(F.min("rule_idx").alias("rule_idx"))
    rules = rules.join(first, ["valuetype_id", "variable", "rule_idx"])
    obs = obs_ops.observations(tables.records(spark, root), tables.datasets(spark, root))
    daily = obs_ops.apply_rules_daily(obs, rules, keys=("dataset_id", "site_id", "level", "date"))
    values = write_once(
        daily.where("value IS NOT NULL").select("variable", "dataset_id", "site_id", "level", "date", "value"),
        "series_days",
    )
    a, b = values.alias("a"), values.alias("b")
    place = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("variable", "site_id", "level", "date")]
    pairs = a.join(b, [*place, F.col("a.dataset_id") < F.col("b.dataset_id")])
    x, y = F.col("a.value"), F.col("b.value")
    return pairs.groupBy(
        F.col("a.variable").alias("variable"),
        F.col("a.dataset_id").alias("dataset_a"),
        F.col("b.dataset_id").alias("dataset_b"),
        F.col("a.site_id").alias("site_id"),
        F.col("a.level").alias("level"),
    ).agg(
        F.count("*").alias("n_days"),
        F.avg(y - x).alias("mean_difference"),
        F.when(F.count("*") >= 3, correlation(x, y)).alias("correlation"),
    )


SENSOR_AGREEMENT_SQL = sensor.converted_rules_sql("TRUE", own="dataset_id, ") + """, values_ AS (
  SELECT d.* FROM daily d JOIN (
    SELECT valuetype_id, variable, min(rule_idx) AS rule_idx FROM rules
    WHERE problem IS NULL AND aggregation IS NOT NULL GROUP BY ALL
  ) USING (valuetype_id, variable, rule_idx) WHERE value IS NOT NULL
)
SELECT a.variable, a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, a.site_id, a.level, count(*) AS n_days,
  avg(b.value - a.value) AS mean_difference,
  CASE WHEN count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       THEN corr(a.value, b.value) END AS correlation
FROM values_ a JOIN values_ b
  ON a.variable = b.variable AND a.site_id = b.site_id AND a.level IS NOT DISTINCT FROM b.level
 AND a.date = b.date AND a.dataset_id < b.dataset_id
GROUP BY ALL
"""

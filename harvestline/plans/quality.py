"""Jobs that clean the record store and complete what sensors missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import new_work_dir, sized_broadcast, write_once
from harvestline.operators import observations as obs_ops
from harvestline.operators import quality
from harvestline.operators import records as rec_ops
from harvestline.operators import rules as rule_ops
from harvestline.plans import sensor
from harvestline.sources import publish as pub
from harvestline.sources import tables

# Amounts, which are scaled to another station's level instead of shifted.
AMOUNTS = ("rain_sum", "rad_sum", "evap_sum")


def quarantine_spikes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Readings that stand out from their neighbours, kept out of a cleaned store.

    All other readings, missing values included, are published as the next
    version of ``records`` under ``target`` (a new work folder by default). The
    original store is only read.
    """
    readings = write_once(rec_ops.latest_per_key(tables.records(spark, root)), "latest_readings")
    found = write_once(quality.spikes(readings), "spikes")
    keys = sized_broadcast(found.select("dataset_id", "time"))
    cleaned = readings.join(keys, ["dataset_id", "time"], "left_anti")
    pub.publish(spark, cleaned, target or new_work_dir(spark, "cleaned"), "records")
    return found


QUARANTINE_SPIKES_SQL = """
WITH r AS (SELECT dataset_id, time, loaded_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM records),
latest AS (
  SELECT dataset_id, time, arg_max_null(v, (loaded_at, v IS NOT NULL, coalesce(v, 0.0))) AS value
  FROM r GROUP BY dataset_id, time
), around AS (
  SELECT dataset_id, time, value, list(value) OVER w AS near, median(value) OVER w AS median
  FROM latest WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY dataset_id ORDER BY time ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
), judged AS (
  SELECT dataset_id, time, value, median,
         list_aggregate(list_transform(near, lambda x: abs(x - median)), 'median') AS spread
  FROM around
)
SELECT * FROM judged WHERE spread > 0 AND abs(value - median) > 3 * 1.4826 * spread
"""


def complete_weather_series(
    spark: SparkSession,
    root: str,
    workbook: str = "template_00_01.xlsx",
    sheet: str = "WEATHER_DAILY",
    first_day: str = "2024-04-01",
    last_day: str = "2024-09-30",
) -> DataFrame:
    """Daily weather of every station without gaps, as crop models need it.

    A missing day is filled from the station that resembles this one most.
    """
    cells = tables.workbook_cells(spark, root).where(F.col("workbook") == F.lit(workbook))
    rules = sensor.extract_rules(spark, root).where(F.col("problem").isNull() & F.col("aggregation").isNotNull())
    routed = rule_ops.route_variable(rules, cells).where(F.col("sheet") == F.lit(sheet)).select("variable")
    obs = obs_ops.observations(tables.records(spark, root), tables.datasets(spark, root), first_day, last_day)
    # A sum over missing readings only would be 0, which nobody measured.
    daily = obs_ops.apply_rules_daily(
        obs.where("value IS NOT NULL"), rules.join(routed, "variable", "left_semi"), keys=("site_id", "date")
    )
    first = rule_ops.first_non_null_by(F.col("value"), [F.col("valuetype_id"), F.col("rule_idx")])
    known = daily.groupBy("variable", "site_id", "date").agg(first.alias("value")).where("value IS NOT NULL")
    return quality.fill_from_similar(known, first_day, last_day, AMOUNTS).select(
        F.col("site_id").alias("weather_station_id"),
        F.col("date").alias("weather_date"),
        "variable",
        "value",
        "donor_id",
    )


COMPLETE_WEATHER_SERIES_SQL = sensor.converted_rules_sql(
    """r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'
  AND r.value IS NOT NULL AND NOT isnan(r.value)""",
    level="NULL",
    before=sensor.ROUTES_CTE,
) + """, known AS (
  SELECT variable, site_id, date, arg_min(value, (valuetype_id, rule_idx)) AS value
  FROM daily d
  WHERE variable IN (SELECT variable FROM routes WHERE workbook = 'template_00_01.xlsx' AND sheet = 'WEATHER_DAILY')
    AND (valuetype_id, rule_idx) IN (SELECT (valuetype_id, rule_idx) FROM rules WHERE aggregation IS NOT NULL)
  GROUP BY ALL HAVING arg_min(value, (valuetype_id, rule_idx)) IS NOT NULL
), alike AS (
  SELECT a.variable, a.site_id, b.site_id AS donor_id, round(corr(a.value, b.value), 12) AS likeness,
         avg(a.value) AS mean, avg(b.value) AS donor_mean
  FROM known a JOIN known b ON a.variable = b.variable AND a.date = b.date AND a.site_id <> b.site_id
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND corr(a.value, b.value) > 0
), days AS (
  SELECT variable, site_id, CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-09-30', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT variable, site_id FROM known)
), filled AS (
  SELECT d.variable, d.site_id, d.date, arg_max(b.site_id, (l.likeness, -b.site_id)) AS donor_id,
    arg_max(CASE WHEN d.variable IN ('rain_sum', 'rad_sum', 'evap_sum') THEN b.value * l.mean / l.donor_mean
                 ELSE b.value + l.mean - l.donor_mean END, (l.likeness, -b.site_id)) AS value
  FROM days d ANTI JOIN known k USING (variable, site_id, date)
  JOIN alike l ON l.variable = d.variable AND l.site_id = d.site_id
  JOIN known b ON b.variable = d.variable AND b.site_id = l.donor_id AND b.date = d.date
  GROUP BY ALL
)
SELECT d.site_id AS weather_station_id, d.date AS weather_date, d.variable, coalesce(k.value, f.value) AS value, f.donor_id
FROM days d LEFT JOIN known k USING (variable, site_id, date) LEFT JOIN filled f USING (variable, site_id, date)
"""

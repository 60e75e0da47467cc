"""Readings with their series metadata, and their daily roll-up.

An observation is a record joined to its dataset: the site, value type and
depth (level) of the series, plus the reading's calendar date and time of
day. Daily aggregates are one ``groupBy`` with map-side partial
aggregation, so a hot series (one probe may hold a tenth of all rows)
reduces inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.functions.aggregates import (
    aggregate,
    aggregate_by_name,
    check_aggregation,
)
from harvestline.functions.missing import nan_to_null
from harvestline.functions.timeofday import day_of, time_of_day_us, within_days
from harvestline.operators.quantiles import exact_median

DAILY_KEYS = ("site_id", "level", "date")
READING_ORDER = ("time", "dataset_id", "loaded_at")
# Up to this many selected series, their ids are also pushed into the
# records scan, so a store clustered by series skips unrelated row groups.
MAX_PUSHED_IDS = 10_000


def observations(
    records: DataFrame,
    datasets: DataFrame,
    first_day=None,
    last_day=None,
    valuetype_id: int | None = None,
    site_id: int | None = None,
    project_id: int | None = None,
    dataset_ids: list[int] | None = None,
) -> DataFrame:
    """Readings of the selected series over whole days.

    ``first_day`` to ``last_day`` are whole calendar days (the last one
    included); ``None`` for either leaves the range open. Series are picked
    by value type, site and project when given. Records of unknown series are
    left out, series without readings give nothing, every record row counts
    and NaN readings become NULL. ``dataset_ids``, when known from an earlier
    call (see :func:`selected_ids`), saves looking the selection up again.
    """
    ds = datasets
    if valuetype_id is not None:
        ds = ds.where(F.col("valuetype_id") == F.lit(valuetype_id))
    if site_id is not None:
        ds = ds.where(F.col("site_id") == F.lit(site_id))
    if project_id is not None:
        ds = ds.where(F.col("project_id") == F.lit(project_id))
    ds = ds.select("dataset_id", "valuetype_id", "site_id", "level")

    rec = records.select("dataset_id", "time", "value", "loaded_at")
    if first_day is not None and last_day is not None:
        rec = rec.where(within_days("time", first_day, last_day))
    selective = valuetype_id is not None or site_id is not None or project_id is not None
    lookup = None
    if selective or dataset_ids is not None:
        ids = dataset_ids if dataset_ids is not None else selected_ids(ds)
        if ids is not None and len(ids) <= MAX_PUSHED_IDS:
            # The selection is small: push its ids into the scan and broadcast it.
            rec = rec.where(F.col("dataset_id").isin(ids))
            lookup = F.broadcast(ds)
    joined = rec.join(lookup if lookup is not None else sized_broadcast(ds), "dataset_id", "inner")
    return joined.select(
        "dataset_id",
        "valuetype_id",
        "site_id",
        "level",
        "time",
        day_of("time").alias("date"),
        time_of_day_us("time").alias("time_of_day_us"),
        nan_to_null("value").alias("value"),
        "loaded_at",
    )


def selected_ids(datasets: DataFrame) -> list[int] | None:
    """Ids of the selected series, or ``None`` when there are too many to push."""
    ids = [r[0] for r in datasets.select("dataset_id").limit(MAX_PUSHED_IDS + 1).collect()]
    return ids if len(ids) <= MAX_PUSHED_IDS else None


def _mean_time_of_day():
    # Integer floor of the mean, the same under any partitioning.
    return F.expr("sum(time_of_day_us) div count(1)")


def aggregate_daily(
    obs: DataFrame,
    aggregation: str,
    divisor: float | None = None,
    keys: Sequence[str] = DAILY_KEYS,
) -> DataFrame:
    """One row per ``keys`` group with the named aggregate of ``value``.

    Values are divided by ``divisor`` first (``None`` means 1). A NULL level
    forms its own group, and readings of several datasets with the same keys
    pool. ``time_of_day_us`` is the floor of the mean time of day over all
    the group's readings, missing values included.
    """
    check_aggregation(aggregation)
    if divisor is not None and divisor == 0:
        raise ValueError("a divisor of 0 is not allowed")
    v = F.col("value") / F.lit(float(divisor if divisor is not None else 1.0))
    if aggregation == "median":
        converted = obs.withColumn("value", v)
        return exact_median(converted, keys, extra={"time_of_day_us": _mean_time_of_day()}).select(
            *keys, "time_of_day_us", F.col("median").alias("value")
        )
    order = [F.col(c) for c in READING_ORDER]
    return obs.groupBy(*keys).agg(
        _mean_time_of_day().alias("time_of_day_us"),
        aggregate(aggregation, v, order).alias("value"),
    )


def usable_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("problem").isNull()).select(
        "valuetype_id", "rule_idx", "variable", "divisor", "aggregation"
    )


RULE_SCHEMA = "valuetype_id bigint, rule_idx int, variable string, divisor double, aggregation string"


def collect_rules(rules: DataFrame | list[tuple]) -> list[tuple]:
    """Usable rules as rows on the driver.

    Rules come from value-type comments, a fixed-size dimension, so they are
    schema-sized; every aggregate name is checked before any job runs. An
    already collected list is checked and returned.
    """
    rows = rules if isinstance(rules, list) else [tuple(r) for r in usable_rules(rules).collect()]
    for r in rows:
        if r[4] is not None:
            check_aggregation(r[4])
        if r[3] is not None and r[3] == 0:
            raise ValueError(f"rule {r[:2]} divides by 0")
    return rows


def _rule_frame(spark, rows: list[tuple]) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, RULE_SCHEMA))


def _convert(obs: DataFrame, rule_rows: list[tuple], pooled: Collection[str] = ()) -> DataFrame:
    """Readings of the rules' value types, once per rule, divided by its factor.

    Readings for a variable in ``pooled`` lose their level.
    """
    vts = sorted({r[0] for r in rule_rows})
    sel = obs.where(F.col("valuetype_id").isin(vts))
    joined = sel.join(_rule_frame(obs.sparkSession, rule_rows), "valuetype_id", "inner")
    if pooled:
        joined = joined.withColumn("level", F.when(~F.col("variable").isin(*pooled), F.col("level")))
    return joined.withColumn(
        "value", F.col("value") / F.coalesce(F.col("divisor"), F.lit(1.0))
    )


def convert_by_rules(
    obs: DataFrame, rules: DataFrame | list[tuple], pooled: Collection[str] = ()
) -> DataFrame:
    """Every rule's copy of its value type's readings, divided by its factor.

    Each rule starts from the raw readings; a NULL divisor means 1, and
    variables in ``pooled`` have no level.
    """
    rows = collect_rules(rules)
    if not rows:
        return obs.limit(0).join(
            obs.sparkSession.createDataFrame([], RULE_SCHEMA), "valuetype_id"
        )
    return _convert(obs, rows, pooled)


def pair_readings(
    readings: DataFrame, variables: Sequence[str], place: Sequence[str], pick: Column, numbered: bool = False
) -> DataFrame:
    """One row per ``place``, exact ``time`` and, with ``numbered``, repeat.

    ``readings`` has ``variable`` and ``value``; each variable is a column that
    holds the non-null value with the largest ``pick``. With ``numbered`` the
    first readings that several rules have of one instant share a row, then the
    second ones and so on, so none is lost. All steps share one shuffle.
    """
    at = [*place, "time"]
    dealt = readings.repartition(*at)
    if numbered:
        order = ("dataset_id", "loaded_at", "value")
        same = Window.partitionBy("valuetype_id", "rule_idx", *at).orderBy(*order)
        dealt = dealt.withColumn("repeat", F.row_number().over(same))
        at = [*at, "repeat"]

    def chosen(variable: str) -> Column:
        wanted = (F.col("variable") == F.lit(variable)) & F.col("value").isNotNull()
        return F.max_by("value", F.when(wanted, pick)).alias(variable)

    return dealt.groupBy(*at).agg(*map(chosen, variables)).drop("repeat")


def apply_rules_daily(
    obs: DataFrame,
    rules: DataFrame | list[tuple],
    keys: Sequence[str] = DAILY_KEYS,
    pooled: Collection[str] = (),
) -> DataFrame:
    """All rules in one pass.

    Rules with an aggregate give one row per ``keys`` group and rule; the
    aggregate is picked per group from the rule, and only the aggregates the
    rules name are evaluated. Rules without one give a row per reading.
    Each branch reads only the value types its rules need, and a branch
    without rules is not planned at all. Variables in ``pooled`` have no level,
    so rules at different levels of detail share the pass.
    Output: ``valuetype_id, rule_idx, variable, *keys, time_of_day_us, value``.
    """
    rows = collect_rules(rules)
    rule_cols = ["valuetype_id", "rule_idx", "variable"]
    out_cols = [*rule_cols, *keys, "time_of_day_us", "value"]
    aggregated = [r for r in rows if r[4] is not None and r[4] != "median"]
    medians = [r for r in rows if r[4] == "median"]
    raw_rules = [r for r in rows if r[4] is None]
    parts = []
    if medians:
        # Exact medians in two map-side passes, safe for a hot series.
        parts.append(
            exact_median(
                _convert(obs, medians, pooled), [*rule_cols, *keys], extra={"time_of_day_us": _mean_time_of_day()}
            ).select(*rule_cols, *keys, "time_of_day_us", F.col("median").alias("value"))
        )
    if aggregated:
        names = sorted({r[4] for r in aggregated})
        order = [F.col(c) for c in READING_ORDER]
        parts.append(
            _convert(obs, aggregated, pooled)
            .groupBy(*rule_cols, "aggregation", *keys)
            .agg(
                _mean_time_of_day().alias("time_of_day_us"),
                aggregate_by_name(F.col("aggregation"), names, F.col("value"), order).alias("value"),
            )
            .select(*out_cols)
        )
    if raw_rules:
        parts.append(_convert(obs, raw_rules, pooled).select(*out_cols))
    if not parts:
        return obs.limit(0).select(
            F.lit(None).cast("bigint").alias("valuetype_id"),
            F.lit(None).cast("int").alias("rule_idx"),
            F.lit(None).cast("string").alias("variable"),
            *keys,
            "time_of_day_us",
            "value",
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

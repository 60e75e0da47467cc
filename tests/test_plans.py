"""Physical plans: filters reach the scan, lookups are broadcast, logger lines
are split once, and no Python runs on the executors."""

import re

from harvestline import config
from harvestline.functions.timeofday import day_of
from harvestline.operators.records import latest_per_key
from harvestline.plans import sensor, store
from harvestline.sources import tables
from tests.compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_to_the_scan(spark):
    plan = _plan(sensor.observations_by_valuetype(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "LessThan(time" in plan


def test_dataset_lookup_is_broadcast(spark):
    plan = _plan(sensor.aggregate_daily(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(store.late_records(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<dataset_id:bigint,time:timestamp_ntz,loaded_at:timestamp_ntz>" in plan


def test_coverage_groups_in_more_tasks_when_the_store_grows(spark, monkeypatch):
    monkeypatch.setattr(config, "ROWS_PER_TASK", 1000)
    plan = _plan(store.dataset_coverage(spark, data_dir("sf0.01")))
    shuffles = re.findall(r"hashpartitioning\(dataset_id#\d+L?, date#\d+, (\d+)\)", plan)
    assert shuffles == ["65"]


def test_merged_readings_are_shuffled_once_on_their_way_to_the_store(spark):
    rows = tables.records(spark, data_dir("sf0.01")).withColumn("date", day_of("time"))
    assert _plan(latest_per_key(rows, ["date"]).repartition("date")).count("Exchange") == 1

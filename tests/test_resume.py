"""Stopped jobs resume where they left off, and re-runs change nothing."""

import datetime as dt

import pytest

from harvestline.operators.records import compare_with_store
from harvestline.plans import export
from harvestline.sources import publish as pub
from harvestline.sources import tables
from harvestline.streaming import records as stream_records
from pyspark.sql import functions as F
from tests.compare import assert_same_rows, data_dir


def test_backfill_resumes_after_a_stop(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "backfill")
    # A first run stops after six weekly windows.
    export.backfill(spark, root, out, last_day="2024-05-12")
    assert pub.completed_versions(spark, out, "soil_extra") == list(range(1, 8))
    resumed = export.backfill(spark, root, out).collect()
    assert pub.completed_versions(spark, out, "soil_extra") == list(range(1, 28))
    single = export.backfill(spark, root, str(tmp_path / "single")).collect()
    assert_same_rows(resumed, single)


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    records = tables.records(spark, root)
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    store = str(tmp_path / "store")
    stream_records.upsert_into_store(spark, records.where(F.col("loaded_at") < cut), store, buckets=1)
    batch = records.where(F.col("loaded_at") >= cut)
    stream_records.upsert_into_store(spark, batch, store, buckets=1)
    once = stream_records.read_store(spark, store).collect()
    stream_records.upsert_into_store(spark, batch, store, buckets=1)
    assert_same_rows(stream_records.read_store(spark, store).collect(), once)


def test_store_survives_a_crash_before_the_switch(spark, tmp_path, monkeypatch):
    """Rows are made up: a correction and a new reading on a day that has others."""
    day = dt.datetime(2024, 5, 1)

    def readings(*rows):
        made = [(i, day, value, day + dt.timedelta(hours=hours)) for i, value, hours in rows]
        return spark.createDataFrame(made, stream_records.RECORDS_SCHEMA)

    def stored():
        return sorted((r.dataset_id, r.value) for r in stream_records.read_store(spark, store).collect())

    store = str(tmp_path / "store")
    stream_records.upsert_into_store(spark, readings((1, 1.0, 1), (2, 2.0, 1)), store, buckets=1)
    batch = readings((2, 5.0, 2), (3, 3.0, 2))

    def dies(*args):
        raise RuntimeError("the job died")

    with monkeypatch.context() as patched:
        patched.setattr(pub, "publish", dies)
        with pytest.raises(RuntimeError):
            stream_records.upsert_into_store(spark, batch, store, buckets=1)
    assert stored() == [(1, 1.0), (2, 2.0)]
    stream_records.upsert_into_store(spark, batch, store, buckets=1)
    assert stored() == [(1, 1.0), (2, 5.0), (3, 3.0)]


def test_uploaded_readings_are_not_new_again(spark):
    """Rows are made up: a new, an equal, a differing and two missing readings."""
    t = dt.datetime(2024, 5, 1)
    readings = spark.createDataFrame(
        [(t, 1, 1.0), (t, 2, 2.0), (t, 3, 3.0), (t, 4, None), (t, 5, None)], "time timestamp_ntz, dataset_id long, value double"
    )
    records = spark.createDataFrame(
        [(2, t, 9.0, t), (2, t, 2.0, t + dt.timedelta(1)), (3, t, 4.0, t), (4, t, float("nan"), t), (5, t, 5.0, t)],
        stream_records.RECORDS_SCHEMA,
    )
    compared = compare_with_store(readings, records)
    assert {r.dataset_id: r.status for r in compared.collect()} == {1: "new", 2: "same", 3: "differs", 4: "same", 5: "differs"}
    sent = compared.where("status = 'new'").select("dataset_id", "time", "value", F.col("time").alias("loaded_at"))
    assert compare_with_store(readings, records.unionByName(sent)).where("status = 'new'").isEmpty()

"""Exports keep every reading and imports every treatment number."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestline.operators import observations as obs_ops
from harvestline.operators import quantiles
from harvestline.operators import rules as rule_ops
from harvestline.plans import export, samples
from harvestline.sources import publish as pub
from harvestline.sources import tables
from tests.compare import assert_same_rows, data_dir

T = dt.datetime(2024, 5, 1, 10, 0, 0)


def _export(spark, columns, comment, times, mode, **options):
    """Invented readings of one series, exported into a sheet with one row."""
    records = spark.createDataFrame(
        [(7, t, float(i), T) for i, t in enumerate(times)],
        "dataset_id long, time timestamp_ntz, value double, loaded_at timestamp_ntz",
    )
    datasets = spark.createDataFrame(
        [(7, 11, 100, 1, 10.0, None, None)],
        "dataset_id long, project_id long, site_id long, valuetype_id long, level double, label string, logger string",
    )
    rules = rule_ops.extract_rules(
        spark.createDataFrame([(1, "x", "u", comment)], "valuetype_id long, name string, unit string, comment string")
    )
    kinds = {"sampling_location_number": "1", "date_of_measurement": "2024-04-01", "soil_moist": "5", "soil_temp": "6"}
    kinds |= {"time_of_measurement": "10:00:00", "plot": "1", "day": "2024-04-01"}
    rows = [("w", 1, "S", 4, i + 1, "text", c) for i, c in enumerate(columns)]
    rows += [("w", 1, "S", 5, i + 1, "date" if "date" in c else "number", kinds[c]) for i, c in enumerate(columns)]
    cells = spark.createDataFrame(
        rows, "workbook string, sheet_idx int, sheet string, row int, col int, kind string, value string"
    )
    obs = obs_ops.observations(records, datasets, "2024-05-01", "2024-05-02")
    return export.export_rules(obs, rules, cells, "w", mode, **options)["S"].collect()


@pytest.mark.parametrize("mode", ["fill", "overwrite"])
@pytest.mark.parametrize("step", [dt.timedelta(hours=1), dt.timedelta(milliseconds=100)])
def test_rule_without_aggregate_keeps_every_reading(spark, mode, step):
    columns = ["sampling_location_number", "date_of_measurement", "soil_moist"]
    rows = _export(spark, columns, "ICASA: soil_moist", [T, T + step, T + 2 * step], mode)
    day = T.date()
    assert sorted(r.soil_moist for r in rows if r.date_of_measurement == day) == [0.0, 1.0, 2.0]
    assert len(rows) == 4


@pytest.mark.parametrize("mode", ["fill", "overwrite"])
@pytest.mark.parametrize("clock", [[], ["time_of_measurement"]])
def test_rules_without_aggregate_share_the_rows_of_their_readings(spark, mode, clock):
    columns = ["sampling_location_number", "date_of_measurement", *clock, "soil_moist", "soil_temp"]
    times = [T + i * dt.timedelta(milliseconds=90) for i in range(10)] + [T]
    rows = _export(spark, columns, "ICASA: soil_moist\nICASA: soil_temp*2", times, mode)
    found = sorted((r.soil_moist, r.soil_temp) for r in rows if r.date_of_measurement == T.date())
    assert found == [(float(i), i / 2) for i in range(11)]


def test_export_under_other_column_names(spark):
    columns = ["plot", "day", "soil_moist"]
    names = {"site_id": ["plot"], "date": ["day"]}
    rows = _export(spark, columns, "ICASA: soil_moist, max", [T, T], "fill", key_columns=names)
    assert [(r["plot"], r["day"], r.soil_moist) for r in rows][-1] == (100, T.date(), 1.0)


def test_site_export_reads_the_records_once(spark, tmp_path, monkeypatch):
    """Only the table that is written first depends on the records."""
    scans = []
    original = export.write_once

    def watched(df, name):
        scans.append(df._jdf.queryExecution().executedPlan().toString().count("/records.parquet"))
        return original(df, name)

    monkeypatch.setattr(export, "write_once", watched)
    export.export_by_site(spark, data_dir("sf0.001")).collect()
    assert sum(scans) == 1


def test_sheet_without_site_column_merges_on_the_date(spark):
    rows = _export(spark, ["date_of_measurement", "soil_moist"], "ICASA: soil_moist, mean", [T, T], "fill")
    assert [(r.date_of_measurement, r.soil_moist) for r in rows][-1] == (T.date(), 0.5)


def test_backfill_resumes_after_an_unfinished_version(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "stopped")
    export.backfill(spark, root, out, last_day="2024-04-21")
    # A write that stopped: the folder exists without its completion mark.
    (tmp_path / "stopped" / "soil_extra" / "v=000005").mkdir()
    export.backfill(spark, root, out, last_day="2024-05-05")
    resumed = export.backfill(spark, root, out, last_day="2024-05-19").collect()
    single = export.backfill(spark, root, str(tmp_path / "single"), last_day="2024-05-19").collect()
    assert_same_rows(resumed, single)
    assert 5 not in pub.completed_versions(spark, out, "soil_extra")


@pytest.mark.parametrize("sheet", ["Grain", "Nitrogen"])
def test_imports_keep_carried_treatments(spark, sheet):
    root = data_dir("sf0.001")
    carried = {
        r[0]
        for r in tables.field_samples(spark, root)
        .where((F.col("sheet") == sheet) & F.col("treatment_number").isNotNull() & F.col("date_of_measurement").isNotNull())
        .select("treatment_number")
        .collect()
    }
    assert carried
    for job in (samples.import_samples, samples.import_samples_summarized):
        found = {r.treatment_number for r in job(spark, root, sample_sheet=sheet).collect()}
        assert carried <= found


@pytest.mark.parametrize("job", [samples.import_samples, samples.import_samples_summarized, samples.import_field_books])
def test_sheets_with_standard_names_need_no_renaming(spark, tmp_path, job):
    root = data_dir("sf0.001")
    for name in ("workbook_cells", "plot_ids"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    samples.rename_by_mapping(spark, root).write.parquet(str(tmp_path / "field_samples.parquet"))
    assert_same_rows(job(spark, str(tmp_path), rename=False).collect(), job(spark, root).collect())


def test_median_of_mostly_equal_values(spark):
    n = quantiles.SMALL_GROUP * 2
    values = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(5.0).cast("double")
    df = spark.range(n).select(F.lit(1).alias("g"), values.alias("value"))
    assert quantiles.exact_median(df, ["g"]).select("median").collect() == [(5.0,)]

"""Each query with a SQL statement of its result must match it on the tables."""

import pytest

from harvestline.plans import export, sensor
from tests.compare import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("job,sql", [
    (sensor.sheet_matrix, sensor.SHEET_MATRIX_SQL),
    (sensor.weather_daily_matrix, sensor.WEATHER_DAILY_MATRIX_SQL),
], ids=["sheet_matrix", "weather_daily_matrix"])
def test_wide_layouts_match_sql(spark, job, sql):
    # The variable columns depend on the template's name row, so these are
    # stated for the regular table sets only.
    root = data_dir("sf0.01")
    df = job(spark, root)
    cols, expected = duckdb_rows(sql, root)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_backfill_matches_single_merge_sql(spark):
    root = data_dir("sf0.01")
    df = export.export_incremental_rerun(spark, root)
    cols, expected = duckdb_rows(export.EXPORT_INCREMENTAL_RERUN_SQL, root)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (export.export_single_readings, export.EXPORT_SINGLE_READINGS_SQL),
    (export.export_paired_readings, export.EXPORT_PAIRED_READINGS_SQL),
], ids=["single", "paired"])
def test_single_readings_match_sql(spark, job, sql, scale):
    """The SQL states the keys and the exported variables, not the other cells."""
    root = data_dir(scale)
    cols, expected = duckdb_rows(sql, root)
    assert_same_rows(job(spark, root).select(*cols).collect(), expected)

"""Cases for the deliberate semantic decisions of the library."""

import datetime as dt

import pytest

from harvestline.operators import observations as obs_ops
from harvestline.operators import rules as rule_ops
from harvestline.operators.merge import common_keys, merge_cells, order_by_keys
from harvestline.sources.sheets import header_pairs

T = dt.datetime
D = dt.date
REC = "dataset_id long, time timestamp_ntz, value double, loaded_at timestamp_ntz"
DS = "dataset_id long, project_id long, site_id long, valuetype_id long, level double"
CELLS = "workbook string, sheet_idx int, sheet string, row int, col int, kind string, value string"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_every_dataset_of_a_site_is_kept(spark):
    recs = spark.createDataFrame(
        [(1, T(2024, 7, 1, 1), 10.0, T(2024, 7, 1, 2)), (2, T(2024, 7, 1, 1), 30.0, T(2024, 7, 1, 2)),
         (3, T(2024, 7, 1, 2), 20.0, T(2024, 7, 1, 3))], REC)
    ds = spark.createDataFrame([(1, 7, 5, 1, 10.0), (2, 7, 5, 1, 30.0), (3, 7, 5, 1, 10.0)], DS)
    vt = spark.createDataFrame([(1, "ICASA: m, mean")], "valuetype_id long, comment string")
    obs = obs_ops.observations(recs, ds, "2024-07-01", "2024-07-01", site_id=5)
    out = obs_ops.apply_rules_daily(obs, rule_ops.extract_rules(vt))
    assert _rows(out, "level", "value") == [(10.0, 15.0), (30.0, 30.0)]


def test_day_range_is_half_open(spark):
    recs = spark.createDataFrame(
        [(1, T(2024, 6, 1, 0, 0), 1.0, T(2024, 6, 1)), (1, T(2024, 6, 1, 23, 59, 59, 999999), 2.0, T(2024, 6, 2)),
         (1, T(2024, 6, 2, 0, 0), 3.0, T(2024, 6, 2)), (1, T(2024, 5, 31, 23, 59, 59), 4.0, T(2024, 6, 1))], REC)
    ds = spark.createDataFrame([(1, 7, 5, 1, None)], DS)
    out = obs_ops.observations(recs, ds, "2024-06-01", "2024-06-01", valuetype_id=1)
    assert _rows(out, "value") == [(1.0,), (2.0,)]


@pytest.mark.parametrize("cols,keys", [
    (["treatment_number", "date_of_measurement"], ["treatment_number", "date_of_measurement"]),
    (["treatment_number", "date_of_measurement", "RP"], ["treatment_number", "date_of_measurement", "RP"]),
    (["treatment_number", "RP"], ["treatment_number", "RP"]),
    (["treatment_number"], ["treatment_number"]),
])
def test_all_sample_key_combinations_merge(spark, cols, keys):
    roles = ("treatment_number", "date_of_measurement", "RP")
    values = {"treatment_number": 1, "date_of_measurement": D(2024, 5, 1), "RP": 2}
    types = {"treatment_number": "long", "date_of_measurement": "date", "RP": "long"}
    schema = ", ".join(f"{c} {types[c]}" for c in cols) + ", v double"
    t = spark.createDataFrame([tuple(values[c] for c in cols) + (None,)], schema)
    i = spark.createDataFrame([tuple(values[c] for c in cols) + (4.0,)], schema)
    assert common_keys(t, i, roles) == keys
    out = merge_cells(t, i, common_keys(t, i, roles))
    assert [r["v"] for r in out.collect()] == [4.0]


def test_skip_reasons_in_order(spark):
    rules = spark.createDataFrame(
        [(1, 0, "a", None, "mean", "zero_factor"), (2, 0, "b", None, "mean", None),
         (3, 0, "c", None, "mean", None), (3, 1, "d", None, "mean", None), (3, 2, "e", None, "max", None)],
        "valuetype_id long, rule_idx int, variable string, divisor double, aggregation string, problem string")
    cells = spark.createDataFrame(
        [("w", 1, "S", 4, 1, "text", "date_of_measurement"), ("w", 1, "S", 4, 2, "text", "c"),
         ("w", 2, "N", 4, 1, "text", "d"), ("v", 1, "S", 4, 1, "text", "e")], CELLS)
    with_data = spark.createDataFrame([(3,)], "valuetype_id long")
    out = rule_ops.skipped_rules(rules, with_data, cells, "w", "date_of_measurement")
    assert _rows(out, "variable", "reason") == [
        ("a", "bad_rule"), ("b", "no_data"), ("d", "no_date_column"), ("e", "no_sheet")]


def test_header_rows_are_parameters_and_short_sheets_work(spark):
    cells = spark.createDataFrame(
        [("w", 1, "A", 1, 1, "text", "mm"), ("w", 1, "A", 2, 1, "text", "rain"), ("w", 1, "A", 2, 2, "text", ""),
         ("w", 1, "A", 1, 3, "text", "degC"), ("w", 2, "B", 1, 1, "text", "only units")], CELLS)
    out = header_pairs(cells, unit_row=1, name_row=2)
    assert _rows(out, "sheet", "col", "variable_name", "unit_or_type") == [
        ("A", 1, "rain", "mm"), ("A", 3, None, "degC"), ("B", 1, None, "only units")]


def test_rules_for_one_variable_merge_in_rule_order(spark):
    daily = spark.createDataFrame(
        [(15, 0, 1, 10.0, D(2024, 6, 1), 2.0), (1, 0, 1, 10.0, D(2024, 6, 1), 1.0),
         (1, 0, 1, None, D(2024, 6, 2), None), (15, 0, 1, None, D(2024, 6, 2), 5.0)],
        "valuetype_id long, rule_idx int, site_id long, level double, date date, value double")
    out = rule_ops.sequential_merge(daily, ["site_id", "level", "date"])
    got = {(r["level"], r["date"]): (r["value_fill"], r["value_overwrite"]) for r in out.collect()}
    assert got == {(10.0, D(2024, 6, 1)): (1.0, 2.0), (None, D(2024, 6, 2)): (5.0, 5.0)}


def test_published_order_puts_missing_keys_last(spark):
    df = spark.createDataFrame([(None, 1.0), (2, 2.0), (1, 3.0)], "k long, v double")
    assert [r["k"] for r in order_by_keys(df, ["k"]).collect()] == [1, 2, None]


def test_export_routes_rules_into_their_sheets(spark):
    from harvestline.plans.export import export_rules

    # Template cells and readings are made up for the test.
    cells = spark.createDataFrame(
        [("w", 1, "SOIL", 4, 1, "text", "sampling_location_number"), ("w", 1, "SOIL", 4, 2, "text", "date_of_measurement"),
         ("w", 1, "SOIL", 4, 3, "text", "layer_top_depth"), ("w", 1, "SOIL", 4, 4, "text", "moist"),
         ("w", 1, "SOIL", 5, 1, "number", "5"), ("w", 1, "SOIL", 5, 2, "date", "2024-06-01"),
         ("w", 1, "SOIL", 5, 3, "number", "10"), ("w", 1, "SOIL", 5, 4, "number", "0.5"),
         ("w", 2, "WX", 4, 1, "text", "weather_station_id"), ("w", 2, "WX", 4, 2, "text", "weather_date"),
         ("w", 2, "WX", 4, 3, "text", "rain"), ("w", 2, "WX", 5, 1, "number", "5"),
         ("w", 2, "WX", 5, 2, "date", "2024-06-01")], CELLS)
    vt = spark.createDataFrame([(1, "ICASA: moist*100, mean"), (2, "ICASA: rain, sum")], "valuetype_id long, comment string")
    recs = spark.createDataFrame(
        [(1, T(2024, 6, 1, 1), 20.0, T(2024, 6, 1, 2)), (1, T(2024, 6, 2, 1), 40.0, T(2024, 6, 2, 2)),
         (2, T(2024, 6, 1, 1), 1.0, T(2024, 6, 1, 2)), (3, T(2024, 6, 1, 2), 2.0, T(2024, 6, 1, 3))], REC)
    ds = spark.createDataFrame([(1, 7, 5, 1, 10.0), (2, 7, 5, 2, 0.5), (3, 7, 5, 2, 1.5)], DS)
    obs = obs_ops.observations(recs, ds, "2024-06-01", "2024-06-02")
    out = export_rules(obs, rule_ops.extract_rules(vt), cells, "w", "fill")
    assert sorted(out) == ["SOIL", "WX"]
    assert _rows(out["SOIL"]) == [(5, D(2024, 6, 1), 10.0, 0.5), (5, D(2024, 6, 2), 10.0, 0.4)]
    assert _rows(out["WX"]) == [(5, D(2024, 6, 1), 3.0)]
    over = export_rules(obs, rule_ops.extract_rules(vt), cells, "w", "overwrite")
    assert _rows(over["SOIL"]) == [(5, D(2024, 6, 1), 10.0, 0.2), (5, D(2024, 6, 2), 10.0, 0.4)]

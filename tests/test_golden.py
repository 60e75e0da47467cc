"""Small hand-built cases for the semantics each operator promises."""

import datetime as dt
import re

import pytest

from harvestline.operators import channels as ch
from harvestline.operators import lookups
from harvestline.operators import observations as obs_ops
from harvestline.operators import rules as rule_ops
from harvestline.operators import samples as smp
from harvestline.operators.merge import merge_cells
from harvestline.sources.sheets import sheet_table

D = dt.date
T = dt.datetime


def _none_last(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_none_last)


def test_merge_fill_and_overwrite(spark):
    existing = spark.createDataFrame(
        [(1, None, 1.0), (2, 10.0, None), (3, 10.0, 3.0), (4, 10.0, 4.0)],
        "site long, level double, v double",
    )
    incoming = spark.createDataFrame(
        [(1, None, 9.0), (2, 10.0, 8.0), (3, 10.0, None), (5, 10.0, 5.0)],
        "site long, level double, v double",
    )
    fill = merge_cells(existing, incoming, ["site", "level"], "fill")
    over = merge_cells(existing, incoming, ["site", "level"], "overwrite")
    assert rows(fill, "site", "v") == [(1, 1.0), (2, 8.0), (3, 3.0), (4, 4.0), (5, 5.0)]
    assert rows(over, "site", "v") == [(1, 9.0), (2, 8.0), (3, 3.0), (4, 4.0), (5, 5.0)]


def test_merge_repeated_keys_multiply(spark):
    existing = spark.createDataFrame([(1, 1.0), (1, 2.0)], "k long, v double")
    incoming = spark.createDataFrame([(1, 7.0), (1, 8.0), (1, 9.0)], "k long, v double")
    assert merge_cells(existing, incoming, ["k"]).count() == 6


def test_merge_keeps_existing_columns_and_order(spark):
    existing = spark.createDataFrame([(1, "a", 1.0)], "k long, note string, v double")
    incoming = spark.createDataFrame([(2, 5.0, 7.0)], "k long, v double, extra double")
    out = merge_cells(existing, incoming, ["k"])
    assert out.columns == ["k", "note", "v"]
    assert rows(out) == [(1, "a", 1.0), (2, None, 5.0)]


def test_merge_needs_keys(spark):
    df = spark.createDataFrame([(1,)], "k long")
    with pytest.raises(ValueError):
        merge_cells(df, df, [])


def _obs(spark):
    # Readings at one site with a missing level.
    data = [
        (1, 1, 1, None, T(2024, 6, 1, 6), 100.0, T(2024, 6, 1, 7)),
        (1, 1, 1, None, T(2024, 6, 1, 12), 300.0, T(2024, 6, 1, 13)),
        (1, 1, 1, None, T(2024, 6, 1, 21), None, T(2024, 6, 1, 22)),
        (1, 1, 1, None, T(2024, 6, 3, 8), float("nan"), T(2024, 6, 3, 9)),
    ]
    records = spark.createDataFrame(
        [(d, t, v, la) for d, _, _, _, t, v, la in data],
        "dataset_id long, time timestamp_ntz, value double, loaded_at timestamp_ntz",
    )
    datasets = spark.createDataFrame([(1, 7, 1, 1, None)], "dataset_id long, project_id long, site_id long, valuetype_id long, level double")
    return obs_ops.observations(records, datasets, "2024-06-01", "2024-06-03", valuetype_id=1)


@pytest.mark.parametrize(
    "agg,day1,day3",
    [
        ("mean", 20.0, None),
        ("sum", 40.0, 0.0),
        ("min", 10.0, None),
        ("max", 30.0, None),
        ("count", 2.0, 0.0),
        ("size", 3.0, 1.0),
        ("prod", 300.0, 1.0),
        ("first", 10.0, None),
        ("last", 30.0, None),
        ("median", 20.0, None),
        ("nunique", 2.0, 0.0),
    ],
)
def test_daily_aggregate(spark, agg, day1, day3):
    out = obs_ops.aggregate_daily(_obs(spark), agg, divisor=10.0)
    got = {r["date"]: (r["time_of_day_us"], r["value"]) for r in out.collect()}
    assert set(got) == {D(2024, 6, 1), D(2024, 6, 3)}
    assert got[D(2024, 6, 1)] == (13 * 3600 * 10**6, pytest.approx(day1))
    assert got[D(2024, 6, 3)][0] == 8 * 3600 * 10**6
    assert got[D(2024, 6, 3)][1] == (pytest.approx(day3) if day3 is not None else None)


def test_sample_deviation_needs_two_values(spark):
    out = obs_ops.aggregate_daily(_obs(spark), "std", divisor=10.0).collect()
    by_day = {r["date"]: r["value"] for r in out}
    assert by_day[D(2024, 6, 1)] == pytest.approx(14.142135623730951)
    assert by_day[D(2024, 6, 3)] is None


def test_unknown_aggregation_rejected(spark):
    with pytest.raises(ValueError):
        obs_ops.aggregate_daily(_obs(spark), "avg")


# Comments are made up for the test.
RULE_CASES = [
    ("ICASA: soil_water*10, mean", [("soil_water", 10.0, "mean", None)]),
    ("ICASA: tmax, max\nICASA: tmin,min", [("tmax", None, "max", None), ("tmin", None, "min", None)]),
    ("note ICASA: srad*0.5", [("srad", 0.5, None, None)]),
    ("ICASA: rain \r\n", [("rain", None, None, None)]),
    ("ICASA: a*1e3", []),
    ("ICASA: a*-2", []),
    ("ICASA: a*10 , mean", []),
    ("ICASA: a*1., mean", []),
    (None, []),
    ("", []),
    ("ICASA: a*0", [("a", 0.0, None, "zero_factor")]),
    ("ICASA:  g,avg", [("g", None, "avg", "unknown_aggregate")]),
    ("ICASA: t, Max", [("t", None, "Max", "unknown_aggregate")]),
    ("x\r\nICASA:\tp*0.1,mean\r\n", [("p", 0.1, "mean", None)]),
]


@pytest.mark.parametrize("comment,expected", RULE_CASES)
def test_extract_rules_grammar(spark, comment, expected):
    vt = spark.createDataFrame([(1, comment)], "valuetype_id long, comment string")
    out = rule_ops.extract_rules(vt).orderBy("rule_idx").collect()
    assert [(r["variable"], r["divisor"], r["aggregation"], r["problem"]) for r in out] == expected
    assert [r["rule_idx"] for r in out] == list(range(len(expected)))


PY_RULE = re.compile(r"ICASA:[ \t\r\n\f\v]*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,[ \t\r\n\f\v]*([^ \t\r\n\f\v]+))?[ \t\r\n\f\v]*$", re.M)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_rules_matches_line_by_line_parser(spark, scale):
    from tests.compare import data_dir
    from harvestline.sources import tables

    vts = tables.valuetypes(spark, data_dir(scale))
    expected = []
    for r in vts.collect():
        for i, m in enumerate(PY_RULE.finditer(r["comment"] or "")):
            expected.append((r["valuetype_id"], i, m.group(1).strip(" \t\r\n\f\v"),
                             float(m.group(2)) if m.group(2) else None, m.group(3)))
    got = rule_ops.extract_rules(vts).collect()
    assert sorted((r[0], r[1], r[2], r[3], r[4]) for r in got) == sorted(expected)


def test_every_rule_sees_raw_values(spark):
    vt = spark.createDataFrame([(1, "ICASA: a*10, mean\nICASA: b*10, max")], "valuetype_id long, comment string")
    obs = spark.createDataFrame(
        [(1, 1, 5, None, T(2024, 1, 1, 1), D(2024, 1, 1), 3600 * 10**6, 100.0, T(2024, 1, 1, 2))],
        "dataset_id long, valuetype_id long, site_id long, level double, time timestamp_ntz, date date, "
        "time_of_day_us long, value double, loaded_at timestamp_ntz",
    )
    out = obs_ops.apply_rules_daily(obs, rule_ops.extract_rules(vt)).collect()
    assert sorted((r["variable"], r["value"]) for r in out) == [("a", 10.0), ("b", 10.0)]


def test_replicates_summary(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 5, 1), 100.0), (1, D(2024, 5, 1), 200.0), (1, D(2024, 5, 1), 300.0),
         (2, D(2024, 5, 1), 150.0), (2, D(2024, 5, 1), None), (None, D(2024, 5, 1), 500.0)],
        "treatment_number long, date_of_measurement date, PHTD double",
    )
    scaled = smp.scale_units(df, {"PHTD": 0.01})
    out = smp.summarize_replicates(scaled, ["treatment_number", "date_of_measurement"], ["PHTD"])
    got = rows(out, "treatment_number", "PHTD", "PHTD_stdev", "number_of_samples")
    assert got[0] == (1, pytest.approx(2.0), pytest.approx(1.0), 3)
    assert got[1] == (2, pytest.approx(1.5), None, 1)
    assert len(got) == 2


def test_scale_missing_column_fails(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    with pytest.raises(ValueError):
        smp.scale_units(df, {"b": 2.0})


def test_time_of_day_text_must_be_a_time(spark):
    df = spark.createDataFrame([("07:05:09",), (None,)], "time_of_measurement string")
    got = sorted(r[0] for r in df.select(smp.time_of_day_us()).collect() if r[0] is not None)
    assert got == [(7 * 3600 + 5 * 60 + 9) * 10**6]
    bad = spark.createDataFrame([("24:00:00",)], "time_of_measurement string")
    with pytest.raises(Exception):
        bad.select(smp.time_of_day_us()).collect()


# Logger lines are made up for the test.
LOGGER_LINES = [
    '"station","T2"',
    '"TIMESTAMP","RECORD","SEVolt_Avg(1)","SEVolt_Avg(2)"',
    '"TS","RN","mV","mV"',
    '"","","Avg","Avg"',
    '"2026-05-14 09:59:00",0,0.5,0.6',
    '"2026-05-14 10:00:00",1,1.5,"NAN"',
    '"2026-05-14 10:01:00",2,2.5,2.6',
]


def _logger(spark, channels=("SEVolt_Avg(1)", "SEVolt_Avg(2)")):
    lines = spark.createDataFrame(
        [("f1", i + 1, l) for i, l in enumerate(LOGGER_LINES)], "source_file string, line_no long, line string"
    )
    return lines


TWO = ("SEVolt_Avg(1)", "SEVolt_Avg(2)")


def test_logger_two_channel_conversion(spark):
    cmap = spark.createDataFrame(
        [("T2", "SEVolt_Avg(1)", 101, 1), ("T2", "SEVolt_Avg(2)", 102, 2)],
        "datalogger string, channel_name string, dataset_id long, row_no long",
    )
    out = ch.convert_one_logger(_logger(spark), cmap, "T2", "2026-05-14 10:00:00", "2026-05-14 10:01:00", TWO)
    assert rows(out) == [
        (T(2026, 5, 14, 10, 0), 101, 1.5), (T(2026, 5, 14, 10, 0), 102, None),
        (T(2026, 5, 14, 10, 1), 101, 2.5), (T(2026, 5, 14, 10, 1), 102, 2.6),
    ]
    with pytest.raises(ValueError, match=r"SEVolt_Avg\(2\)"):
        ch.convert_one_logger(_logger(spark), cmap.where("dataset_id = 101"), "T2", "2026-05-14 10:00:00", "2026-05-14 10:01:00", TWO)


def test_lookups(spark):
    # Dictionary and id rows are made up for the test.
    d = spark.createDataFrame(
        [("rain", None, "first", 1), ("rain", "RAIN", "second", 2), (None, "X", "orphan", 3)],
        "variable_name string, code_query string, description string, row_no long",
    )
    assert rows(lookups.first_non_null(d, "variable_name", ["code_query", "description"])) == [("rain", "RAIN", "first")]
    ids = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 3)], "treatment_number long, own_id string, row_no long")
    samples = spark.createDataFrame([("a",), ("c",), (None,)], "plot_code string")
    out = smp.translate_ids(samples, smp.ids_resolved(ids))
    assert rows(out, "plot_code", "treatment_number") == [("a", 2), ("c", None), (None, None)]


def test_route_to_last_sheet(spark):
    cells = spark.createDataFrame(
        [("w", 2, "A", 4, 1, "text", "rain"), ("w", 5, "B", 4, 3, "text", "rain"), ("w", 3, "C", 4, 1, "text", "rain ")],
        "workbook string, sheet_idx int, sheet string, row int, col int, kind string, value string",
    )
    rules = spark.createDataFrame([(1, 0, "rain", None, "sum", None)],
                                  "valuetype_id long, rule_idx int, variable string, divisor double, aggregation string, problem string")
    assert rows(rule_ops.route_variable(rules, cells)) == [("w", "rain", 5, "B")]


def test_rename_does_not_chain(spark):
    aliases = spark.createDataFrame(
        [("plant_ht", "height_cm", 1), ("plant_ht_old", "plant_ht", 2), (None, "remark", 3)],
        "standard_name string, own_name string, row_no long",
    )
    df = spark.createDataFrame([(1.0, "x")], "height_cm double, remark string")
    assert smp.rename_by_mapping(df, smp.aliases_resolved(aliases)).columns == ["plant_ht", "remark"]


def test_sheet_table_types_and_blank_rows(spark):
    cells = spark.createDataFrame(
        [("w", 1, "S", 4, 1, "text", "sampling_location_number"), ("w", 1, "S", 4, 2, "text", "date_of_measurement"),
         ("w", 1, "S", 4, 3, "text", "soil_temp"),
         ("w", 1, "S", 5, 1, "number", "7"), ("w", 1, "S", 5, 2, "text", "12.07.2024"), ("w", 1, "S", 5, 3, "number", "x"),
         ("w", 1, "S", 6, 2, "date", "2024-07-12"), ("w", 1, "S", 7, 1, "text", "")],
        "workbook string, sheet_idx int, sheet string, row int, col int, kind string, value string",
    )
    out = sheet_table(cells, "S")
    assert rows(out, "_row", "sampling_location_number", "date_of_measurement", "soil_temp") == [
        (5, 7, None, None), (6, None, D(2024, 7, 12), None)
    ]


def test_duplicate_conflicts_treat_nan_as_missing(spark):
    from harvestline.operators.records import duplicate_record_conflicts

    t, la = T(2024, 1, 1), T(2024, 1, 2)
    recs = spark.createDataFrame(
        [(1, t, None, la), (1, t, float("nan"), la), (2, t, 1.0, la), (2, t, 2.0, la), (3, t, 5.0, la)],
        "dataset_id long, time timestamp_ntz, value double, loaded_at timestamp_ntz",
    )
    out = rows(duplicate_record_conflicts(recs), "dataset_id", "n_rows", "n_values", "conflict")
    assert out == [(1, 2, 1, False), (2, 2, 2, True)]


def test_convert_files_quarantines_whole_file(spark):
    lines = _logger(spark)
    cmap = spark.createDataFrame([("T2", "SEVolt_Avg(1)", 101, 1)], "datalogger string, channel_name string, dataset_id long, row_no long")
    records, quarantine = ch.convert_files(lines, cmap)
    assert records.count() == 0
    assert rows(quarantine, "source_file", "reason") == [("f1", "missing_column")]

"""Versioned publication and restartable streams on small made-up tables."""

import datetime as dt
import os

import pytest

from harvestline.operators.records import daily_rollup, latest_per_key
from harvestline.sources import publish as pub
from harvestline.streaming import records as stream_records

T = dt.datetime


def test_latest_completed_version_wins(spark, tmp_path):
    root = str(tmp_path / "pub")
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2,), (3,)], "x long")
    pub.publish(spark, a, root, "t")
    pub.publish(spark, a, root, "other")
    pub.publish(spark, b, root, "t")
    assert sorted(r.x for r in pub.read_latest(spark, root, "t").collect()) == [2, 3]
    assert sorted(r.x for r in pub.read_version(spark, root, "t", 1).collect()) == [1]
    # A version whose write never completed has no _SUCCESS marker.
    os.makedirs(os.path.join(root, "t", "v=000009"))
    assert sorted(r.x for r in pub.read_latest(spark, root, "t").collect()) == [2, 3]
    assert [r.x for r in pub.read_latest(spark, root, "other").collect()] == [1]
    with pytest.raises(Exception):
        pub.read_latest(spark, root, "missing")


def _batch(spark, rows):
    return spark.createDataFrame(rows, stream_records.RECORDS_SCHEMA)


def _land(df, landing, i):
    df.coalesce(1).write.parquet(os.path.join(landing, f"_tmp{i}"))
    src = [f for f in os.listdir(os.path.join(landing, f"_tmp{i}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(landing, f"_tmp{i}", src), os.path.join(landing, f"{i:03d}.parquet"))


# Readings are made up for the test: a correction, a repeat, a late row and NaN.
ARRIVALS = [
    [(1, T(2024, 1, 1, 0), 1.0, T(2024, 1, 1, 1)), (1, T(2024, 1, 1, 1), float("nan"), T(2024, 1, 1, 2))],
    [(1, T(2024, 1, 1, 0), 2.0, T(2024, 1, 2, 0)), (2, T(2024, 1, 2, 0), 5.0, T(2024, 1, 2, 1))],
    [(2, T(2024, 1, 2, 0), 5.0, T(2024, 1, 3, 0)), (1, T(2023, 12, 20), 7.0, T(2024, 1, 3, 1))],
    [(3, T(2024, 1, 3, 0), None, T(2024, 1, 4, 0))],
]


@pytest.mark.parametrize("kind", ["upsert", "daily", "dedup"])
def test_stream_survives_restart(spark, tmp_path, kind):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    start = {"upsert": stream_records.start_upsert, "daily": stream_records.start_daily,
             "dedup": stream_records.start_dedup}[kind]
    for i, rows in enumerate(ARRIVALS):
        _land(_batch(spark, rows), landing, i)
        if i in (1, 3):
            q = start(spark, landing, table, cp)
            q.awaitTermination()
            assert q.exception() is None
    everything = _batch(spark, [r for rows in ARRIVALS for r in rows])
    if kind == "upsert":
        got, want = stream_records.read_store(spark, table), latest_per_key(everything)
    elif kind == "daily":
        got, want = stream_records.read_daily(spark, table), daily_rollup(everything)
    else:
        got = stream_records.read_dedup(spark, table)
        want = everything.groupBy("dataset_id", "time", "value").agg({"loaded_at": "min"})

    def norm(df):
        return sorted(str(tuple(r)) for r in df.collect())

    assert norm(got) == norm(want.select(*got.columns) if kind != "dedup" else want)


# Logger files are made up for the test: two overlapping downloads of one
# logger, one file with a truncated line, and one logger without a map.
LOGGER_FILES = {
    "a1.dat": ['"ENV","L1"', '"TIMESTAMP","RECORD","SEVolt_Avg(1)","SEVolt_Avg(2)"', '"TS","RN","mV","mV"',
               '"","","Avg","Avg"', '"2024-05-01 10:00:00",1,1.5,"NAN"', '"2024-05-01 10:01:00",2,2.5,2.6'],
    "a2.dat": ['"ENV","L1"', '"TIMESTAMP","RECORD","SEVolt_Avg(2)","SEVolt_Avg(1)"', '"TS","RN","mV","mV"',
               '"","","Avg","Avg"', '"2024-05-01 10:01:00",2,2.6,2.5', '"2024-05-01 10:02:00",3,NAN,3.5'],
    "a3.dat": ['"ENV","L1"', '"TIMESTAMP","RECORD","SEVolt_Avg(1)","SEVolt_Avg(2)"', '"TS","RN","mV","mV"',
               '"","","Avg","Avg"', '"2024-05-01 11:00:00",9,9.5,9.6', '"2024-05-01 11:0'],
    "b1.dat": ['"ENV","L2"', '"TIMESTAMP","RECORD","SEVolt_Avg(1)","SEVolt_Avg(2)"', '"TS","RN","mV","mV"',
               '"","","Avg","Avg"', '"2024-05-01 10:00:00",1,7.0,8.0'],
}


def test_logger_stream_survives_restart(spark, tmp_path):
    from harvestline.operators import channels as ch
    from harvestline.streaming import loggers as stream_loggers

    two = ("SEVolt_Avg(1)", "SEVolt_Avg(2)")
    cmap = spark.createDataFrame(
        [("L1", "SEVolt_Avg(1)", 101, 1), ("L1", "SEVolt_Avg(2)", 102, 2), ("L2", "SEVolt_Avg(1)", 201, 3)],
        "datalogger string, channel_name string, dataset_id long, row_no long",
    )
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(landing)
    for i, (name, lines) in enumerate(sorted(LOGGER_FILES.items())):
        with open(os.path.join(landing, name), "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(os.path.join(landing, name), (1_000_000 + i, 1_000_000 + i))
        if i in (1, 3):
            q = stream_loggers.start_ingest(spark, landing, cmap, out, cp, channels=two)
            q.awaitTermination()
            assert q.exception() is None
    got = sorted(str(tuple(r)) for r in stream_loggers.read_records(spark, out).collect())
    rows = [(name, n + 1, line) for name, lines in LOGGER_FILES.items() for n, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    want, _ = ch.convert_files(lines_df, cmap, two)
    assert got == sorted(str(tuple(r)) for r in want.collect())
    assert len(got) == 6
    reasons = sorted(r["reason"] for r in stream_loggers.read_quarantine(spark, out).collect())
    assert reasons == ["field_count", "unmapped_channel"]

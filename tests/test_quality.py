"""Spikes and filled gaps checked on small series."""

from datetime import date, datetime, timedelta
from statistics import median

from harvestline.operators import quality
from harvestline.plans.quality import complete_weather_series, quarantine_spikes
from harvestline.sources import publish as pub
from tests.compare import data_dir

START = datetime(2024, 5, 1)


def test_neighbours_reach_across_blocks_and_days(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 5)
    # Made-up readings: uneven gaps, spikes, a constant series and missing values.
    series = {1: [(i * i * 7 % 11) + (90.0 if i % 13 == 0 else 0.0) for i in range(60)], 2: [4.0] * 9, 3: [1.0, None, 2.0]}
    rows = [(s, START + timedelta(hours=5 * i + 200 * (i > 30)), v) for s, vs in series.items() for i, v in enumerate(vs)]
    want = set()
    for s in series:
        own = [(t, v) for k, t, v in rows if k == s and v is not None]
        for i, (t, v) in enumerate(own):
            near = [x for _, x in own[max(0, i - 12) : i + 13]]
            middle = median(near)
            spread = median(abs(x - middle) for x in near)
            if spread > 0 and abs(v - middle) > 3 * 1.4826 * spread:
                want.add((s, t, v, middle, spread))
    found = quality.spikes(spark.createDataFrame(rows, "dataset_id long, time timestamp_ntz, value double"))
    assert want and {tuple(r) for r in found.collect()} == want


def test_every_reading_is_judged_once_whatever_the_batches(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 400)
    # Made-up readings: a long series with spikes, then short ones.
    rows = [(1, START + timedelta(minutes=i), (i * i * 7 % 11) + (90.0 if i % 17 == 0 else 0.0)) for i in range(3000)]
    rows += [(s, START + timedelta(minutes=i), 50.0 if i == s else i % 3.0) for s in range(2, 40) for i in range(s)]
    readings = spark.createDataFrame(rows, "dataset_id long, time timestamp_ntz, value double")
    want = set()
    for s in range(1, 40):
        own = [(t, v) for k, t, v in rows if k == s]
        for i, (t, v) in enumerate(own):
            near = [x for _, x in own[max(0, i - 12) : i + 13]]
            spread = median(abs(x - median(near)) for x in near)
            if spread > 0 and abs(v - median(near)) > 3 * 1.4826 * spread:
                want.add((s, t, v, median(near), spread))
    for size in ("7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            found = [tuple(r) for r in quality.spikes(readings).collect()]
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert want and sorted(found) == sorted(want)


def test_neighbourhoods_are_not_collected_row_by_row(spark):
    judged = quality.spikes(spark.createDataFrame([(1, START, 1.0)], "dataset_id long, time timestamp_ntz, value double"))
    assert "Window" not in judged._jdf.queryExecution().executedPlan().toString()


def test_cleaned_store_holds_all_other_readings(spark, tmp_path):
    root = data_dir("sf0.001")
    spiked = {(r.dataset_id, r.time) for r in quarantine_spikes(spark, root, str(tmp_path)).collect()}
    cleaned = pub.read_latest(spark, str(tmp_path), "records")
    kept = {(r.dataset_id, r.time) for r in cleaned.select("dataset_id", "time").collect()}
    every = {(r.dataset_id, r.time) for r in spark.read.parquet(f"{root}/records.parquet").select("dataset_id", "time").collect()}
    assert spiked and not spiked & kept and spiked | kept == every
    assert cleaned.where("value IS NULL").count() > 0


def test_gaps_take_the_most_similar_station(spark):
    days = [date(2024, 5, 1) + timedelta(days=i) for i in range(40)]
    wave = [float(i * i % 17) for i in range(40)]
    rows = []
    for variable in ("air_t_mean", "rain_sum"):
        # Station 1 lacks a day. 2 and 3 follow it alike, 4 runs against it, 5 knows too few days, 6 never changes.
        rows += [(variable, 1, d, w) for d, w in zip(days, wave) if d != days[9]]
        rows += [(variable, s, d, 2 * w) for s in (3, 2) for d, w in zip(days, wave)]
        rows += [(variable, 4, d, -w) for d, w in zip(days, wave)]
        rows += [(variable, 5, d, w) for d, w in zip(days[:20], wave)]
        rows += [(variable, 6, d, 1.0) for d in days]
    known = spark.createDataFrame(rows, "variable string, site_id long, date date, value double")
    found = quality.fill_from_similar(known, str(days[0]), str(days[-1]), ["rain_sum"]).collect()
    assert len(found) == 2 * 6 * 40
    got = {(r.variable, r.site_id, r.date): (r.value, r.donor_id) for r in found}
    rest = sum(wave) - wave[9]
    assert got["rain_sum", 1, days[9]][1] == got["air_t_mean", 1, days[9]][1] == 2
    assert abs(got["rain_sum", 1, days[9]][0] - wave[9]) < 1e-9
    assert abs(got["air_t_mean", 1, days[9]][0] - (2 * wave[9] - rest / 39)) < 1e-9
    assert got["rain_sum", 5, days[30]] == (None, None)
    assert got["rain_sum", 2, days[9]] == (2 * wave[9], None)


def test_stations_of_the_tables_are_completed(spark):
    found = complete_weather_series(spark, data_dir("sf0.01"))
    filled, known = found.where("donor_id IS NOT NULL").count(), found.where("donor_id IS NULL AND value IS NOT NULL").count()
    assert filled > 0 and known > 0

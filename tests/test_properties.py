"""Laws the operators must keep on any input (Hypothesis-generated tables)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from harvestline.operators.merge import merge_cells
from harvestline.operators.records import latest_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 4))
vals = st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))


def _table(spark, rows):
    return spark.createDataFrame(rows, "k long, v double, w double")


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@SETTINGS
@given(st.lists(st.tuples(keys, vals, vals), max_size=6), st.lists(st.tuples(keys, vals, vals), max_size=6),
       st.sampled_from(["fill", "overwrite"]))
def test_merging_twice_equals_once(spark, t_rows, i_rows, mode):
    t, i = _table(spark, _unique(t_rows)), _table(spark, _unique(i_rows))
    once = merge_cells(t, i, ["k"], mode)
    twice = merge_cells(once, i, ["k"], mode)
    assert _sorted(once.collect()) == _sorted(twice.collect())


@SETTINGS
@given(st.lists(st.tuples(keys, vals, vals), max_size=6), st.lists(st.tuples(keys, vals, vals), max_size=6))
def test_fill_never_changes_a_filled_cell(spark, t_rows, i_rows):
    t_rows = _unique(t_rows)
    out = merge_cells(_table(spark, t_rows), _table(spark, _unique(i_rows)), ["k"], "fill").collect()
    by_key = {r[0]: r for r in out}
    for k, v, w in t_rows:
        if v is not None:
            assert by_key[k][1] == v
        if w is not None:
            assert by_key[k][2] == w


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), vals, st.integers(0, 3)), max_size=10), st.integers(1, 4))
def test_latest_value_is_order_free_and_idempotent(spark, rows, n):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [(d, base + dt.timedelta(minutes=t), v, base + dt.timedelta(days=l)) for d, t, v, l in rows]
    df = spark.createDataFrame(data, "dataset_id long, time timestamp_ntz, value double, loaded_at timestamp_ntz")
    once = latest_per_key(df)
    split = latest_per_key(latest_per_key(df.limit(len(data) // 2)).unionByName(df))
    again = latest_per_key(once.unionByName(df))
    assert _sorted(once.collect()) == _sorted(split.collect()) == _sorted(again.collect())
    assert _sorted(once.collect()) == _sorted(latest_per_key(df.repartition(n)).collect())


def test_daily_aggregates_ignore_partitioning(spark):
    from harvestline.functions.aggregates import AGGREGATIONS
    from harvestline.operators.observations import aggregate_daily, observations
    from harvestline.sources import tables
    from tests.compare import assert_same_rows, data_dir

    root = data_dir("odd")
    obs = observations(tables.records(spark, root), tables.datasets(spark, root), "2024-06-01", "2024-06-30",
                       valuetype_id=1)
    for name in AGGREGATIONS:
        base = aggregate_daily(obs, name, 10.0).collect()
        assert base, f"no rows for {name}"
        for n in (1, 7):
            shuffled = aggregate_daily(obs.repartition(n, "time"), name, 10.0).collect()
            assert_same_rows(shuffled, base)

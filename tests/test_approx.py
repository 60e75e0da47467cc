"""Approximate overviews stay within their stated error against exact answers."""

import bisect

import pytest

from harvestline.plans import store
from tests.compare import data_dir, duckdb_rows

VALUES = """
SELECT d.valuetype_id, d.site_id, d.level, CAST(r.time AS DATE) AS date, r.value AS v
FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
WHERE r.value IS NOT NULL AND NOT isnan(r.value)
"""


def _rank_ok(sorted_vals, value, target, tol):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value) - 1
    if lo > hi:
        return False
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_series_within_bounds(spark, scale):
    root = data_dir(scale)
    _, exact = duckdb_rows(
        """SELECT CAST(time AS DATE), count(*), count(DISTINCT r.dataset_id), count(DISTINCT d.site_id)
           FROM records r LEFT JOIN datasets d ON r.dataset_id = d.dataset_id GROUP BY 1""",
        root,
    )
    got = {r["date"]: (r["n_rows"], r["n_series"], r["n_sites"]) for r in store.active_series_approx(spark, root).collect()}
    assert set(got) == {e[0] for e in exact}
    for day, n_rows, n_series, n_sites in exact:
        g = got[day]
        assert g[0] == n_rows
        for est, true in ((g[1], n_series), (g[2], n_sites)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_median_rank_within_one_percent(spark, scale):
    root = data_dir(scale)
    _, rows = duckdb_rows(VALUES, root)
    groups = {}
    for vt, site, level, date, v in rows:
        groups.setdefault((vt, site, level, date), []).append(v)
    got = store.daily_median_approx(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["valuetype_id"], r["site_id"], r["level"], r["date"])])
        n = len(vals)
        assert r["n_values"] == n
        assert _rank_ok(vals, r["median_value"], n / 2, max(1, 0.01 * n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deciles_rank_within_half_percent(spark, scale):
    root = data_dir(scale)
    _, rows = duckdb_rows(VALUES, root)
    by_type = {}
    for vt, _, _, _, v in rows:
        by_type.setdefault(vt, []).append(v)
    got = store.valuetype_quantiles_approx(spark, root).collect()
    assert len(got) == 9 * len(by_type)
    for r in got:
        vals = sorted(by_type[r["valuetype_id"]])
        n = len(vals)
        assert r["n_values"] == n
        assert _rank_ok(vals, r["value"], r["q"] * n, max(1, 0.005 * n))

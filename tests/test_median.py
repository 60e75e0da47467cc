"""The two-pass median equals Spark's exact median, for small and huge groups."""

import random

from pyspark.sql import functions as F

from harvestline.operators import quantiles as q
from harvestline.plans import sensor
from tests.compare import assert_same_rows, data_dir, duckdb_rows


def test_two_pass_median_matches_exact(spark):
    rnd = random.Random(7)
    rows = []
    sizes = {0: 0, 1: 1, 2: 2, 3: 7, 4: q.SMALL_GROUP + 1001}
    for g, n in sizes.items():
        level = None if g % 2 else float(g)
        rows += [(g, level, float(rnd.randint(0, 5000)) / 7) for _ in range(n)]
    rows += [(2, None, None), (9, 1.0, None)]
    df = spark.createDataFrame(rows, "g long, level double, value double")
    got = q.exact_median(df, ["g", "level"]).select("g", "level", "median").collect()
    want = df.groupBy("g", "level").agg(F.median("value")).collect()
    assert_same_rows(got, want)


def test_median_rule_matches_sql(spark):
    root = data_dir("sf0.01")
    got = (
        sensor.apply_rules_daily(spark, root, first_day="2024-04-01", last_day="2024-09-30")
        .where("valuetype_id = 11")
        .select("site_id", "level", "date", "time_of_day_us", "value")
    )
    _, want = duckdb_rows(
        """
        SELECT d.site_id, d.level, CAST(r.time AS DATE),
               CAST(floor(sum(epoch_us(r.time) - epoch_us(CAST(CAST(r.time AS DATE) AS TIMESTAMP))) / count(*)) AS BIGINT),
               median(CASE WHEN isnan(r.value) THEN NULL ELSE r.value END)
        FROM records r JOIN datasets d ON r.dataset_id = d.dataset_id
        WHERE d.valuetype_id = 11
          AND r.time >= TIMESTAMP '2024-04-01' AND r.time < TIMESTAMP '2024-10-01'
        GROUP BY ALL
        """,
        root,
    )
    assert_same_rows(got.collect(), want)

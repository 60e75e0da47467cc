"""The command-line runner writes a job's result."""

from harvestline.__main__ import main
from tests.compare import data_dir


def test_runner_writes_result(spark, tmp_path):
    out = str(tmp_path / "rules")
    main(["sensor.extract_rules", data_dir("sf0.001"), "--out", out])
    back = spark.read.parquet(out)
    assert back.columns == ["valuetype_id", "rule_idx", "variable", "divisor", "aggregation", "problem"]
    assert back.count() > 0

"""Run one job from the command line.

    python -m harvestline sensor.daily_fill_slice /data/tables --out /data/results/fill

The job is named as ``<module>.<function>`` of ``harvestline.plans``; it gets
a session and the folder holding the tables. With ``--out`` the result is
written there as Parquet (the folder must not exist yet); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession

from harvestline.config import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m harvestline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. store.daily_rollup")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--local", default="*", help="cores of the local session when no master is set")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"harvestline.plans.{module_name}"), func_name)
    if SparkConf().contains("spark.master"):
        # Launched by spark-submit: keep the cluster's master and settings.
        spark = SparkSession.builder.appName("harvestline").getOrCreate()
    else:
        spark = local_session("harvestline", args.local)
    df = job(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

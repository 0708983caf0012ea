"""Run a clickwise job by name over a folder of Parquet tables.

    python -m clickwise <job> <tables-folder> [--output PATH] [--show N]
    spark-submit --py-files clickwise.zip clickwise/cli.py <job> <tables-folder> ...

The session's ``spark.checkpoint.dir`` must name a shared folder for jobs that write
tables or cut lineage; ``--checkpoint-dir`` sets it when the cluster does not.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwise.plans import (
    click_features, click_log, exploration, feed_ingest, model_runs, resampling, target_rates, training,
)
from clickwise.session import RECOMMENDED_CONF

_MODULES = (target_rates, click_features, click_log, exploration, model_runs, resampling, training, feed_ingest)

# Batch jobs by name: every public function of the plan modules taking (spark, tables-folder).
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn
    for module in _MODULES
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder, when spark.checkpoint.dir is unset")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"clickwise-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

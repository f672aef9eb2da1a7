"""Run one job over a table folder and write its result as Parquet.

    python -m jobcast JOB ROOT OUTPUT [--partitions N]

JOB is a job name from ``jobcast.plans`` (for example ``job_table`` or
``training_sets``); ROOT is the folder holding the input tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobcast.plans import dataset, features, localtime, log, modelling, streams

MODULES = (log, features, localtime, dataset, modelling, streams)


def is_job(obj) -> bool:
    """A job is a public function of (spark, root) returning a DataFrame."""
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    sig = inspect.signature(obj)
    return list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", "DataFrame | None")


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if is_job(job):
            return job
    known = sorted(n for m in MODULES for n, f in vars(m).items() if is_job(f))
    raise SystemExit(f"unknown job: {name}; jobs are: {', '.join(known)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobcast", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--partitions", type=int, default=0, help="repartition the result before writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"jobcast-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.partitions:
        df = df.repartition(args.partitions)
    df.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])

"""Command line: ``python -m churnlake <job> --folder <sources> [options]``.

Runs one job of the lake and writes its result as Parquet (``--output``) or prints the
first rows.  Submit it to a cluster with ``spark-submit`` like any PySpark program.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from churnlake.jobs import JOBS, run
from churnlake.sources.lake import Lake


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="churnlake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--folder", required=True, help="folder holding <table>.parquet for each source table")
    parser.add_argument("--as-of", dest="as_of", help="lifecycle date, yyyy-MM-dd")
    parser.add_argument("--run-date", dest="run_date", help="batch date for batch-scoped jobs")
    parser.add_argument("--lake-root", dest="lake_root", help="where built tables are written")
    parser.add_argument("--database", default="default", help="catalog database for built tables")
    parser.add_argument("--path", help="land only the CSV file at this path")
    parser.add_argument("--file-name", dest="file_name", help="name that gives the dataset of --path, if its own doesn't")
    parser.add_argument("--stored", action="store_true", help="read the star that the lake holds instead of building it")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    return parser.parse_args(argv)


def job_parameters(job: str, args: argparse.Namespace, spark: SparkSession) -> dict:
    """Keyword parameters the job accepts, from the command line."""
    accepted = inspect.signature(JOBS[job]).parameters
    params = {}
    for name in ("as_of", "run_date", "path", "file_name", "stored"):
        if getattr(args, name) and name in accepted:
            params[name] = getattr(args, name)
    if "lake" in accepted and (args.lake_root or args.database != "default"):
        params["lake"] = Lake.for_session(spark, args.lake_root, args.database)
    return params


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"churnlake-{args.job}").getOrCreate()
    result = run(spark, args.job, args.folder, **job_parameters(args.job, args, spark))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run a batch job from the command line.

    spark-submit --py-files trendloom.zip -m trendloom.jobs complete \\
        --input s3://bucket/term_interest/ --store s3://bucket/trendloom-store/

``complete`` rebuilds the panel, trains the production forecaster and rebuilds
the anomaly table; ``simplified`` rebuilds the panel and trains the single
unkeyed forecaster. Both append their step log to the store and print it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trendloom.jobs.pipelines import run_complete_pipeline, run_simplified_pipeline

JOBS = {"complete": run_complete_pipeline, "simplified": run_simplified_pipeline}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trendloom.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="raw interest rows: a Parquet file or folder")
    parser.add_argument("--store", required=True, help="folder of the tables, models and logs")
    parser.add_argument("--since", default="2022-01-01", help="first week kept in the panel")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"trendloom-{args.job}").getOrCreate()
    entries = JOBS[args.job](spark, args.input, args.store, since=args.since)
    entries.show(truncate=False)


if __name__ == "__main__":
    main()

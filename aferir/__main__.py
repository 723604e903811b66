"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files aferir.zip aferir/__main__.py analytics.price_outliers /data /out/outliers
    python -m aferir cleaning.clean_prices /data /out/clean --strict

The job is ``<module>.<function>`` of ``aferir.plans`` (or ``streaming.<function>``);
it reads the survey tables from ``data_dir`` as ``<name>.parquet``. Output folders
of jobs that write, and checkpoints, go under ``spark.checkpoint.dir``, which
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    package = "aferir.streaming" if module == "streaming" else "aferir.plans"
    target = importlib.import_module(f"{package}.{'jobs' if module == 'streaming' else module}")
    return getattr(target, name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aferir", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. analytics.price_outliers")
    parser.add_argument("data_dir", help="folder holding the survey tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--strict", action="store_true", help="strict parsing (cleaning jobs)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"aferir {args.job}").getOrCreate()
    run = resolve(args.job)
    result = run(spark, args.data_dir, strict=True) if args.strict else run(spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

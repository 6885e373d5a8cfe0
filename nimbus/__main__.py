"""Run one job of the library over a data folder and store its result.

    spark-submit --py-files nimbus.zip nimbus/__main__.py plans.history:daily_mean_temp_job /data/weather /out/daily_mean_temp

or, in local mode, ``python -m nimbus <module>:<function> <data_dir> <output_uri>``. The job is any
function of ``(spark, data_dir)`` in the package; its result is written as Parquet to ``output_uri``.
"""

from __future__ import annotations

import argparse
import importlib

from nimbus.session import build


def resolve(target: str):
    module_name, _, function_name = target.partition(":")
    if not function_name:
        raise SystemExit("name the job as <module>:<function>, e.g. plans.history:daily_mean_temp_job")
    module = importlib.import_module(f"nimbus.{module_name}")
    return getattr(module, function_name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="nimbus", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function>, relative to the nimbus package")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it on a cluster")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = build(args.master)
    resolve(args.job)(spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

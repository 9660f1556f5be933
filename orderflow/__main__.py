"""Run one job and write its result.

    python -m orderflow lifecycle.run_lifecycle /data/orders /data/out/completed \\
        --clock "2024-10-05 15:04:05" --format parquet

The job is ``<module>.<function>`` from :mod:`orderflow.plans`; it reads the
tables in the given folder.  Jobs that accept a ``clock`` get ``--clock``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from orderflow.session import configure_session

MODULES = ("lifecycle", "feed", "reports", "assembly", "status", "channels", "streams")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. lifecycle.run_lifecycle")
    parser.add_argument("folder", help="folder holding the order tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--clock", default=None, help="time stamped on appended history entries")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    if module_name not in MODULES or not function_name:
        parser.error(f"job must be <module>.<function> with module in {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"orderflow.plans.{module_name}"), function_name)

    spark = configure_session(SparkSession.builder.appName(f"orderflow {args.job}").getOrCreate())
    kwargs = {"clock": args.clock} if "clock" in inspect.signature(job).parameters and args.clock else {}
    job(spark, args.folder, **kwargs).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()

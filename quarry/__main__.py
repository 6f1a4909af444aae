"""Command line: list the reports or run one over a folder of tables.

    python -m quarry list
    python -m quarry run rental.city_category_time /data/tables --out /data/out/city_time --format parquet
    python -m quarry run census.sex_counts /data/tables            # prints the first rows

A report ``module.name`` is the job ``quarry.plans.<module>.run_<name>``, which reads the
tables ``<folder>/<table>.parquet`` it needs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from quarry.session import local_session

MODULES = ["census", "dormitory", "readings", "rental", "rental_planning", "reviews", "salaries"]


def reports() -> dict[str, tuple[object, str]]:
    """Every report job with the first line of its description."""
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(f"quarry.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if name.startswith("run_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]:
                doc = inspect.getdoc(fn) or inspect.getdoc(getattr(module, name[4:], None)) or ""
                found[f"{module_name}.{name[4:]}"] = (fn, doc.split("\n")[0])
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    run = sub.add_parser("run", help="run one report over a folder of tables")
    run.add_argument("report")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:36s} {available[name][1]}")
        return
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'python -m quarry list'")
    if args.master and args.master.startswith("local[") and args.master.endswith("]"):
        spark = local_session(args.master[len("local["):-1])
    else:
        from pyspark.sql import SparkSession
        builder = SparkSession.builder
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = available[args.report][0](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from quarry.sources.files import write_csv
            write_csv(result, args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

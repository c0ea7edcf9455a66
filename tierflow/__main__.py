"""Command line: ``spark-submit -m tierflow <command> ...`` or ``python -m tierflow <command> ...``.

Commands:

* ``refresh`` -- raw files to serving: bronze, silver, gold, checks, alerts, publish;
* ``report NAME`` -- run one named job over a landing root and write its result;
* ``list`` -- print the names ``report`` accepts.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from .plans import gold, incremental, raw, refresh, reports, serving, silver

PLAN_MODULES = [silver, gold, reports, raw, serving, incremental]


def named_jobs() -> dict:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tierflow", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="raw files to serving")
    r.add_argument("--landing", required=True, help="root of the CSV sale drops")
    r.add_argument("--products", required=True, help="catalog JSON array file")
    r.add_argument("--stores", required=True, help="store list CSV (file or folder)")
    r.add_argument("--out", required=True, help="root of the layer tables")
    r.add_argument("--run-ts", required=True, help="run time, UTC, e.g. 2026-01-02T03:00:00")
    r.add_argument("--as-of", required=True, help="date the freshness gate checks the day before")
    r.add_argument("--batch-id", default="batch-0001")
    r.add_argument("--serving", default=None, help="root of the serving tables; omit to skip publishing")
    j = sub.add_parser("report", help="run one named job and write its result")
    j.add_argument("name")
    j.add_argument("--root", required=True, help="folder of the landed feed tables")
    j.add_argument("--out", required=True, help="where to write the result")
    j.add_argument("--format", default="parquet")
    sub.add_parser("list", help="names accepted by report")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(named_jobs())))
        return 0
    spark = spark or SparkSession.builder.appName("tierflow").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        result = refresh.refresh_from_files(
            spark,
            args.landing,
            args.products,
            args.stores,
            args.out,
            args.run_ts,
            args.as_of,
            batch_id=args.batch_id,
            serving_root=args.serving,
        )
        print(json.dumps({"stages": result.stages, "tables": result.tables, "alerts": result.alerts}))
        return 0
    jobs = named_jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see 'tierflow list'", file=sys.stderr)
        return 2
    jobs[args.name](spark, args.root).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: list the jobs, or run one over a folder of exported tables.

    python -m marketlake list
    python -m marketlake run top_categories /data/marketplace --show 10
    python -m marketlake run orders_obt /data/marketplace --out /lake/exports/obt --format parquet
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("mart", "analytics", "checks", "changes", "silver", "graph", "lake", "streams", "models", "sales")


def jobs() -> dict:
    """Every public job of the plans modules: functions taking ``(spark, root)``."""
    out = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"marketlake.plans.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not fn_name.startswith("_") and params[:2] == ["spark", "root"]:
                out[fn_name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet exports")
    run.add_argument("--out", help="save the result here (a new folder)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    from marketlake.session import DEFAULT_CONF, ensure_checkpoint_dir
    from marketlake.sources.files import result_export
    builder = SparkSession.builder.appName(f"marketlake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    df = registry[args.job](spark, args.root)
    if args.out:
        result_export(df, args.out, args.format)
        print(f"saved {args.job} to {args.out}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

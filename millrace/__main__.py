"""Run one job from the command line.

    python -m millrace kpi.member_buy_rate /data/shop --show 20
    python -m millrace words.word_count /data/shop --out /data/out/word-counts

The job is named as ``<module>.<function>`` under ``millrace.plans``; it receives a
session and the folder holding the shop's tables. With ``--out`` the result is
written as Parquet to a new folder; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from millrace.session import build_session


def resolve(name: str):
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"millrace.plans.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise SystemExit(f"no job {function_name!r} in millrace.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millrace", description="Run one millrace job.")
    parser.add_argument("job", help="<module>.<function>, e.g. kpi.member_buy_rate")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

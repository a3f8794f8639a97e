"""Command line: run one job and write its result as Parquet.

    python -m mdlake.plans build_relationships --tables /data/vault --out /data/out/edges
    python -m mdlake.plans sync_folder --vault /vaults/main --notes /data/vault --out /data/out/notes
    python -m mdlake.plans text_query_search --tables /data/vault --set texts='["green tea"]' --out /data/out/found

``--set`` gives a job's own parameters, as JSON or as plain text. ``--tables`` is a folder of ``<table>.parquet`` files; jobs that store state
also write table versions below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import json

from mdlake.config import build_session
from mdlake.plans import jobs


def _job_names():
    return sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_")
                  and f.__module__ == jobs.__name__)


def _parameter(given: str) -> tuple[str, object]:
    name, equals, value = given.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{given!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m mdlake.plans", description="Run one mdlake job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--tables", help="folder of <table>.parquet files")
    parser.add_argument("--vault", help="vault folder (sync_folder)")
    parser.add_argument("--notes", help="folder holding the current notes.parquet (sync_folder)")
    parser.add_argument("--run-ts", help="run time stamped on written rows, e.g. 2026-01-01 00:00:00")
    parser.add_argument("--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job)
    kwargs = dict(args.set)
    unknown = sorted(set(kwargs) - set(list(inspect.signature(fn).parameters)[2:]))
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    spark = build_session(f"mdlake-{args.job}", master=args.master)
    if args.run_ts and "run_ts" in inspect.signature(fn).parameters:
        kwargs["run_ts"] = args.run_ts
    if args.job == "sync_folder":
        df = fn(spark, args.vault, args.notes, **kwargs)
    else:
        df = fn(spark, args.tables, **kwargs)
    df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

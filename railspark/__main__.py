"""Run one job from the command line.

    python -m railspark station_punctuality /data/landed --show 20
    python -m railspark daily_punctuality /data/landed --out /data/reports/daily
    python -m railspark build_warehouse /data/landed
    python -m railspark --list

The job reads the landed tables in the given folder.  ``--out`` writes the
result as Parquet (replacing that folder); otherwise the first rows are shown.
Keyword parameters are passed as ``--param name=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from railspark import jobs
from railspark.session import local_session


def job_names() -> list[str]:
    """Public jobs: functions of (spark, data_dir, ...) defined in railspark.jobs."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        if list(sig.parameters)[:2] == ["spark", "data_dir"] and fn.__doc__ and returns_frame:
            names.append(name)
    return sorted(names)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False, "none": None}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m railspark", description="Run one railspark job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--master", default="*", help="local cores when no cluster session exists")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:32s} {getattr(jobs, name).__doc__.strip().splitlines()[0]}")
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and the data folder")
    params = dict(p.split("=", 1) for p in args.param)
    spark = local_session("railspark-cli", cores=args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a data folder and print or save its result.

    python -m kestrel list
    python -m kestrel JOB DATA_DIR [--master local[8]] [--out PATH] [--rows 20]

Jobs are the ``*_job`` functions of the plan and streaming modules, named
without the suffix.  ``--out`` writes the result as parquet; otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from kestrel.plans import bias_model, census, circles, follows, job_outputs, landing, ratings, taste
from kestrel.session import build_session
from kestrel.streaming import feeds, words

MODULES = [ratings, taste, bias_model, census, job_outputs, landing, follows, circles, words, feeds]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; try 'list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

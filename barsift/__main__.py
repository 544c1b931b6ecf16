"""Command line: run the ranking job over files, or show any job over a data folder.

    python -m barsift job --prices PATH --assets PATH --out DIR [--prices-format csv|plain-csv]
                          [--assets-format json] [--as-of 2020-04-01] [--max-volatility 4]
                          [--max-pe 25] [--top 5] [--master local[4]]
    python -m barsift show JOB --data DIR [--rows 20]

``show`` accepts the name of any job in ``barsift.plans`` that takes (spark, data folder).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from barsift.session import build_session

PLAN_MODULES = ["ingest", "indicators", "screening", "backtest", "reports", "checks", "dates", "job", "market"]


def find_job(name: str):
    for mod in PLAN_MODULES:
        module = importlib.import_module(f"barsift.plans.{mod}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barsift")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="read prices and records, rank, write the report")
    job.add_argument("--prices", required=True)
    job.add_argument("--assets", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--prices-format", choices=["parquet", "csv", "plain-csv"], default="parquet")
    job.add_argument("--assets-format", choices=["parquet", "json"], default="parquet")
    job.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date(2020, 4, 1))
    job.add_argument("--max-volatility", type=float, default=4.0)
    job.add_argument("--max-pe", type=float, default=25.0)
    job.add_argument("--top", type=int, default=5)
    show = sub.add_parser("show", help="print the first rows of a job over a data folder")
    show.add_argument("name")
    show.add_argument("--data", required=True)
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "job":
        from barsift.plans.job import ranking_job_from_paths

        ranking = ranking_job_from_paths(
            spark, args.prices, args.assets, args.out, prices_format=args.prices_format,
            assets_format=args.assets_format, as_of=args.as_of, max_volatility=args.max_volatility,
            max_pe=args.max_pe, k=args.top,
        )
        ranking.show(truncate=False)
    else:
        find_job(args.name)(spark, args.data).show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""Command line: ``python -m strata <job> <raw_dir> [--warehouse DIR] [--as-of TS] [--master URL] [--show N]``.

Jobs: refresh (extract lines to published star schema), refresh-csv (the same from a folder of CSV
files), load-bronze, load-silver, checks (standard quality checks), or the name of any report in
``strata.plans.reports``. These work on what was published and take no folder: check-published,
publish-reports and restore (take back the last refresh).
"""

from __future__ import annotations

import argparse

from . import AS_OF
from .plans import bronze, checks, published, reports, warehouse
from .session import build_session
from .sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--warehouse", help="root folder of the published tables")
    parser.add_argument("--as-of", default=AS_OF, help="load time, yyyy-MM-dd HH:mm:ss")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--show", type=int, default=50, help="rows of the result to print")
    args = parser.parse_args(argv)

    if args.raw_dir is None and args.job not in ("check-published", "publish-reports", "restore"):
        parser.error(f"{args.job} needs the folder of its input")
    conf = {"spark.strata.warehouse.dir": args.warehouse} if args.warehouse else {}
    spark = build_session(args.master or "local[*]", **conf)
    store = TableStore(spark)
    jobs = {
        "refresh": lambda: warehouse.refresh_warehouse(spark, args.raw_dir, args.as_of, store=store),
        "refresh-csv": lambda: warehouse.refresh_from_csv_folder(spark, args.raw_dir, args.as_of, store=store),
        "check-published": lambda: published.check_published_warehouse(spark, store),
        "publish-reports": lambda: published.publish_sales_reports(spark, store),
        "restore": lambda: warehouse.restore_previous_refresh(spark, store),
        "load-bronze": lambda: bronze.load_bronze(spark, args.raw_dir, store=store),
        "load-silver": lambda: warehouse.load_silver(spark, args.raw_dir, args.as_of, store=store),
        "checks": lambda: checks.quality_check_suite(spark, args.raw_dir, store=store),
    }
    if args.job in jobs:
        result = jobs[args.job]()
    elif hasattr(reports, args.job) and not args.job.startswith("_"):
        result = getattr(reports, args.job)(spark, args.raw_dir, args.as_of)
    else:
        parser.error(f"unknown job {args.job!r}")
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

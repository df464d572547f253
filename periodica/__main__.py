"""Command line: run one job over a folder of landing-zone tables.

    python -m periodica report_best_year --tables /data/landing_tables
    python -m periodica refresh_reports --tables /data/landing_tables --out /data/out/best_year
    python -m periodica refresh_reports --landing-folder s3://bucket --out-root /data/analytics --run-date 2026-03-12
    python -m periodica --list

Without ``--out`` the first rows are printed; with it the result is written as
Parquet.  Jobs that write tables and reports put them under the session's
``spark.checkpoint.dir`` (pass ``--checkpoint-dir`` to set it).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from periodica import runs
from periodica.plans.refresh import RefreshTargets, refresh_reports
from periodica.session import build_session
from periodica.sources.files import landing_folder


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="periodica", description="Run a periodica job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--landing-folder", help="for refresh_reports: a folder of raw landed files instead of tables")
    parser.add_argument("--out-root", help="with --landing-folder: where tables and reports go")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="with --landing-folder: the reports' date")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}{'  ' + doc if doc else ''}")
        return
    if args.landing_folder and (args.job != "refresh_reports" or not args.out_root or not args.run_date):
        parser.error("--landing-folder goes with refresh_reports, --out-root and --run-date")
    if not args.tables and not args.landing_folder:
        parser.error("--tables is required")
    extra = {"spark.ui.showConsoleProgress": "false"}
    if args.checkpoint_dir:
        extra["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(args.master, "periodica-" + args.job, extra)
    if args.landing_folder:
        targets = RefreshTargets(f"{args.out_root}/processed", f"{args.out_root}/reports")
        result = refresh_reports(spark, landing_folder(spark, args.landing_folder), targets, args.run_date)
    else:
        result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

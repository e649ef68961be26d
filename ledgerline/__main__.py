"""Command line: ``python -m ledgerline <command> --tables <folder> ...``.

Commands:
  execute-sql   run a SQL template with key=value variables, write CSV
  summary       order summary for a closed range, as labelled CSV
  monthly       monthly company sales, CSV named after the range
  pivot         company by month pivot CSV
  run-job       run the whole-days summary as a recorded job, print its id
  download-job  save a completed job's stored result as a file
  reload        validate and reload the model tables into a new version

A failure prints the error and exits with status 1; nothing reports success
after an error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
        return p

    p = command("execute-sql", "run a SQL template, write CSV")
    p.add_argument("--sql", required=True)
    p.add_argument("--variables", help="file of key=value lines")
    p.add_argument("--output", required=True)
    for name in ("summary", "pivot"):
        p = command(name, f"{name} export")
        p.add_argument("--start", required=True)
        p.add_argument("--end", required=True)
        p.add_argument("--output", required=True)
    p = command("monthly", "monthly company sales export")
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--output-dir", required=True)
    p = command("run-job", "run the whole-days summary as a job")
    p.add_argument("--store", required=True, help="folder for the ledger and results")
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p = command("download-job", "save a completed job's result")
    p.add_argument("--store", required=True)
    p.add_argument("--job-id", required=True, type=int)
    p.add_argument("--output", required=True)
    p = command("reload", "validate and reload the model tables")
    p.add_argument("--target", required=True)
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> str:
    from ledgerline.functions.periods import as_date
    from ledgerline.operators.ledger import LedgerStore
    from ledgerline.plans import exports, integrity, jobs, templates
    from ledgerline.sources.tables import Tables

    t = Tables(spark, args.tables)
    if args.command == "execute-sql":
        with open(args.sql, encoding="utf-8") as handle:
            sql = handle.read()
        params = {}
        if args.variables:
            with open(args.variables, encoding="utf-8") as handle:
                params = templates.parse_parameters(handle.read().splitlines())
        return templates.export_template_csv(t, sql, params, args.output)
    if args.command == "summary":
        return exports.export_order_summary(t, args.output, as_date(args.start), as_date(args.end))
    if args.command == "pivot":
        return exports.export_pivot(t, args.output, as_date(args.start), as_date(args.end))
    if args.command == "monthly":
        return exports.export_monthly_sales(t, args.output_dir, as_date(args.start), as_date(args.end))
    if args.command == "run-job":
        store = LedgerStore(spark, f"{args.store}/ledger")
        outcome = jobs.run_summary_job(t, store, f"{args.store}/results", as_date(args.start), as_date(args.end))
        return f"job {outcome.job_id} {outcome.status}" + (f": {outcome.error}" if outcome.error else "")
    if args.command == "download-job":
        store = LedgerStore(spark, f"{args.store}/ledger")
        return jobs.download_job_result(jobs.ledger(t, store), args.job_id, args.output)
    if args.command == "reload":
        integrity.reload_dataset(t, args.target)
        return f"{args.target} holds the new tables"
    raise ValueError(f"unknown command {args.command}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName("ledgerline").getOrCreate()
    try:
        print(run(args, spark))
    except Exception as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

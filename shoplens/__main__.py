"""Command line: load the CSV exports, run the monthly job or one report, or export it with labels.

    python -m shoplens tables --registry shops.csv --sales /deliveries --promotions promotions.csv --out /tables
    python -m shoplens monthly --data /tables --out /reports/2024-01
    python -m shoplens query top_shops --data /tables --out /reports/top_shops [--format csv]
    python -m shoplens export --out /reports/2024-01 --to /exports/2024-01
    python -m shoplens daily --sales /deliveries/2024-01-09 --data /tables --out /sales --run 2024-01-09
    python -m shoplens stream turnover --landing /landing --data /tables --out /turnover --checkpoint /state [--once]

``--data`` is a folder with the Parquet inputs (shop_registry, shop_sales,
promotions, sales_file_lines); ``tables`` makes it from the CSV exports.  On a cluster, pass the
cluster's master (or submit a small driver script that calls ``main``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans import queries
from shoplens.plans.ingest import ingest_exports, load_deliveries
from shoplens.plans.reports import export_labelled_csv, run_monthly_reports
from shoplens.session import build_session
from shoplens.sources.csv_files import arrivals, read_export_lines, read_sales_file_lines
from shoplens.sources.tables import Tables
from shoplens.streaming import deliveries


STREAMS = {
    "turnover": lambda lines, registry, out, checkpoint, once: deliveries.start_daily_turnover(
        lines, registry, out, checkpoint, available_now=once),
    "alerts": lambda lines, registry, out, checkpoint, once: deliveries.start_anomaly_alerts(
        lines, registry, out, checkpoint, available_now=once),
    "sales": lambda lines, registry, out, checkpoint, once: deliveries.start_delivery_upsert(
        lines, out, checkpoint, available_now=once),
}


def report_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    monthly = sub.add_parser("monthly", help="compute and write every monthly report dataset")
    monthly.add_argument("--data", required=True)
    monthly.add_argument("--out", required=True)
    monthly.add_argument("--threshold", type=float, default=10000.0)
    monthly.add_argument("--n", type=int, default=10)
    tables = sub.add_parser("tables", help="read the CSV exports into the tables that reports start from")
    for name in ("registry", "sales", "promotions", "out"):
        tables.add_argument(f"--{name}", required=True)
    query = sub.add_parser("query", help="compute one report and write it")
    query.add_argument("name", choices=report_names())
    query.add_argument("--data", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    export = sub.add_parser("export", help="copy the monthly datasets to CSV with the readers' labels")
    export.add_argument("--out", required=True)
    export.add_argument("--to", required=True)
    daily = sub.add_parser("daily", help="load newly landed sales files and renew the daily turnover they touch")
    for name in ("sales", "data", "out", "run"):
        daily.add_argument(f"--{name}", required=True)
    stream = sub.add_parser("stream", help="keep a table up to date from Parquet deliveries as they land")
    stream.add_argument("job", choices=sorted(STREAMS))
    for name in ("landing", "data", "out", "checkpoint"):
        stream.add_argument(f"--{name}", required=True)
    stream.add_argument("--once", action="store_true", help="take what has landed and stop")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "monthly":
        listing = run_monthly_reports(Tables(spark, args.data), args.out, args.threshold, args.n)
        listing.show(truncate=False)
    elif args.command == "tables":
        sales_lines = read_sales_file_lines(spark, args.sales)
        ingest_exports(read_export_lines(spark, args.registry), sales_lines, read_export_lines(spark, args.promotions),
                       args.out, arrivals(sales_lines))
    elif args.command == "daily":
        load_deliveries(read_sales_file_lines(spark, args.sales), Tables(spark, args.data).registry, args.out, args.run)
    elif args.command == "stream":
        job = STREAMS[args.job](deliveries.delivery_stream(spark, args.landing), Tables(spark, args.data).registry,
                                args.out, args.checkpoint, args.once)
        job.awaitTermination()
    elif args.command == "query":
        df = getattr(queries, args.name)(spark, args.data)
        writer = df.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("dateFormat", "yyyy-MM-dd")
        writer.save(args.out)
    else:
        for path in export_labelled_csv(spark, args.out, args.to):
            print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the layer jobs against a landing folder and a warehouse root.

    spark-submit -m campusflow --warehouse s3://bucket/lake all --landing s3://bucket/landing
    python -m campusflow --warehouse /data/lake gold --family perf
    python -m campusflow --warehouse /data/lake export --list perf --out /data/exports
    python -m campusflow report perf_student_dashboard --landing /data/landing --out /data/out

The landing folder holds one ``<entity>_raw.parquet`` table per entity or, with ``--csv``,
the delivered files ``<entity>/<load day>/<entity>_raw_<number>.csv``. One status row per
table is printed; data goes from executors to storage.
"""

from __future__ import annotations

import argparse

from campusflow.plans import layers, queries
from campusflow.session import get_session
from campusflow.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="campusflow", description=__doc__.split("\n\n")[0])
    p.add_argument("--warehouse", help="root folder of the layered tables")
    p.add_argument("--prefix", default="", help="prefix of the catalog namespaces")
    p.add_argument("--master", default=None, help="Spark master (leave unset under spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("bronze", help="copy the raw inputs into bronze")
    b.add_argument("--landing", required=True)
    b.add_argument("--strict", action="store_true", help="fail before writing if an input is missing")
    b.add_argument("--csv", action="store_true", help="the folder holds delivered CSV files")
    sub.add_parser("silver", help="clean bronze and insert new keys into silver")
    r = sub.add_parser("replay", help="apply pending weekly loads to silver in batch order")
    r.add_argument("--landing", required=True)
    r.add_argument("--max-batches", type=int, default=None)
    g = sub.add_parser("gold", help="build one gold family")
    g.add_argument("--family", choices=sorted(layers.GOLD_LAYERS), required=True)
    e = sub.add_parser("export", help="export a list of gold tables as CSV files")
    e.add_argument("--list", choices=["perf", "dashboard"], required=True)
    e.add_argument("--out", required=True)
    a = sub.add_parser("all", help="bronze, silver and gold in one run")
    a.add_argument("--landing", required=True)
    a.add_argument("--csv", action="store_true", help="the folder holds delivered CSV files")
    a.add_argument("--family", action="append", choices=sorted(layers.GOLD_LAYERS), help="gold families to build (default: core)")
    q = sub.add_parser("report", help="run one job over the landing folder and store its rows")
    q.add_argument("name")
    q.add_argument("--landing", required=True)
    q.add_argument("--out", required=True, help="new folder for the Parquet result")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = get_session(args.master)
    if args.command == "report":
        getattr(queries, args.name)(spark, args.landing).write.mode("errorifexists").parquet(args.out)
        return
    if not args.warehouse:
        raise SystemExit("--warehouse is required for layer jobs")
    wh = Warehouse(spark, args.warehouse, args.prefix)
    if args.command == "bronze" and args.csv:
        layers.bronze_load_delivered(spark, wh, args.landing, strict=args.strict).show(truncate=False)
    elif args.command == "bronze":
        layers.bronze_load(spark, wh, layers.entity_inputs(args.landing), strict=args.strict).show(truncate=False)
    elif args.command == "silver":
        layers.silver_load(spark, wh).show(truncate=False)
    elif args.command == "replay":
        raws = {e.name: queries.read_raw(spark, args.landing, e) for e in queries.ENTITIES}
        log = layers.replay_loads(spark, wh, raws, args.max_batches)
        log.groupBy("entity").agg({"batch_id": "max", "inserted": "sum"}).show()
    elif args.command == "gold":
        layers.build_family(spark, wh, args.family).show(truncate=False)
    elif args.command == "export":
        entries = layers.PERF_EXPORT if args.list == "perf" else layers.DASHBOARD_EXPORT
        layers.export_tables(spark, wh, entries, args.out).show(truncate=False)
    elif args.command == "all":
        load = layers.csv_load(spark, wh, args.landing) if args.csv else layers.parquet_load(spark, wh, layers.entity_inputs(args.landing))
        layers.run_layers(spark, wh, load, args.family or ["core"]).show(100, truncate=False)


if __name__ == "__main__":
    main()

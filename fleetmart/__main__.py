"""Command line for scheduled runs (``python -m fleetmart``, or this file given to ``spark-submit``).

    python -m fleetmart --sources /data/airline --root /shared/etl/2025-12-31 [--validate]
                        [--from-phase transform] [--warehouse /shared/warehouse]

Runs the ETL phases in order (extract, optional validate, transform, audit,
load) and prints one line per warehouse table.  ``--from-phase`` resumes a
run that stopped, reusing what the earlier phases staged under ``--root``.
"""

from __future__ import annotations

import argparse

from fleetmart.plans.etl import PHASES, RunLayout, run_etl
from fleetmart.session import build_session
from fleetmart.sources.warehouse_target import ParquetTarget


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetmart", description="Build the airline operations warehouse.")
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet source tables")
    parser.add_argument("--root", required=True, help="shared folder for this run's staged tables")
    parser.add_argument("--validate", action="store_true", help="apply the business rules before transforming")
    parser.add_argument("--from-phase", choices=PHASES, default="extract", help="resume from this phase")
    parser.add_argument("--warehouse", help="Parquet warehouse folder (default: <root>/warehouse)")
    args = parser.parse_args(argv)

    spark = build_session(app_name="fleetmart-etl")
    target = ParquetTarget(args.warehouse) if args.warehouse else None
    result = run_etl(spark, args.sources, RunLayout(args.root), args.validate, target, args.from_phase)
    for row in result.collect():
        print(f"{row['table_name']}\t{row['rows']}\tloaded={row['loaded']}")


if __name__ == "__main__":
    main()

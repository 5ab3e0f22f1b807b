"""Command line: run the warehouse ETL or any job on a data folder.

    python -m listening_warehouse etl DATA_DIR            reset, load, build, count and report
    python -m listening_warehouse run JOB DATA_DIR [-n N] run one job and show N result rows
    python -m listening_warehouse list                    the job names

DATA_DIR holds one Parquet dataset per input table. Written tables go under the session's
``spark.checkpoint.dir`` (a temporary folder on a local master).

A warehouse that stays between commands, loaded from folders of JSON files:

    python -m listening_warehouse reset WAREHOUSE                        empty its seven tables
    python -m listening_warehouse load WAREHOUSE EVENTS SONGS MAPPING    stage both folders, build the star
    python -m listening_warehouse report WAREHOUSE                       row counts, top artists and hours
    python -m listening_warehouse sql WAREHOUSE "SELECT ..."             query the tables by name
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m listening_warehouse", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the cluster's")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="reset, stage raw events and songs, build the star, count and report")
    etl.add_argument("data_dir")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir")
    run.add_argument("-n", "--rows", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    for command, more, about in (
            ("reset", [], "empty the seven tables of a warehouse folder"),
            ("load", ["events", "songs", "mapping"], "load folders of JSON files and build the star"),
            ("report", [], "row counts, top artists and top hours"), ("sql", ["statement"], "query the tables by name")):
        lasting = sub.add_parser(command, help=about)
        for name in ["warehouse", *more]:
            lasting.add_argument(name)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from .plans import warehouse
    from .plans.tables import Warehouse
    from .session import build_session, new_work_dir
    from .sources import tables

    spark = build_session(master=args.master)
    if args.command == "etl":
        wh = Warehouse(spark, new_work_dir(spark, "etl"))
        print(f"warehouse: {wh.root}")
        warehouse.run_etl(wh, tables.read(spark, args.data_dir, "event_log_lines"),
                          tables.read(spark, args.data_dir, "event_json_paths"),
                          tables.read(spark, args.data_dir, "song_files"), show=True)
    elif args.command != "run":
        wh = Warehouse(spark, args.warehouse)
        if args.command == "reset":
            wh.reset()
        elif args.command == "load":
            warehouse.load_json_folders(wh, args.events, args.songs, args.mapping)
        else:
            wh.register()
            (warehouse.summary(spark) if args.command == "report" else spark.sql(args.statement)).show(1000, truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

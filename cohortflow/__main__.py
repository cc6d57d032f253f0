"""Run one query from the command line.

    spark-submit --py-files cohortflow.zip -m cohortflow seed_required_seminars /data/seminars --output /out/seeded

Reads the input tables from the given folder (``<table>.parquet`` each), runs
the query with the current cycle's parameters and writes the result as Parquet
to ``--output``, or prints a sample when no output is given.

With ``--store`` it runs the job of that name on the tables kept in that folder
and prints how many rows it wrote. The next run goes on from there:

    python -m cohortflow seed_required_seminars /data/seminars --store /data/state --as-of 2026-01-20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from cohortflow.plans import jobs, queries
from cohortflow.plans.config import HOLD_CUTOFF, NOTICE_STAGE_STARTS
from cohortflow.plans.queries import COHORT_INPUTS
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.tables import load_table, load_tables, table_path


def available() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def store_jobs(
    store: SnapshotStore, location: str, as_of: dt.datetime, cutoff: dt.datetime
) -> dict[str, Callable[[], jobs.JobResult]]:
    """The jobs that change the tables of ``store``; what they only read comes from ``location``."""
    table = lambda name: load_table(store.spark, location, name)
    cohort = lambda: load_tables(store.spark, location, COHORT_INPUTS)
    return {
        "seed_required_seminars": lambda: jobs.seed_required_seminars(store, cohort(), as_of),
        "apply_result_updates": lambda: jobs.apply_result_updates(store, table("result_updates")),
        "release_seminar_holds": lambda: jobs.release_seminar_holds(store),
        "place_seminar_holds": lambda: jobs.place_seminar_holds(store, as_of, cutoff),
        "render_seminar_notices": lambda: jobs.render_seminar_notices(
            store, table("people"), table("templates"), NOTICE_STAGE_STARTS, as_of
        ),
        "seminar_cycle": lambda: jobs.seminar_cycle(store, cohort(), table("result_updates"), as_of, cutoff),
    }


def run_on_store(spark: SparkSession, job: str, location: str, root: str, as_of: dt.datetime, cutoff: dt.datetime) -> dict[str, int]:
    """Run ``job`` on the store under ``root`` and return its row counts.

    A store without appointments or holds starts with those of ``location``.
    """
    location, root = (p if "://" in p else os.path.abspath(p) for p in (location, root))
    store = SnapshotStore(spark, root)
    found = store_jobs(store, location, as_of, cutoff)
    if job not in found:
        raise ValueError(f"{job} changes no tables; with a store, run one of {', '.join(found)}")
    store.attach({t: table_path(location, t) for t in ("appointments", "holds") if not store.has(t)}, publish=False)
    return found[job]().counts


def main(argv: list[str] | None = None) -> None:
    runners = available()
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(runners))
    parser.add_argument("location", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--store", help="run the job on the tables kept in this folder, and keep what it changes")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="run time of a job on a store (default: now)")
    parser.add_argument("--cutoff", type=dt.datetime.fromisoformat, default=HOLD_CUTOFF, help="time from which holds are placed")
    parser.add_argument("--ui", action="store_true", help="keep the Spark web UI on (off by default for batch runs)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"cohortflow-{args.query}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.store:
        as_of = args.as_of or dt.datetime.now().replace(microsecond=0)
        for name, rows in run_on_store(spark, args.query, args.location, args.store, as_of, args.cutoff).items():
            print(f"{args.query}: {name} {rows}")
        return
    result = runners[args.query](spark, args.location)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

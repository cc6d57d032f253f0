"""Jobs that change tables: each writes new parts, then publishes them in one manifest.

Inputs that the process only reads (history, terms, GPA, transfer credit,
class standing, applications, people, templates, the result log) are passed
in as DataFrames; the tables it changes (appointments, holds) live in a
:class:`~cohortflow.sources.snapshots.SnapshotStore`. Results are computed
from the snapshot read at the start of the job and counted with
``DataFrame.observe`` during the write, so a count never re-evaluates a delta
against a table that already contains it. Any failure raises before the
manifest is written and leaves the previous snapshot as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions import run_clock
from cohortflow.operators import chances as chance_ops
from cohortflow.operators import holds as holds_ops
from cohortflow.operators import notices as notice_ops
from cohortflow.operators import reminders as reminder_ops
from cohortflow.operators import requirements as req_ops
from cohortflow.operators import seats as seat_ops
from cohortflow.operators.eligibility import newly_eligible
from cohortflow.operators.replay import first_completion_events, never_complete_without, replay_hold_releases, without_sources
from cohortflow.operators.results import apply_result_updates as apply_updates
from cohortflow.operators.results import apply_results, latest_results
from cohortflow.plans.seeding import check_keys, seed_rows
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy
from cohortflow.schemas import SCHEMAS
from cohortflow.sources.snapshots import SnapshotStore

HOLDS_SCHEMA = SCHEMAS["holds"]
APPTS_SCHEMA = SCHEMAS["appointments"]


@dataclass
class JobResult:
    """What a job wrote: its main output (read back from the written part) and row counts."""

    output: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    manifest: int = 0


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _write_counted(store: SnapshotStore, table: str, df: DataFrame) -> tuple[str, int]:
    counted, obs = _counted(df, f"{table}_rows")
    part = store.write_part(table, counted)
    return part, int(obs.get.get("rows", 0))


def _split_sweep(store: SnapshotStore, swept: DataFrame) -> tuple[str, str, int, int]:
    """Write a sweep once, partitioned by ``released``; return retained and released parts."""
    obs = Observation(f"sweep_{uuid.uuid4().hex[:8]}")
    counted = swept.observe(
        obs, F.count_if(F.col("released")).alias("released"), F.count_if(~F.col("released")).alias("retained")
    )
    path = store.write_split("hold_sweeps", counted, "released")
    released, retained = int(obs.get.get("released", 0)), int(obs.get.get("retained", 0))
    empty = store.spark.createDataFrame([], HOLDS_SCHEMA)
    keep, gone = f"{path}/released=false", f"{path}/released=true"
    if retained == 0:
        keep = f"{store.root}/holds/" + store.write_part("holds", empty)
    if released == 0:
        gone = f"{store.root}/released_holds/" + store.write_part("released_holds", empty)
    return keep, gone, released, retained


def _released_ids(store: SnapshotStore) -> DataFrame:
    """Ids of the holds that sweeps and streams have released."""
    ids = store.spark.range(0).select(F.col("id").alias("hold_id"))
    for table in ("released_holds", "hold_releases"):
        if store.has(table):
            ids = ids.unionByName(store.read(table, StructType([HOLDS_SCHEMA["hold_id"]])))
    return ids


def seed_required_seminars(
    store: SnapshotStore,
    inputs: dict[str, DataFrame],
    as_of: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Append the missing required appointments of every eligible person; publish; report the count."""
    appts = store.read("appointments", APPTS_SCHEMA)
    tables = {**inputs, "appointments": appts}
    check_keys(tables)
    new_rows = seed_rows(tables, as_of, policy)
    part, n = _write_counted(store, "appointments", new_rows)
    seq = store.publish(appended={"appointments": part})
    return JobResult(store.read_part("appointments", part, APPTS_SCHEMA), {"appended": n}, seq)


def release_seminar_holds(store: SnapshotStore, policy: SeminarPolicy = DEFAULT_POLICY) -> JobResult:
    """One full sweep: retained holds become the new holds snapshot, released ones an audit table."""
    holds = store.read("holds", HOLDS_SCHEMA)
    appts = store.read("appointments", APPTS_SCHEMA)
    swept = holds_ops.release_sweep(holds, req_ops.completed_all(appts, policy), policy)
    keep, gone, released, retained = _split_sweep(store, swept)
    seq = store.publish(replaced={"holds": keep}, appended={"released_holds": gone})
    spark = store.spark
    out = (
        spark.read.schema(HOLDS_SCHEMA).parquet(keep).withColumn("released", F.lit(False))
        .unionByName(spark.read.schema(HOLDS_SCHEMA).parquet(gone).withColumn("released", F.lit(True)))
        .select("hold_id", "person_id", "hold_code", "released")
    )
    return JobResult(out, {"released": released, "retained": retained}, seq)


def apply_result_updates(store: SnapshotStore, updates: DataFrame) -> JobResult:
    """Apply the whole result log to the appointments and publish the new snapshot."""
    appts = store.read("appointments", APPTS_SCHEMA)
    part, n = _write_counted(store, "appointments", apply_updates(appts, updates))
    seq = store.publish(replaced={"appointments": part})
    return JobResult(store.read_part("appointments", part, APPTS_SCHEMA), {"rows": n}, seq)


def place_seminar_holds(
    store: SnapshotStore,
    as_of: dt.datetime,
    cutoff: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Append a seminar hold for each open person without one (from the cutoff onward)."""
    holds = store.read("holds", HOLDS_SCHEMA)
    appts = store.read("appointments", APPTS_SCHEMA)
    new = holds_ops.place_holds(
        holds, req_ops.outstanding_requirements(appts, policy), as_of, cutoff, policy, _released_ids(store)
    )
    part, n = _write_counted(store, "holds", holds_ops.as_hold_rows(new))
    seq = store.publish(appended={"holds": part})
    out = store.read_part("holds", part, HOLDS_SCHEMA).select("hold_id", "person_id", "hold_code", "from_ts")
    return JobResult(out, {"placed": n}, seq)


def load_notice_templates(store: SnapshotStore, templates: DataFrame) -> JobResult:
    """Load templates (CR LF made LF, stage and campus parsed); a rerun replaces the table."""
    part, n = _write_counted(store, "templates", notice_ops.load_templates(templates))
    seq = store.publish(replaced={"templates": part})
    return JobResult(store.read_part("templates", part), {"rows": n}, seq)


def render_seminar_notices(
    store: SnapshotStore,
    people: DataFrame,
    templates: DataFrame,
    stage_starts: dict[int, dt.datetime],
    as_of: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Render one notice per open person and publish them as the notices table."""
    appts = store.read("appointments", APPTS_SCHEMA)
    selected = notice_ops.select_notice_template(
        req_ops.outstanding_requirements(appts, policy), people, templates, stage_starts, as_of
    )
    part, n = _write_counted(store, "notices", notice_ops.render_notices(selected))
    seq = store.publish(replaced={"notices": part})
    return JobResult(store.read_part("notices", part), {"notices": n}, seq)


def log_due_notices(
    store: SnapshotStore,
    people: DataFrame,
    templates: DataFrame,
    calendar: DataFrame,
    as_of: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Find whose notice is due and append these to the log of sent notices; a rerun finds none due."""
    sent = store.read("sent_notices", SCHEMAS["sent_notices"])
    open_people = req_ops.outstanding_requirements(store.read("appointments", APPTS_SCHEMA), policy)
    history = store.write_part(
        "notice_history", reminder_ops.notice_history(open_people, people, templates, calendar, sent, as_of)
    )
    output = store.read_part("notice_history", history)
    # Above every id in the log, and unique because person keys are.
    last_id = F.coalesce(sent.agg(F.max("notice_id").alias("m")).scalar(), F.lit(0).cast("bigint"))
    least = F.least(output.agg(F.min("person_id").alias("m")).scalar(), F.lit(1).cast("bigint"))
    due = output.filter("due").select(
        (last_id + F.col("person_id") - least + 1).alias("notice_id"), "person_id", "stage", run_clock(as_of).alias("sent_ts")
    )
    part, n = _write_counted(store, "sent_notices", due)
    seq = store.publish(appended={"sent_notices": part}, replaced={"notice_history": history})
    return JobResult(output, {"due": n}, seq)


def estimate_completion(
    store: SnapshotStore,
    updates: DataFrame,
    notices: DataFrame,
    now: dt.datetime,
    deadline: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Each open person's chance to complete by ``deadline``; the model is fitted once and kept in the store.

    The store's appointments are those before ``updates``. A later run on the
    same store applies the model it finds in ``completion_model``.
    """
    appointments, stretch = store.read("appointments", APPTS_SCHEMA), deadline - now
    if not store.has("completion_model"):
        store.put("completion_model", chance_ops.fit_chances(appointments, updates, notices, now, stretch, policy))
    people = chance_ops.open_people(appointments, updates, notices, now, stretch, policy)
    part, n = _write_counted(store, "completion_chances", chance_ops.apply_chances(people, store.read("completion_model")))
    seq = store.publish(replaced={"completion_chances": part})
    return JobResult(store.read_part("completion_chances", part), {"people": n}, seq)


UNDONE = "_undone-"


def replay_results(store: SnapshotStore, updates: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> JobResult:
    """Replay the result log on the store: new appointments, holds left, and released holds with their event.

    The appointments before the log stay as ``logged_appointments``, so that
    results found wrong later can be undone.
    """
    appts, holds = store.read("appointments", APPTS_SCHEMA), store.read("holds", HOLDS_SCHEMA)
    events = replay_hold_releases(appts, holds, updates, policy=policy).select("hold_id", "event_id", "ts")
    released, n = _write_counted(store, "replayed_holds", holds.join(events, "hold_id"))
    gone = store.read_part("replayed_holds", released)
    before = [store.part_path("appointments", p) for p in store.tables()["appointments"]]
    seq = store.publish(replaced={
        "logged_appointments": before,
        "appointments": store.write_part("appointments", apply_updates(appts, updates)),
        "holds": store.write_part("holds", holds.join(gone, "hold_id", "left_anti")),
        "replayed_holds": released,
    })
    return JobResult(gone, {"released": n}, seq)


def undo_source(store: SnapshotStore, updates: DataFrame, source: str, policy: SeminarPolicy = DEFAULT_POLICY) -> JobResult:
    """Undo what a faulty source logged, after :func:`replay_results`.

    Appointments become what the log makes of them without that source and those
    undone before. Holds released only because of these are put back as they
    were. Both are published at once; a second run finds the source undone and
    changes nothing.
    """
    mark = f"{UNDONE}{source}"
    if store.mark(mark) is None:
        sources = [source, *[name.removeprefix(UNDONE) for name in store.tables() if name.startswith(UNDONE)]]
        before, holds = store.read("logged_appointments", APPTS_SCHEMA), store.read("holds", HOLDS_SCHEMA)
        appointments = store.write_part("appointments", apply_updates(before, without_sources(updates, sources)))
        corrected = store.read_part("appointments", appointments, APPTS_SCHEMA)
        wrong = never_complete_without(store.read("replayed_holds"), before, corrected, updates, sources, policy)
        part, n = _write_counted(store, "undone_releases", wrong.join(holds.select("hold_id"), "hold_id", "left_anti"))
        back = store.read_part("undone_releases", part).select(*HOLDS_SCHEMA.fieldNames())
        store.publish(
            replaced={"appointments": appointments},
            appended={"holds": store.write_part("holds", back), "undone_releases": part},
            marks={mark: str(n)},
        )
    output = store.read("undone_releases").select("hold_id", "person_id", "event_id", "ts", "open_codes")
    return JobResult(output, {"put_back": int(store.mark(mark))}, store.version())


SEATS_SCHEMA = "person_id bigint, campus int, req_code string, session_date date, from_time int, to_time int"


def assign_seminar_seats(
    store: SnapshotStore, people: DataFrame, as_of: dt.datetime, policy: SeminarPolicy = DEFAULT_POLICY
) -> JobResult:
    """Give seats in the coming sessions to people with open seminars; seats given by earlier runs stay."""
    appts = store.read("appointments", APPTS_SCHEMA)
    spark = store.spark
    given = store.read("seminar_seats") if store.has("seminar_seats") else spark.createDataFrame([], SEATS_SCHEMA)
    wanted = seat_ops.open_pairs(appts, people, policy).checkpoint()
    sessions = seat_ops.coming_sessions(appts, people, as_of.date(), policy).checkpoint()
    part, n = _write_counted(store, "seminar_seats", seat_ops.assign_seats(wanted, sessions, given, policy))
    seq = store.publish(appended={"seminar_seats": part})
    output = wanted.drop("campus").join(store.read("seminar_seats"), ["person_id", "req_code"], "left")
    return JobResult(output.select("person_id", "req_code", "campus", "session_date", "from_time", "to_time"), {"seated": n}, seq)


def seminar_cycle(
    store: SnapshotStore,
    inputs: dict[str, DataFrame],
    updates: DataFrame,
    as_of: dt.datetime,
    cutoff: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Seed, apply the result log, sweep releases, place holds; publish everything at once.

    Each step reads the parts the previous step wrote, so no step re-evaluates
    an earlier one and lineage stays short. Nothing becomes visible unless
    every write succeeded.
    """
    spark = store.spark
    appts0 = store.read("appointments", APPTS_SCHEMA)
    holds0 = store.read("holds", HOLDS_SCHEMA)

    tables = {**inputs, "appointments": appts0}
    check_keys(tables)
    seeded = seed_rows(tables, as_of, policy)
    seeded_part, appended = _write_counted(store, "seeded_appointments", seeded)
    appts1 = appts0.unionByName(store.read_part("seeded_appointments", seeded_part, APPTS_SCHEMA))

    updated_part, _ = _write_counted(store, "appointments", apply_updates(appts1, updates))
    appts2 = store.read_part("appointments", updated_part, APPTS_SCHEMA)

    swept = holds_ops.release_sweep(holds0, req_ops.completed_all(appts2, policy), policy)
    keep, gone, released, retained = _split_sweep(store, swept)
    kept = spark.read.schema(HOLDS_SCHEMA).parquet(keep)

    past_ids = holds0.select("hold_id").unionByName(_released_ids(store))
    new = holds_ops.place_holds(kept, req_ops.outstanding_requirements(appts2, policy), as_of, cutoff, policy, past_ids)
    placed_part, placed = _write_counted(store, "holds", holds_ops.as_hold_rows(new))

    seq = store.publish(
        replaced={"appointments": updated_part, "holds": [keep, placed_part]},
        appended={"seeded_appointments": seeded_part, "released_holds": gone},
    )
    out = kept.select("hold_id", "person_id", "hold_code", F.lit(False).alias("is_new")).unionByName(
        store.read_part("holds", placed_part, HOLDS_SCHEMA).select(
            "hold_id", "person_id", "hold_code", F.lit(True).alias("is_new")
        )
    )
    return JobResult(out, {"appended": appended, "released": released, "retained": retained, "placed": placed}, seq)


LAST_RUN = "_last-weekly-run"
RUNS_SCHEMA = "run_ts timestamp_ntz, appended bigint, released bigint, placed bigint, holds_left bigint"
RUN_COLUMNS = ("run_ts", "appended", "released", "placed", "holds_left")


def _at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """The results of ``steps``, whose Spark jobs run side by side."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def find_cohorts(
    store: SnapshotStore, inputs: dict[str, DataFrame], runs: Sequence[dt.datetime], policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find in one pass who becomes eligible at which of ``runs``, for :func:`weekly_run`; publish it as ``cohorts``."""
    check_keys({**inputs, "appointments": store.read("appointments", APPTS_SCHEMA)})
    return store.put("cohorts", newly_eligible(inputs, runs, policy))


def weekly_run(
    store: SnapshotStore,
    inputs: dict[str, DataFrame],
    updates: DataFrame,
    as_of: dt.datetime,
    cutoff: dt.datetime,
    policy: SeminarPolicy = DEFAULT_POLICY,
    cohorts: DataFrame | None = None,
) -> JobResult:
    """Bring the store up to ``as_of``: replay the results since its last run, then seed, then place holds.

    A hold goes if its owner was complete after any of these results, whatever
    later ones say. Only history entered by ``as_of`` counts. All tables are
    published at once, with the run's counts as a row of ``weekly_runs``. A run
    that is not later than the last one changes nothing.

    ``cohorts`` is what :func:`find_cohorts` found for the runs on this store. The
    people eligible at earlier runs have their appointments, so seeding the new ones
    is enough. Without it, ``inputs`` are searched for everyone eligible.
    """
    last = store.mark(LAST_RUN)
    if last is not None and dt.datetime.fromisoformat(last) >= as_of:
        return JobResult(store.read("weekly_runs", RUNS_SCHEMA), {}, store.version())
    events = updates.filter(F.col("ts") <= run_clock(as_of))
    if last is not None:
        events = events.filter(F.col("ts") > run_clock(dt.datetime.fromisoformat(last)))
    appts0 = store.read("appointments", APPTS_SCHEMA)
    holds0 = store.read("holds", HOLDS_SCHEMA)

    def sweep() -> tuple[str, str, int, int]:
        completed = first_completion_events(appts0, events, policy=policy)
        return _split_sweep(store, holds_ops.release_sweep(holds0, completed, policy))

    def seed() -> tuple[str, int]:
        if cohorts is not None:
            tables = {"cohort": cohorts.filter(F.col("run_ts") == run_clock(as_of)), "appointments": appts0}
        else:
            entered = inputs["learner_history"].filter(F.col("activity_ts") <= run_clock(as_of))
            tables = {**inputs, "learner_history": entered, "appointments": appts0}
            check_keys(tables)
        return _write_counted(store, "appointments", seed_rows(tables, as_of, policy))

    def update() -> tuple[str, str]:
        # Written first, so that Spark knows how few they are and need not shuffle all appointments.
        last = store.write_part("last_results", latest_results(events))
        return last, store.write_part("appointments", apply_results(appts0, store.read_part("last_results", last)))

    # Results change no person or code of an appointment, so none of these needs another's rows.
    (keep, gone, released, retained), (last_results, updated), (seeded, appended) = _at_once(store.spark, sweep, update, seed)
    new_holds, placed = [], 0
    if as_of >= cutoff:
        kept = store.spark.read.schema(HOLDS_SCHEMA).parquet(keep)
        appts1 = store.read_part("appointments", updated, APPTS_SCHEMA).unionByName(
            store.read_part("appointments", seeded, APPTS_SCHEMA)
        )
        past_ids = holds0.select("hold_id").unionByName(_released_ids(store))
        owing = req_ops.outstanding_requirements(appts1, policy)
        new = holds_ops.place_holds(kept, owing, as_of, cutoff, policy, past_ids)
        part, placed = _write_counted(store, "holds", holds_ops.as_hold_rows(new))
        new_holds = [part]

    counts = [F.lit(n).cast("bigint") for n in (appended, released, placed, retained + placed)]
    runs = store.spark.range(1).select(run_clock(as_of), *counts).toDF(*RUN_COLUMNS)
    if store.has("weekly_runs"):
        runs = store.read("weekly_runs", RUNS_SCHEMA).unionByName(runs)
    report = store.write_part("weekly_runs", runs.coalesce(1))  # one row a run
    seq = store.publish(
        replaced={"appointments": [updated, seeded], "holds": [keep, *new_holds], "weekly_runs": report, "last_results": last_results},
        appended={"released_holds": gone},
        marks={LAST_RUN: as_of.isoformat()},
    )
    counts = {"appended": appended, "released": released, "placed": placed, "holds_left": retained + placed}
    return JobResult(store.read("weekly_runs", RUNS_SCHEMA), counts, seq)

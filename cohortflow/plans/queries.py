"""Runners: each query of the process as a function of (spark, location).

``location`` is a folder holding the input tables as ``<name>.parquet``. The
runners use the current cycle's parameters (:mod:`cohortflow.plans.config`)
and return a DataFrame. Runners of jobs that change tables first publish
their snapshots in a fresh folder under the session's checkpoint root and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import appeals as appeal_ops
from cohortflow.operators import applications as app_ops
from cohortflow.operators import bitemporal as bitemporal_ops
from cohortflow.operators import duplicates as duplicate_ops
from cohortflow.operators import history as hist_ops
from cohortflow.operators import latency as latency_ops
from cohortflow.operators import notices as notice_ops
from cohortflow.operators import orders as order_ops
from cohortflow.operators import quality as quality_ops
from cohortflow.operators import reminders as reminder_ops
from cohortflow.operators import reports as report_ops
from cohortflow.operators import requirements as req_ops
from cohortflow.operators import results as result_ops
from cohortflow.operators import status as status_ops
from cohortflow.operators import survival as survival_ops
from cohortflow.plans import jobs
from cohortflow import streaming as streams
from cohortflow.plans.config import AS_OF, ESTIMATE_AT, FAULTY_SOURCE, FIRST_RUN, HOLD_CUTOFF, NOTICE_STAGE_STARTS, WEEKLY_RUNS
from cohortflow.policy import DEFAULT_POLICY
from cohortflow.schemas import SCHEMAS
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.tables import load_table, load_tables, table_path
from cohortflow.sources.workspace import work_dir

COHORT_INPUTS = ("learner_history", "terms", "level_gpa", "transfer_courses", "transfer_institutions", "class_standing")


def _t(spark: SparkSession, location: str, name: str) -> DataFrame:
    return load_table(spark, location, name)


def _cohort_inputs(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return load_tables(spark, location, COHORT_INPUTS)


def _store(spark: SparkSession, location: str, purpose: str) -> SnapshotStore:
    """A fresh store whose appointments and holds point at the input tables (no copy)."""
    store = SnapshotStore(spark, work_dir(spark, purpose), fresh=True)
    store.attach({n: table_path(location, n) for n in ("appointments", "holds")}, publish=False)
    return store


def latest_term_per_person(spark: SparkSession, location: str) -> DataFrame:
    """Each person's greatest non-NULL effective term."""
    return hist_ops.latest_term(_t(spark, location, "learner_history"))


def latest_learner_records(spark: SparkSession, location: str) -> DataFrame:
    """Each person's current learner records: the rows at their greatest term, ties kept."""
    return hist_ops.latest_records(_t(spark, location, "learner_history"))


def people_with_history(spark: SparkSession, location: str) -> DataFrame:
    """Distinct people present in the learner history."""
    return hist_ops.distinct_people(_t(spark, location, "learner_history"))


def tied_latest_records(spark: SparkSession, location: str) -> DataFrame:
    """Data-entry check: people whose latest term carries two or more student types."""
    return hist_ops.tied_latest_records(_t(spark, location, "learner_history"))


def ever_dual_people(spark: SparkSession, location: str) -> DataFrame:
    """People dual-enrolled in any term."""
    return hist_ops.people_of_type(_t(spark, location, "learner_history"), (DEFAULT_POLICY.dual_type,))


def prior_nonfirst_time_people(spark: SparkSession, location: str) -> DataFrame:
    """People with a returning, former or transfer record in any term (they fail R3)."""
    return hist_ops.people_of_type(_t(spark, location, "learner_history"), DEFAULT_POLICY.prior_types)


def new_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct new first-time records per person; 0 when none."""
    return hist_ops.new_row_counts(_t(spark, location, "learner_history"))


def repeat_new_people(spark: SparkSession, location: str) -> DataFrame:
    """People with several new first-time records and no dual enrolment (they fail R5)."""
    return hist_ops.repeat_new_people(_t(spark, location, "learner_history"))


def seed_required_seminars(spark: SparkSession, location: str) -> DataFrame:
    """Flagship: append the missing required appointments of the cohort and return them."""
    store = _store(spark, location, "seed")
    return jobs.seed_required_seminars(store, _cohort_inputs(spark, location), AS_OF).output


# -- applications --------------------------------------------------------------
def latest_application(spark: SparkSession, location: str) -> DataFrame:
    """Each person's highest-numbered application among active regular terms."""
    return app_ops.latest_application(_t(spark, location, "applications"), _t(spark, location, "terms"), AS_OF)


def matching_admit_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Applications with a first-time (admit, type) pair: FR/N or DE/D."""
    return app_ops.matching_admit_pairs(_t(spark, location, "applications")).select(*app_ops.APPLICATION_COLUMNS)


def applicant_cohort(spark: SparkSession, location: str) -> DataFrame:
    """The older, application-based cohort definition."""
    return app_ops.applicant_cohort(_t(spark, location, "applications"), _t(spark, location, "terms"), AS_OF)


def attended_pairs(spark: SparkSession, location: str) -> DataFrame:
    """The required seminars each person has attended."""
    return req_ops.attended_pairs(_t(spark, location, "appointments"))


def completed_all_seminars(spark: SparkSession, location: str) -> DataFrame:
    """People who attended all four required seminars."""
    return req_ops.completed_all(_t(spark, location, "appointments"))


def release_seminar_holds(spark: SparkSession, location: str) -> DataFrame:
    """One full sweep: publish retained holds and an audit of released ones; every hold marked."""
    return jobs.release_seminar_holds(_store(spark, location, "release")).output


def outstanding_requirements(spark: SparkSession, location: str) -> DataFrame:
    """Per person with a required appointment, the seminars not yet attended."""
    return req_ops.outstanding_requirements(_t(spark, location, "appointments"))


def duplicate_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Person and code pairs holding more than one appointment row."""
    return req_ops.duplicate_appointments(_t(spark, location, "appointments"))


def requirement_progress_by_code(spark: SparkSession, location: str) -> DataFrame:
    """Per required seminar: people scheduled, attended and still open."""
    return req_ops.requirement_progress(_t(spark, location, "appointments"))


def hold_status_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per hold code: holds, people and how many a sweep would release now."""
    return report_ops.hold_status_summary(_t(spark, location, "holds"), _t(spark, location, "appointments"))


def completion_by_campus(spark: SparkSession, location: str) -> DataFrame:
    """Per campus: tracked, complete and open people."""
    return report_ops.completion_by_campus(_t(spark, location, "appointments"), _t(spark, location, "people"))


def open_seminar_demand(spark: SparkSession, location: str) -> DataFrame:
    """Per campus and seminar, how many people still have to attend it."""
    return report_ops.open_seminar_demand(_t(spark, location, "appointments"), _t(spark, location, "people"))


def attendance_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Per campus, people by how many of the required seminars they have attended."""
    return report_ops.attendance_distribution(_t(spark, location, "appointments"), _t(spark, location, "people"))


def approx_open_people_by_campus(spark: SparkSession, location: str) -> DataFrame:
    """Open people per campus, for dashboards."""
    return report_ops.approx_open_people_by_campus(_t(spark, location, "appointments"), _t(spark, location, "people"))


def approx_history_people_by_term(spark: SparkSession, location: str) -> DataFrame:
    """People per latest term."""
    return report_ops.approx_history_people_by_term(_t(spark, location, "learner_history"))


def validate_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Counts of the input defects the jobs tolerate or reject."""
    names = ("learner_history", "appointments", "transfer_institutions", "result_updates", "holds", "class_standing")
    return quality_ops.validate_inputs(load_tables(spark, location, names))


# -- result log ----------------------------------------------------------------
def latest_result_updates(spark: SparkSession, location: str) -> DataFrame:
    """The last logged result per person and seminar code."""
    return result_ops.latest_results(_t(spark, location, "result_updates"))


def unmatched_result_updates(spark: SparkSession, location: str) -> DataFrame:
    """Logged results that match no appointment row."""
    return result_ops.unmatched_result_updates(_t(spark, location, "result_updates"), _t(spark, location, "appointments"))


def late_result_events(spark: SparkSession, location: str) -> DataFrame:
    """Results that arrived after a result with a later change time."""
    return result_ops.late_result_events(_t(spark, location, "result_updates"))


def apply_result_updates(spark: SparkSession, location: str) -> DataFrame:
    """Publish the appointments as they stand after the whole result log."""
    store = _store(spark, location, "apply")
    return jobs.apply_result_updates(store, _t(spark, location, "result_updates")).output


def undo_kiosk_results(spark: SparkSession, location: str) -> DataFrame:
    """The holds put back because only a faulty kiosk's results had released them."""
    store, updates = _store(spark, location, "undo"), _t(spark, location, "result_updates")
    jobs.replay_results(store, updates)
    return jobs.undo_source(store, updates, FAULTY_SOURCE).output


def appeal_evidence(spark: SparkSession, location: str) -> DataFrame:
    """For hold appeals: records suggesting that a seminar which counts as open was attended."""
    appts, updates, holds = [_t(spark, location, name) for name in ("appointments", "result_updates", "holds")]
    return appeal_ops.appeal_evidence(result_ops.apply_result_updates(appts, updates), updates, holds)


def hold_release_latency(spark: SparkSession, location: str) -> DataFrame:
    """Per day, the time from a person's completing event to the end of the batch that releases their hold."""
    inputs = ("appointments", "holds", "result_updates", "stream_batches")
    return latency_ops.hold_release_latency(*[_t(spark, location, name) for name in inputs])


def results_with_status(spark: SparkSession, location: str) -> DataFrame:
    """Each logged result with the student types its person had at that time."""
    return status_ops.results_with_status(*[_t(spark, location, name) for name in ("result_updates", "learner_history", "terms")])


def result_history(spark: SparkSession, location: str) -> DataFrame:
    """Seminar results as they stood and as they were known at any past moment."""
    return bitemporal_ops.result_history(*[_t(spark, location, name) for name in ("appointments", "result_updates", "stream_batches")])


def completion_curves(spark: SparkSession, location: str) -> DataFrame:
    """Per campus, the share of people still open by days since their seminars were required."""
    return survival_ops.completion_curves(*[_t(spark, location, name) for name in ("appointments", "result_updates", "people")])


def attendance_orders(spark: SparkSession, location: str) -> DataFrame:
    """Per campus, how many people attended seminars in each order."""
    return order_ops.attendance_orders(_t(spark, location, "result_updates"), _t(spark, location, "people"))


def merge_duplicate_people(spark: SparkSession, location: str) -> DataFrame:
    """People who probably registered more than once, and the holds that fall away when their seminars count together."""
    return duplicate_ops.merge_duplicate_people(*[_t(spark, location, name) for name in ("registrations", "appointments", "holds")])


# -- notices -------------------------------------------------------------------
def load_notice_templates(spark: SparkSession, location: str) -> DataFrame:
    """Load the notice templates with normalized line endings, stage and campus."""
    store = SnapshotStore(spark, work_dir(spark, "templates"), fresh=True)
    return jobs.load_notice_templates(store, _t(spark, location, "templates")).output


def select_notice_template(spark: SparkSession, location: str) -> DataFrame:
    """Per open person: notice stage reached and their campus template."""
    selected = notice_ops.select_notice_template(
        req_ops.outstanding_requirements(_t(spark, location, "appointments")),
        _t(spark, location, "people"),
        _t(spark, location, "templates"),
        NOTICE_STAGE_STARTS,
        AS_OF,
    )
    return selected.select("person_id", "stage", "campus", "template_id")


def render_seminar_notices(spark: SparkSession, location: str) -> DataFrame:
    """Render and publish the reminder notice of every open person."""
    store = _store(spark, location, "notices")
    return jobs.render_seminar_notices(
        store, _t(spark, location, "people"), _t(spark, location, "templates"), NOTICE_STAGE_STARTS, AS_OF
    ).output


def notice_history(spark: SparkSession, location: str) -> DataFrame:
    """Per open person, the notice stage last sent and whether the next is due; due ones are logged as sent."""
    store = _store(spark, location, "notice-history")
    store.attach({"sent_notices": table_path(location, "sent_notices")}, publish=False)
    inputs = [_t(spark, location, name) for name in ("people", "templates", "notice_calendar")]
    return jobs.log_due_notices(store, *inputs, AS_OF).output


def notice_response(spark: SparkSession, location: str) -> DataFrame:
    """Per notice stage and campus, how many notices were followed by an attended seminar before the next notice."""
    return reminder_ops.notice_response(*[_t(spark, location, name) for name in ("sent_notices", "result_updates", "people")])


def completion_chances(spark: SparkSession, location: str) -> DataFrame:
    """Each open person's estimated chance to complete before holds are placed."""
    inputs = [_t(spark, location, name) for name in ("result_updates", "sent_notices")]
    return jobs.estimate_completion(_store(spark, location, "chances"), *inputs, ESTIMATE_AT, HOLD_CUTOFF).output


def assign_seminar_seats(spark: SparkSession, location: str) -> DataFrame:
    """Each person's open seminars with a seat in a coming session, as far as seats last."""
    return jobs.assign_seminar_seats(_store(spark, location, "seats"), _t(spark, location, "people"), AS_OF).output


def place_seminar_holds(spark: SparkSession, location: str) -> DataFrame:
    """From the cutoff, publish a seminar hold for each open person without one."""
    return jobs.place_seminar_holds(_store(spark, location, "place"), AS_OF, HOLD_CUTOFF).output


def seminar_cycle(spark: SparkSession, location: str) -> DataFrame:
    """One batch cycle: seed, apply the log, sweep releases, place holds; the final holds."""
    store = _store(spark, location, "cycle")
    return jobs.seminar_cycle(
        store, _cohort_inputs(spark, location), _t(spark, location, "result_updates"), AS_OF, HOLD_CUTOFF
    ).output


def seminar_season(spark: SparkSession, location: str) -> DataFrame:
    """Run the process week by week through a season on one store; the counts of each run."""
    store = _store(spark, location, "season")
    inputs, updates = _cohort_inputs(spark, location), _t(spark, location, "result_updates")
    runs = [FIRST_RUN + dt.timedelta(weeks=week) for week in range(WEEKLY_RUNS)]
    cohorts = jobs.find_cohorts(store, inputs, runs)
    for as_of in runs:
        jobs.weekly_run(store, inputs, updates, as_of, HOLD_CUTOFF, cohorts=cohorts)
        store.remove_old_snapshots()
    store.merge_parts("released_holds", SCHEMAS["holds"])
    return store.read("weekly_runs")


# -- streams -------------------------------------------------------------------
def _stream_source(spark: SparkSession, location: str) -> DataFrame:
    """The result log as a stream: its folder, or, for a single local file, its parent filtered to it."""
    path = table_path(location, "result_updates")
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else None
    if local is not None and os.path.isfile(local):
        return streams.read_result_stream(spark, location.rstrip("/"), file_glob="result_updates.parquet")
    return streams.read_result_stream(spark, path)


def dedupe_result_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the result log into a table holding each event exactly once."""
    store = SnapshotStore(spark, work_dir(spark, "dedupe-stream"), fresh=True)
    q = streams.dedupe_result_stream(
        _stream_source(spark, location), store, f"{store.root}/progress", available_now=True
    )
    q.awaitTermination()
    return store.read("events")


def stream_appointment_state(spark: SparkSession, location: str) -> DataFrame:
    """Stream the result log into a current appointments snapshot (newest change wins)."""
    store = SnapshotStore(spark, work_dir(spark, "state-stream"), fresh=True)
    store.attach({"base_appointments": table_path(location, "appointments")}, publish=False)
    q = streams.stream_appointment_state(
        _stream_source(spark, location), store, f"{store.root}/progress", available_now=True
    )
    q.awaitTermination()
    return store.read("appointments", SCHEMAS["appointments"])


def stream_hold_releases(spark: SparkSession, location: str) -> DataFrame:
    """Stream the result log, releasing seminar holds as people complete; the released holds."""
    store = _store(spark, location, "release-stream")
    q = streams.stream_hold_releases(
        _stream_source(spark, location), store, f"{store.root}/progress", available_now=True
    )
    q.awaitTermination()
    return store.read("hold_releases")

"""Laws the queries must satisfy on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F
from cohortflow.operators.requirements import completed_all, outstanding_requirements
from cohortflow.operators.results import apply_result_updates
from cohortflow.plans import jobs
from cohortflow.plans import queries as Q
from cohortflow.plans.config import AS_OF, HOLD_CUTOFF
from cohortflow.sources.tables import load_table


@pytest.fixture(scope="module")
def loc(data_root):
    return os.path.join(data_root, "sf0.01")


def test_open_and_complete_people_are_disjoint_and_cover_tracked(spark, loc):
    done = {r[0] for r in Q.completed_all_seminars(spark, loc).collect()}
    open_people = {r[0] for r in Q.outstanding_requirements(spark, loc).collect()}
    assert not (done & open_people)
    for r in Q.completion_by_campus(spark, loc).collect():
        assert r["complete"] + r["open"] == r["tracked"]


def test_duplicate_attendance_changes_nothing(spark, loc):
    appts = load_table(spark, loc, "appointments")
    doubled = appts.unionByName(appts.filter(F.col("result_code") == "ATT"))
    assert completed_all(doubled).count() == completed_all(appts).count()
    assert outstanding_requirements(doubled).count() == outstanding_requirements(appts).count()


def test_second_placement_and_seeding_runs_add_nothing(spark, loc):
    store = Q._store(spark, loc, "laws")
    inputs = Q._cohort_inputs(spark, loc)
    assert jobs.seed_required_seminars(store, inputs, AS_OF).counts["appended"] > 0
    assert jobs.seed_required_seminars(store, inputs, AS_OF).counts["appended"] == 0
    assert jobs.place_seminar_holds(store, AS_OF, HOLD_CUTOFF).counts["placed"] > 0
    assert jobs.place_seminar_holds(store, AS_OF, HOLD_CUTOFF).counts["placed"] == 0

"""Chances to complete: held-out quality, no look ahead, and a stored model. Hand-written rows are made up."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.chances import apply_chances, fit_chances, open_people, state_at
from cohortflow.operators.requirements import completed_all, outstanding_requirements
from cohortflow.plans import jobs
from cohortflow.plans import queries as Q
from cohortflow.plans.config import ESTIMATE_AT, HOLD_CUTOFF
from cohortflow.schemas import SCHEMAS
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.tables import load_table
from tests.tables import TS, frame

INPUTS = ("appointments", "result_updates", "sent_notices")


def log_loss(pairs):
    """Mean log loss of (chance, completed) pairs."""
    safe = [(min(max(chance, 0.001), 0.999), done) for chance, done in pairs]
    return -sum(math.log(chance if done else 1 - chance) for chance, done in safe) / len(safe)


def test_estimates_beat_the_true_overall_share(spark, data_root):
    location = os.path.join(data_root, "sf0.1")
    appointments, updates, _ = [load_table(spark, location, name) for name in INPUTS]
    found = Q.completion_chances(spark, location)
    now = outstanding_requirements(state_at(appointments, updates, ESTIMATE_AT)).select("person_id", F.size("open_codes").alias("open"))
    done = completed_all(state_at(appointments, updates, HOLD_CUTOFF)).withColumn("done", F.lit(True))
    rows = now.join(found, "person_id", "full").join(done, "person_id", "left").collect()
    assert all(r.open == r.open_count and 0 <= r.chance <= 1 for r in rows)
    pairs = [(r.chance, bool(r.done)) for r in rows]
    share = sum(done for _, done in pairs) / len(pairs)
    assert log_loss(pairs) < 0.8 * log_loss([(share, done) for _, done in pairs])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nothing_after_the_moment_is_used(spark, data_root, folder):
    appointments, updates, notices = [load_table(spark, os.path.join(data_root, folder), name) for name in INPUTS]

    def chances(updates, notices):
        model = fit_chances(appointments, updates, notices, ESTIMATE_AT, HOLD_CUTOFF - ESTIMATE_AT)
        people = open_people(appointments, updates, notices, ESTIMATE_AT, HOLD_CUTOFF - ESTIMATE_AT)
        return sorted(apply_chances(people, model).collect())

    past = updates.filter(F.col("ts") <= F.lit(ESTIMATE_AT)), notices.filter(F.col("sent_ts") <= F.lit(ESTIMATE_AT))
    assert chances(updates, notices) == chances(*past) != []


def test_later_runs_apply_the_stored_model(spark, tmp_path):
    """Person 1 can complete, person 2 lacks an appointment; without a log nothing can be learned."""
    rows = [{"person_id": p, "req_code": c, "result_code": "ATT" if c == "001" else None} for p, c in
            [(1, "001"), (1, "002"), (1, "003"), (1, "004"), (2, "001"), (2, "002")]]
    store = SnapshotStore(spark, str(tmp_path / "store"), fresh=True)
    store.put("appointments", frame(spark, "appointments", rows))
    log, notices = [spark.createDataFrame([], SCHEMAS[name]) for name in ("result_updates", "sent_notices")]
    now = TS(2025, 12, 1)
    first = jobs.estimate_completion(store, log, notices, now, now + dt.timedelta(days=40)).output.collect()
    assert {r.person_id: (r.open_count, r.chance > 0) for r in first} == {1: (3, True), 2: (3, False)}
    model = store.read("completion_model").withColumn("chance", F.lit(0.25)).collect()
    store.put("completion_model", spark.createDataFrame(model, store.read("completion_model").schema))
    again = jobs.estimate_completion(store, log, notices, now, now + dt.timedelta(days=40)).output.collect()
    assert {r.person_id: r.chance for r in again} == {1: 0.25, 2: 0.0}

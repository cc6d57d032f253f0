"""Seeding, release, placement and template jobs on small hand-built tables, including reruns."""

import datetime as dt
import uuid

import pytest
from cohortflow.operators.requirements import completed_all, outstanding_requirements
from cohortflow.operators.results import apply_result_updates
from cohortflow.plans import jobs
from cohortflow.schemas import SCHEMAS
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.tables import load_table, table_path
from cohortflow.sources.workspace import work_dir
from tests.tables import frame, history, terms

AS_OF = dt.datetime(2024, 1, 15)


def appt(pid, code, result=None, date=dt.date(2023, 9, 1)):
    return {"person_id": pid, "appt_date": date, "from_time": 900, "to_time": 1000, "req_code": code,
            "result_code": result, "activity_ts": dt.datetime(2023, 9, 1)}


def hold(hid, pid, code="99"):
    return {"hold_id": hid, "person_id": pid, "hold_code": code, "from_ts": dt.datetime(2023, 9, 1),
            "origin_user": "registrar"}


def cohort_inputs(spark):
    return {
        "learner_history": history(spark, {1: "202420:N"}),
        "terms": terms(spark),
        "level_gpa": frame(spark, "level_gpa", []),
        "transfer_institutions": frame(spark, "transfer_institutions", []),
        "transfer_courses": frame(spark, "transfer_courses", []),
        "class_standing": frame(spark, "class_standing", [
            {"person_id": 1, "level_code": "UG", "term_code": "202410", "class_code": "FR"}]),
    }


def new_store(spark, tmp_path, **tables):
    store = SnapshotStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:8]}"), fresh=True)
    parts = {name: store.write_part(name, df) for name, df in tables.items()}
    store.publish(replaced=parts)
    return store


def test_seeding_job_rerun_appends_nothing(spark, tmp_path):
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", [appt(1, "002", "NOS")]))
    first = jobs.seed_required_seminars(store, cohort_inputs(spark), AS_OF)
    assert first.counts["appended"] == 3 and first.output.count() == 3
    assert store.read("appointments").count() == 4
    second = jobs.seed_required_seminars(store, cohort_inputs(spark), AS_OF)
    assert second.counts["appended"] == 0
    assert store.read("appointments").count() == 4
    # Another reader of the same root sees the published snapshot.
    assert SnapshotStore(spark, store.root).read("appointments").count() == 4


def test_seeding_fails_on_null_person_key_and_publishes_nothing(spark, tmp_path):
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", [appt(None, "001")]))
    before = store.version()
    with pytest.raises(Exception, match="NULL person_id in appointments"):
        jobs.seed_required_seminars(store, cohort_inputs(spark), AS_OF)
    assert store.version() == before
    assert store.read("appointments").count() == 1


def test_release_job_partitions_holds_and_second_sweep_releases_nothing(spark, tmp_path):
    appts = [appt(1, c, "ATT") for c in ("001", "002", "003", "004")] + [appt(2, "001", "ATT")]
    store = new_store(
        spark, tmp_path,
        appointments=frame(spark, "appointments", appts),
        holds=frame(spark, "holds", [hold(1, 1), hold(2, 1), hold(3, 1, "10"), hold(4, 2)]),
    )
    first = jobs.release_seminar_holds(store)
    assert first.counts == {"released": 2, "retained": 2}
    assert sorted(r["hold_id"] for r in store.read("holds").collect()) == [3, 4]
    assert sorted(r["hold_id"] for r in store.read("released_holds").collect()) == [1, 2]
    second = jobs.release_seminar_holds(store)
    assert second.counts == {"released": 0, "retained": 2}


def test_apply_updates_sets_null_and_ignores_unmatched(spark):
    a = frame(spark, "appointments", [appt(1, "001", "ATT"), appt(1, "001", "ATT"), appt(1, None, "ATT")])
    u = frame(spark, "result_updates", [
        {"event_id": 1, "ts": dt.datetime(2024, 1, 1), "person_id": 1, "req_code": "001", "result_code": None,
         "source": "web"},
        {"event_id": 2, "ts": dt.datetime(2023, 12, 1), "person_id": 1, "req_code": "001", "result_code": "NOS",
         "source": "web"},
        {"event_id": 3, "ts": dt.datetime(2024, 1, 2), "person_id": 1, "req_code": "002", "result_code": "ATT",
         "source": "web"},
    ])
    once = apply_result_updates(a, u)
    rows = sorted((r["req_code"] or "", r["result_code"] or "-") for r in once.collect())
    assert rows == [("", "ATT"), ("001", "-"), ("001", "-")]
    twice = apply_result_updates(once, u)
    as_text = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert as_text(twice) == as_text(once)


def test_template_load_rerun_replaces(spark, tmp_path):
    rows = [
        {"id": "seminar_notice_2_camp_3", "label": "L", "text": "Dear <<1>>,\r\nopen:\r\n<<2>>\rx & $1", "subject": "S"},
        {"id": "seminar_notice_draft", "label": None, "text": None, "subject": None},
        {"id": "x_seminar_notice_1_camp_2", "label": "L", "text": "t", "subject": "S"},
    ]
    store = SnapshotStore(spark, str(tmp_path / "templates"))
    for _ in range(2):
        out = jobs.load_notice_templates(store, frame(spark, "templates", rows))
    got = {r["id"]: r for r in store.read("templates").collect()}
    assert len(got) == 3 and out.counts["rows"] == 3
    first = got["seminar_notice_2_camp_3"]
    assert (first["stage"], first["campus"]) == (2, 3)
    assert first["text"] == "Dear <<1>>,\nopen:\n<<2>>\rx & $1"
    assert got["seminar_notice_draft"]["stage"] is None and got["seminar_notice_draft"]["text"] is None
    assert got["x_seminar_notice_1_camp_2"]["campus"] is None


def test_seeding_fails_on_null_key_in_rows_no_rule_reads(spark, tmp_path):
    # A NULL key on a class-standing row of another level is still rejected.
    inputs = cohort_inputs(spark)
    inputs["class_standing"] = inputs["class_standing"].unionByName(frame(spark, "class_standing", [
        {"person_id": None, "level_code": "CE", "term_code": "202410", "class_code": "SO"}]))
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", []))
    with pytest.raises(Exception, match="NULL person_id in class_standing"):
        jobs.seed_required_seminars(store, inputs, AS_OF)


def test_failed_write_leaves_previous_snapshot(spark, tmp_path):
    # Person key 0 gets the greatest existing hold id, which is taken: the write fails.
    store = new_store(
        spark, tmp_path,
        appointments=frame(spark, "appointments", [appt(0, "001", None)]),
        holds=frame(spark, "holds", [hold(7, 5, "10")]),
    )
    before = store.version()
    with pytest.raises(Exception, match="collides"):
        jobs.place_seminar_holds(store, dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 12))
    reader = SnapshotStore(spark, store.root)
    assert reader.version() == before
    assert [r["hold_id"] for r in reader.read("holds").collect()] == [7]


def test_append_and_delete_by_key(spark, tmp_path):
    store = new_store(spark, tmp_path, holds=frame(spark, "holds", [hold(1, 1), hold(2, 2)]))
    store.append_rows("holds", frame(spark, "holds", [hold(3, 3)]))
    store.delete_by_key("holds", spark.createDataFrame([(2,)], "hold_id bigint"), ["hold_id"])
    assert sorted(r["hold_id"] for r in store.read("holds").collect()) == [1, 3]


def test_an_emptied_table_stays_known_to_new_readers(spark, tmp_path):
    store = new_store(spark, tmp_path, holds=frame(spark, "holds", [hold(1, 1)]))
    store.publish(replaced={"holds": []})
    reader = SnapshotStore(spark, store.root)
    assert reader.has("holds")
    assert reader.read("holds", SCHEMAS["holds"]).count() == 0


def test_due_notices_are_logged_once(spark, data_root):
    location = f"{data_root}/sf0.001"
    store = SnapshotStore(spark, work_dir(spark, "due-notices"), fresh=True)
    store.attach({t: table_path(location, t) for t in ("appointments", "sent_notices")})
    inputs = [load_table(spark, location, t) for t in ("people", "templates", "notice_calendar")]
    first, second = (jobs.log_due_notices(store, *inputs, dt.datetime(2026, 1, 20)).counts["due"] for _ in range(2))
    assert first > 0 and second == 0
    ids = store.read("sent_notices").distinct().groupBy("notice_id").count()
    assert ids.filter("count > 1").count() == 0

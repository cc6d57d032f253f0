"""Streams: any in-order split of the log into batches, restarts and repeated batches give the same result."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow.operators.results import apply_result_updates
from cohortflow.plans import jobs
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.streaming import results as streams
from tests.tables import frame
from tests.test_replay import CODES, generated, simulate
from cohortflow.operators.results import BY_ARRIVAL

ARROW_SCHEMA = pa.schema([
    ("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("person_id", pa.int64()),
    ("req_code", pa.string()), ("result_code", pa.string()), ("source", pa.string()),
])


def write_chunks(folder, log, chunks, start=0):
    """Write the log, in arrival order, as ``chunks`` files with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted(log, key=lambda e: e["event_id"])
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"chunk-{start + i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(part, schema=ARROW_SCHEMA), path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def new_store(spark, tmp_path, **tables):
    store = SnapshotStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:8]}"), fresh=True)
    if tables:
        store.publish(replaced={n: store.write_part(n, df) for n, df in tables.items()})
    return store


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedupe_stream_passes_each_event_once_across_batches_and_restarts(spark, tmp_path):
    _, _, log = generated(7, events=120)
    src = str(tmp_path / "src")
    write_chunks(src, log[:60], 3)
    store = new_store(spark, tmp_path)
    ckpt = f"{store.root}/progress"
    stream = lambda: streams.read_result_stream(spark, src, max_files_per_trigger=1)
    run(streams.dedupe_result_stream(stream(), store, ckpt, available_now=True))
    # Restart with more files, one of which re-delivers earlier events.
    write_chunks(src, log[60:] + log[:10], 2, start=3)
    run(streams.dedupe_result_stream(stream(), store, ckpt, available_now=True))
    got = sorted(r["event_id"] for r in store.read("events").collect())
    assert got == sorted({e["event_id"] for e in log})


def test_appointment_state_stream_equals_batch_apply(spark, tmp_path):
    appts, _, log = generated(8)
    src = str(tmp_path / "src")
    write_chunks(src, log, 4)
    a = frame(spark, "appointments", appts)
    store = new_store(spark, tmp_path, base_appointments=a)
    run(streams.stream_appointment_state(
        streams.read_result_stream(spark, src, max_files_per_trigger=1), store, f"{store.root}/progress",
        available_now=True))
    want = apply_result_updates(a, frame(spark, "result_updates", log))
    as_text = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert as_text(store.read("appointments").select(*a.columns)) == as_text(want)


def _release_stream(spark, tmp_path, appts, holds, log, chunks_before, chunks_after):
    src = str(tmp_path / f"src-{uuid.uuid4().hex[:6]}")
    rows = sorted({e["event_id"]: e for e in log}.values(), key=lambda e: e["event_id"])
    cut = len(rows) // 2
    write_chunks(src, rows[:cut], chunks_before)
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", appts),
                      holds=frame(spark, "holds", holds))
    ckpt = f"{store.root}/progress"
    stream = lambda: streams.read_result_stream(spark, src, max_files_per_trigger=1)
    run(streams.stream_hold_releases(stream(), store, ckpt, available_now=True, buckets=3))
    write_chunks(src, rows[cut:] + rows[:5], chunks_after, start=chunks_before)
    run(streams.stream_hold_releases(stream(), store, ckpt, available_now=True, buckets=3))
    return store


def test_hold_release_stream_matches_simulation_for_any_split(spark, tmp_path):
    appts, holds, log = generated(9)
    want = {h: (p, e) for h, (p, e, _) in simulate(appts, holds, log, BY_ARRIVAL).items()}
    for before, after in ((1, 1), (3, 4)):
        store = _release_stream(spark, tmp_path, appts, holds, log, before, after)
        got = {r["hold_id"]: (r["person_id"], r["event_id"]) for r in store.read("hold_releases").collect()}
        assert got == want
        kept = {r["hold_id"] for r in store.read("holds").collect()}
        assert kept == {h["hold_id"] for h in holds} - set(want)


def test_repeated_batch_changes_nothing(spark, tmp_path):
    appts, holds, log = generated(10)
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", appts),
                      holds=frame(spark, "holds", holds))
    streams.prepare_hold_release(store)
    handle = streams.hold_release_batch(store, buckets=2)
    batch = frame(spark, "result_updates", log)
    handle(batch, 0)
    snapshot = store.tables()
    assert store.read("hold_releases").count() > 0
    handle(batch, 0)
    assert store.tables() == snapshot


def test_continuous_trigger_processes_what_arrives(spark, tmp_path):
    _, _, log = generated(12, events=60)
    src = str(tmp_path / "src")
    write_chunks(src, log[:30], 2)
    store = new_store(spark, tmp_path)
    query = streams.dedupe_result_stream(
        streams.read_result_stream(spark, src), store, f"{store.root}/progress", processing_time="1 second")
    try:
        query.processAllAvailable()
        write_chunks(src, log[30:], 2, start=2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["event_id"] for r in store.read("events").collect()) == sorted({e["event_id"] for e in log})


def open_pairs(people):
    return [{"person_id": p, "req_code": c} for p in people for c in CODES]


def attended(person, first_event, codes=CODES):
    ts = dt.datetime(2025, 9, 1)
    return [{"event_id": first_event + i, "ts": ts + dt.timedelta(minutes=first_event + i), "person_id": person,
             "req_code": c, "result_code": "ATT", "source": "kiosk"} for i, c in enumerate(codes)]


def hold(person):
    return {"hold_id": 10 * person, "person_id": person, "hold_code": "99"}


@pytest.fixture
def shared(spark, tmp_path):
    """A store of two open people with holds, and a function that lets its release stream run over more events."""
    store = new_store(spark, tmp_path, appointments=frame(spark, "appointments", open_pairs((1, 2))),
                      holds=frame(spark, "holds", [hold(1), hold(2)]))
    src, files = str(tmp_path / "log"), []

    def release(events, checkpoint="progress"):
        write_chunks(src, events, 1, start=len(files))
        files.append(events)
        run(streams.stream_hold_releases(
            streams.read_result_stream(spark, src), store, f"{store.root}/{checkpoint}", available_now=True))
        return {r["hold_id"]: r["event_id"] for r in store.read("hold_releases").collect()}

    return store, src, release


def test_release_stream_sees_what_a_job_wrote_to_appointments(spark, shared):
    store, _, release = shared
    assert release(attended(1, 100)) == {10: 103}
    jobs.apply_result_updates(store, frame(spark, "result_updates", attended(2, 200, ("001", "002"))))
    assert release(attended(2, 300, ("003", "004"))) == {10: 103, 20: 301}


def test_release_stream_sees_a_hold_placed_after_it_started(spark, shared):
    store, _, release = shared
    store.append_rows("appointments", frame(spark, "appointments", open_pairs((3,))))
    release(attended(1, 100))
    placed = jobs.place_seminar_holds(store, dt.datetime(2026, 1, 20), dt.datetime(2026, 1, 12)).output.collect()
    assert [r["person_id"] for r in placed] == [3]
    assert placed[0]["hold_id"] not in (10, 20), "not the id of a released hold either"
    assert placed[0]["hold_id"] in release(attended(3, 200))


def test_two_streams_on_one_store_do_not_hide_each_others_batches(spark, shared):
    store, src, release = shared
    write_chunks(src, attended(1, 100) + attended(2, 200), 3, start=50)
    run(streams.dedupe_result_stream(
        streams.read_result_stream(spark, src, max_files_per_trigger=1), store, f"{store.root}/dedupe", available_now=True))
    assert release(attended(1, 100)) == {10: 103, 20: 203}
    assert store.read("events").count() == 8


def test_sweep_and_stream_keep_their_own_audit_tables(spark, shared):
    store, _, release = shared
    jobs.apply_result_updates(store, frame(spark, "result_updates", attended(1, 50)))
    assert jobs.release_seminar_holds(store).counts["released"] == 1
    assert release(attended(2, 200)) == {20: 203}
    assert [r["hold_id"] for r in store.read("released_holds").collect()] == [10]


def test_release_stream_shuffles_only_what_it_needs_and_goes_on_from_a_checkpoint_that_had_more(spark, shared, capsys):
    store, src, _ = shared
    stream = lambda: streams.read_result_stream(spark, src)
    streams.prepare_hold_release(store)
    write_chunks(src, attended(1, 100) + attended(2, 200, ("001", "002")), 1)
    run(streams._start(stream().dropDuplicates(["event_id"]), streams.hold_release_batch(store), f"{store.root}/progress", True, None))
    write_chunks(src, attended(1, 100) + attended(2, 300, ("003", "004")), 1, start=1)
    query = streams.stream_hold_releases(stream(), store, f"{store.root}/progress", available_now=True)
    run(query)
    assert {r["hold_id"]: r["event_id"] for r in store.read("hold_releases").collect()} == {10: 103, 20: 301}
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "result_code" in plan and "source#" not in plan


def test_new_checkpoint_on_an_old_store_goes_on(shared):
    store, _, release = shared
    release(attended(1, 100))
    assert release(attended(2, 200), checkpoint="second") == {10: 103, 20: 203}


def test_events_delivered_again_in_a_later_batch_change_nothing(shared):
    store, _, release = shared
    release(attended(1, 100) + attended(2, 200, ("001", "002")))
    snapshot = store.tables()
    assert release(attended(1, 100)) == {10: 103}
    assert store.tables() == snapshot


def test_old_snapshots_go_and_readers_see_no_change(spark, tmp_path):
    given = new_store(spark, tmp_path, appointments=frame(spark, "appointments", open_pairs((9,))))
    store = new_store(spark, tmp_path)
    store.attach({"appointments": given.part_path("appointments", given.tables()["appointments"][0])})
    for person in range(1, 6):
        store.append_rows("holds", frame(spark, "holds", [hold(person)]))
        store.put("appointments", frame(spark, "appointments", open_pairs((person,))))
    reader = SnapshotStore(spark, store.root)
    assert store.remove_old_snapshots(keep=2) == 3  # the appointments of persons 1 to 3
    assert reader.read("holds").count() == 5 and reader.read("appointments").count() == len(CODES)
    assert SnapshotStore(spark, store.root).tables() == store.tables()
    assert given.read("appointments").count() == len(CODES), "a table from elsewhere stays"

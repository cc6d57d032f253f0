"""When the batch that covers an event was done."""

from cohortflow.operators.latency import with_finish_times
from tests.tables import TS, frame


def test_first_finished_batch_that_covers_the_event(spark):
    at = lambda hour: TS(2025, 9, 1, hour)
    batches = frame(spark, "stream_batches", [
        {"batch_id": 1, "last_event_id": 10, "finished_ts": at(3)},
        {"batch_id": 2, "last_event_id": 20, "finished_ts": None},  # broke off
        {"batch_id": 3, "last_event_id": 30, "finished_ts": at(5)},
        {"batch_id": 4, "last_event_id": 40, "finished_ts": at(4)},  # done before the one ahead of it
    ])
    events = frame(spark, "result_updates", [{"event_id": n, "ts": at(1)} for n in (5, 10, 11, 20, 30, 35, 41)])
    for buckets in (1, 3, 20):
        found = {r.event_id: r.finished_ts for r in with_finish_times(events, batches, buckets).collect()}
        assert found == {5: at(3), 10: at(3), 11: at(4), 20: at(4), 30: at(4), 35: at(4), 41: None}

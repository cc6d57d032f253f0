"""Spans of results over two time axes, against a replay of what was known at each moment. All rows are made up."""

import datetime as dt
import random

import pytest

from cohortflow.operators import bitemporal
from cohortflow.operators.bitemporal import result_history, with_next_in_turn
from tests.tables import TS, frame
from tests.test_plans import plan_text

START = TS(2025, 9, 1)


def spans_known_at(events, moment):
    """The spans of one pair by the events known at ``moment``: (event_id, from, to)."""
    known = sorted((ts, event_id) for event_id, ts, since in events if since <= moment)
    ends = [ts for ts, _ in known[1:]] + [None]
    return [(event_id, ts, end) for (ts, event_id), end in zip(known, ends) if ts != end]


@pytest.mark.parametrize("buckets", [7, None])
@pytest.mark.parametrize("lateness", [0, 3, 40, 1000])
def test_history_equals_a_replay_at_every_moment(spark, lateness, buckets):
    """One pair, over many slices or in one; events come up to ``lateness`` hours late, some at equal times."""
    rng = random.Random(lateness)
    happened = sorted((hour + rng.randint(0, lateness), hour) for hour in (rng.randint(0, 150) for _ in range(200)))
    events = [(n, START + dt.timedelta(hours=hour), START + dt.timedelta(hours=2000 + n // 3)) for n, (_, hour) in enumerate(happened)]
    log = [{"event_id": n, "ts": ts, "person_id": 1, "req_code": "001", "result_code": "ATT", "source": "x"} for n, ts, _ in events]
    batches = [{"batch_id": n, "last_event_id": 3 * n + 2, "finished_ts": START + dt.timedelta(hours=2000 + n)} for n in range(67)]
    appointments = frame(spark, "appointments", [{"person_id": 1, "req_code": "001"}])
    found = result_history(appointments, frame(spark, "result_updates", log), frame(spark, "stream_batches", batches), buckets=buckets).collect()
    for moment in {since for *_, since in events}:
        now = [r for r in found if r.known_from <= moment and (r.known_to is None or moment < r.known_to)]
        spans = sorted(((r.event_id, r.valid_from, r.valid_to) for r in now), key=lambda s: s[1])
        assert spans == spans_known_at(events, moment)
    # Each period is as long as it can be.
    ends = {(r.event_id, r.valid_to, r.known_to) for r in found}
    assert not any((r.event_id, r.valid_to, r.known_from) in ends for r in found)


def test_busy_pairs_and_odd_rows_give_the_same_history_by_every_way(spark, monkeypatch):
    """One pair has most results; some come twice, have no result, no appointment or are in no finished batch."""
    rng = random.Random(5)
    owner = lambda n: (1, "001") if n % 3 else (rng.randint(2, 9), rng.choice(["001", "002", "777"]))
    log = [
        {"event_id": n, "ts": START + dt.timedelta(hours=rng.randint(0, 90)), "person_id": person, "req_code": code,
         "result_code": rng.choice(["ATT", "", None]), "source": "x"}
        for n in range(240) for person, code in [owner(n)]
    ]
    log += rng.sample(log, 60)
    batches = [{"batch_id": n, "last_event_id": 9 * n, "finished_ts": START + dt.timedelta(hours=200 + n) if n % 4 else None} for n in range(24)]
    appointments = [{"person_id": person, "req_code": code} for person in range(1, 8) for code in ("001", "002", "777", None)]
    tables = [frame(spark, name, rows) for name, rows in (("appointments", appointments * 2), ("result_updates", log), ("stream_batches", batches))]
    found = lambda **how: sorted(map(repr, result_history(*tables, **how).collect()))

    usual = found()
    assert len(usual) > 100 and usual == found(buckets=5)
    monkeypatch.setattr(bitemporal, "MANY_EVENTS", 80)  # only the busy pair is scanned in slices
    assert usual == found()


def test_next_in_turn_moves_each_result_once(spark):
    events = spark.createDataFrame([], "person_id long, req_code string, event_id long, ts timestamp_ntz, known_from timestamp_ntz")
    plan = plan_text(with_next_in_turn(events.repartition("person_id", "req_code")))
    assert plan.count("\nExchange") + plan.count(") Exchange") == 1 and "Join" not in plan

"""The bucketed replay against a brute-force event-by-event simulation on generated logs."""

import datetime as dt
import os
import random
import re

import pytest
from cohortflow.operators.results import BY_TIME, late_result_events
from tests.tables import frame

CODES = ("001", "002", "003", "004")


def generated(seed: int, people: int = 12, events: int = 160):
    """Random appointments, holds and a result log with ties, late arrivals, copies and NULL results."""
    rng = random.Random(seed)
    appts, holds = [], []
    for p in range(1, people + 1):
        for c in CODES + ("005",):
            if rng.random() < 0.9:
                for _ in range(rng.choice((1, 1, 2))):
                    appts.append({"person_id": p, "appt_date": dt.date(2091, 12, 31), "from_time": 1230,
                                  "to_time": 1700, "req_code": c,
                                  "result_code": rng.choice(("ATT", "ATT", "NOS", None, "att")),
                                  "activity_ts": dt.datetime(2025, 1, 1)})
        for h in range(rng.choice((0, 1, 2))):
            holds.append({"hold_id": p * 10 + h, "person_id": p, "hold_code": rng.choice(("99", "99", "10")),
                          "from_ts": dt.datetime(2025, 1, 1), "origin_user": "x"})
    log = []
    base = dt.datetime(2025, 9, 1)
    hot = 1  # one person owns a large share of the log
    for i in range(events):
        p = hot if rng.random() < 0.35 else rng.randint(1, people + 2)
        ts = base + dt.timedelta(minutes=rng.randint(0, 400))
        row = {"event_id": 1000 + i, "ts": ts, "person_id": p, "req_code": rng.choice(CODES + ("005",)),
               "result_code": rng.choice(("ATT", "ATT", "ATT", "NOS", None)), "source": "kiosk"}
        log.append(row)
        if rng.random() < 0.1:
            log.append(dict(row))
    return appts, holds, log


def simulate(appts, holds, log, order):
    """Apply events one at a time and sweep after each; release is one-way.

    The first event also releases people complete before it, even if it revokes one of them.
    """
    state = [dict(a) for a in appts]
    events = {e["event_id"]: e for e in log}.values()
    key = (lambda e: (e["ts"], e["event_id"])) if order == BY_TIME else (lambda e: e["event_id"])
    released = {}

    def complete():
        have = {(a["person_id"], a["req_code"]) for a in state if a["result_code"] == "ATT"}
        return {p for p, _ in have if all((p, c) in have for c in CODES)}

    before = complete()
    for e in sorted(events, key=key):
        for a in state:
            if a["person_id"] == e["person_id"] and a["req_code"] == e["req_code"]:
                a["result_code"] = e["result_code"]
        done, before = complete() | before, set()
        for h in holds:
            if h["hold_code"] == "99" and h["person_id"] in done and h["hold_id"] not in released:
                released[h["hold_id"]] = (h["person_id"], e["event_id"], e["ts"])
    return released


def test_late_events_match_brute_force(spark):
    _, _, log = generated(5, events=300)
    got = {r["event_id"]: r["behind_seconds"] for r in late_result_events(
        frame(spark, "result_updates", log), buckets=7).collect()}
    events = sorted({e["event_id"]: e for e in log}.values(), key=lambda e: e["event_id"])
    want, top = {}, None
    for e in events:
        if top is not None and top > e["ts"]:
            want[e["event_id"]] = int((top - e["ts"]).total_seconds())
        top = e["ts"] if top is None else max(top, e["ts"])
    assert got == want

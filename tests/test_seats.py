"""Seats in limited sessions: no session over capacity, no overlap, and no seat free that someone waits for."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cohortflow.plans import jobs
from cohortflow.sources.snapshots import SnapshotStore
from tests.tables import frame

AS_OF = dt.datetime(2026, 1, 20)
CODES = ["001", "002", "003", "004"]


def generated(seed):
    """Made-up appointments: few days and times, so that sessions overlap and seats run out."""
    draw = random.Random(seed)
    campuses = {p: draw.choice([None, 1, 1, 1, 2, 3]) for p in range(1, 150)}
    rows = []
    for person in campuses:
        for code in CODES:
            at = draw.choice([900, 930, 1000, 1300])
            day = dt.date(2025, 10, 1) + dt.timedelta(days=draw.randrange(4 if seed % 2 else 40))
            if draw.random() < 0.6:
                rows.append({"person_id": person, "req_code": code, "appt_date": day, "from_time": at, "to_time": at + 100,
                             "result_code": draw.choice(["ATT", "NOS", None])})
    rows += [dict(r) for r in rows[:20]]
    edge = [dt.date(2025, 1, 21), dt.date(2025, 1, 22), dt.date(2026, 1, 19), dt.date(2026, 1, 20)]
    rows += [{"person_id": 1, "req_code": "001", "appt_date": day, "from_time": 1800, "to_time": 1900} for day in edge]
    return campuses, rows


def check_laws(found, campuses, rows):
    overlap = lambda a, b: a[2] == b[2] and a[3] < b[4] and b[3] < a[4]
    year = dt.timedelta(days=364)
    there = {(campuses[r["person_id"]], r["req_code"], r["appt_date"] + year, r["from_time"], r["to_time"], r["person_id"])
             for r in rows if campuses[r["person_id"]] and dt.date(2025, 1, 22) <= r["appt_date"] <= dt.date(2026, 1, 19)}
    seats = Counter(s[:5] for s in there)
    attended = {(r["person_id"], r["req_code"]) for r in rows if r.get("result_code") == "ATT"}
    wanted = {(r["person_id"], c) for r in rows for c in CODES} - attended
    assert sorted((r.person_id, r.req_code) for r in found) == sorted(wanted)
    of, used = defaultdict(dict), Counter()
    for r in found:
        if r.session_date:
            of[r.person_id][r.req_code] = (r.campus, r.req_code, r.session_date, r.from_time, r.to_time)
            used[of[r.person_id][r.req_code]] += 1
    assert all(n <= seats[s] for s, n in used.items())
    for r in found:
        own = of[r.person_id].get(r.req_code)
        others = [s for code, s in of[r.person_id].items() if code != r.req_code]
        assert not own or not any(overlap(own, s) for s in others)
        free = [s for s in seats if s[1] == r.req_code and used[s] < seats[s] and not any(overlap(s, o) for o in others)]
        assert own or not free
        assert not own or own[0] == campuses[r.person_id] or not [s for s in free if s[0] == campuses[r.person_id]]
    return sum(used.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_seats_are_fair_and_stay_given(spark, tmp_path, seed):
    campuses, rows = generated(seed)
    store = SnapshotStore(spark, str(tmp_path / "store"), fresh=True)
    store.put("appointments", frame(spark, "appointments", rows))
    people = frame(spark, "people", [{"person_id": p, "campus": c} for p, c in campuses.items()])
    first = jobs.assign_seminar_seats(store, people, AS_OF)
    found = first.output.collect()
    assert first.counts["seated"] == check_laws(found, campuses, rows) > 50
    again = jobs.assign_seminar_seats(store, people, AS_OF)
    assert again.counts["seated"] == 0 and sorted(again.output.collect()) == sorted(found)

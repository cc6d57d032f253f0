"""Small random input tables dense in edge cases, written as Parquet. All rows are made up for tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from cohortflow.schemas import SCHEMAS

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
          "timestamp_ntz": pa.timestamp("us"), "date": pa.date32()}

TERMS = [
    ("000000", dt.datetime(1900, 1, 1)), ("202410", dt.datetime(2024, 5, 8)), ("202530", dt.datetime(2026, 1, 20)),
    ("202540", dt.datetime(2026, 1, 14)), ("202610", dt.datetime(2026, 5, 8)), ("202615", dt.datetime(2026, 3, 10)),
    ("202620", dt.datetime(2026, 7, 31)), ("202640", None), ("999999", dt.datetime(2099, 12, 31)),
]
TYPES = ["N", "N", "N", "D", "D", "C", "R", "F", "T", None, "n", " N"]
CODES = ["001", "002", "003", "004", "005", None]
RESULTS = ["ATT", "ATT", "ATT", "NOS", "CAN", None, "att", "ATT "]


def _write(folder: str, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    cols = schema.fieldNames()
    table = pa.Table.from_pylist([{c: r.get(c) for c in cols} for r in rows], schema=arrow)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_random_tables(folder: str, seed: int, people: int = 60) -> None:
    rng = random.Random(seed)
    pick = rng.choice
    ids = list(range(1, people + 1))
    terms = [t for t, _ in TERMS] + [None, "202720"]
    base = dt.datetime(2025, 9, 1)

    _write(folder, "terms", [{"term_code": t, "description": t, "start_ts": dt.datetime(2000, 1, 1), "end_ts": e}
                             for t, e in TERMS])
    _write(folder, "people", [{"person_id": p, "name": pick(["Ana", None, "<<2>>", "$1 & \\", "Lee  Ng"]),
                               "campus": pick([None, 1, 2, 3, 4, 5])} for p in ids if rng.random() < 0.9])
    clean = {p for p in ids if rng.random() < 0.35}
    history = []
    for p in ids:
        if p in clean:
            history.append({"person_id": p, "term_code": pick(["202610", "202620"]),
                            "student_type": pick(["N", "D"]), "level_code": "UG", "activity_ts": base})
            continue
        for _ in range(rng.randint(0, 4)):
            history.append({"person_id": p, "term_code": pick(terms), "student_type": pick(TYPES),
                            "level_code": "UG", "activity_ts": base})
    history += [dict(r) for r in history if rng.random() < 0.1]
    _write(folder, "learner_history", history)
    gpa = {}
    for p in ids:
        if rng.random() < 0.3 and p not in clean:
            gpa[(p, "I")] = {"person_id": p, "level_code": pick(["UG", "UG", "CE"]), "gpa_type": "I",
                             "hours_earned": 3.0, "gpa": pick([None, 3.1])}
    _write(folder, "level_gpa", list(gpa.values()))
    inst, courses = [], []
    for p in ids:
        if rng.random() < 0.4 and p not in clean:
            for seq in range(1, rng.randint(1, 3) + 1):
                if rng.random() < 0.8:
                    inst.append({"person_id": p, "institution_seq": seq,
                                 "source_code": pick(["AP", "AP", "123456", "", None, "ap", "CLEP"]),
                                 "entered_ts": base})
            for c in range(1, rng.randint(1, 4) + 1):
                courses.append({"person_id": p, "institution_seq": pick([1, 2, 3, None]), "course_seq": c,
                                "subject": "ENG", "course_number": "101", "credit_hours": 3.0})
    _write(folder, "transfer_institutions", inst)
    _write(folder, "transfer_courses", courses)
    standing = {(p, "UG", "202410"): {"person_id": p, "level_code": "UG", "term_code": "202410", "class_code": "FR"}
                for p in clean}
    for p in ids:
        for _ in range(0 if p in clean else rng.randint(0, 2)):
            key = (p, pick(["UG", "UG", "CE"]), pick(["202410", "202610", "999999", "202720"]))
            standing[key] = {"person_id": key[0], "level_code": key[1], "term_code": key[2],
                             "class_code": pick(["FR", "FR", "SO", None])}
    _write(folder, "class_standing", list(standing.values()))
    appts = []
    for p in ids:
        for _ in range(rng.randint(0, 6)):
            code = pick(CODES)
            appts.append({"person_id": p, "appt_date": dt.date(2091, 12, 31), "from_time": 1230, "to_time": 1700,
                          "req_code": code, "result_code": pick(RESULTS), "activity_ts": base})
        if rng.random() < 0.3:
            appts += [{"person_id": p, "appt_date": dt.date(2025, 10, 1), "from_time": 900, "to_time": 1000,
                       "req_code": c, "result_code": "ATT", "activity_ts": base} for c in CODES[:4]]
    appts += [dict(r) for r in appts if rng.random() < 0.05]
    _write(folder, "appointments", appts)
    holds, hid = [], 100
    for p in ids:
        for _ in range(rng.choice([0, 1, 1, 2])):
            hid += rng.randint(1, 5)
            holds.append({"hold_id": hid, "person_id": p, "hold_code": pick(["99", "99", "10", "RH"]),
                          "from_ts": base, "origin_user": "registrar"})
    _write(folder, "holds", holds)
    apps = []
    for p in ids:
        for n in range(1, rng.randint(1, 3) + 1):
            apps.append({"person_id": p, "appl_no": n, "term_code": pick([t for t in terms if t]),
                         "admit_code": pick(["FR", "DE", "TR", None]), "student_type": pick(["N", "D", "T", None]),
                         "appl_ts": base})
    _write(folder, "applications", apps)
    log, eid = [], 10_000
    for _ in range(people * 6):
        eid += rng.randint(1, 3)
        log.append({"event_id": eid, "ts": base + dt.timedelta(hours=rng.randint(0, 300)),
                    "person_id": pick(ids + [999]), "req_code": pick(CODES[:5]),
                    "result_code": pick(["ATT", "ATT", "NOS", None, "att"]), "source": pick(["kiosk-01", "kiosk-02", "kiosk-02", None])})
    log += [dict(r) for r in log if rng.random() < 0.05]
    _write(folder, "result_updates", log)
    templates = [{"id": f"seminar_notice_{s}_camp_{c}", "label": f"Notice {s}", "subject": f"Seminars {s}",
                  "text": "Dear <<1>>,\r\nplease attend:\n<<2>>\r\n<<3>> & $1"} for s in range(1, 5) for c in range(2, 6)]
    templates += [{"id": "seminar_notice_draft"}, {"id": "advising_camp_2", "text": "x\r\ny", "label": "A"}]
    _write(folder, "templates", templates)
    stages = [(dt.datetime(2025, 8, 20), 1), (dt.datetime(2025, 9, 8), 2), (dt.datetime(2025, 9, 20), 3), (dt.datetime(2027, 1, 1), 4)]
    _write(folder, "notice_calendar", [{"start_ts": ts, "stage": stage} for ts, stage in stages])
    # Notices at the same moment, before the season and the log, at events' own times, and of no stage.
    sent = [{"notice_id": n, "person_id": pick(ids + [999]), "stage": pick([1, 2, 3, 4, None]),
             "sent_ts": base + dt.timedelta(hours=rng.randint(-400, 400))} for n in range(people * 3)]
    sent.sort(key=lambda r: r["sent_ts"])
    sent = [r | {"notice_id": n} for n, r in enumerate(sent)]
    _write(folder, "sent_notices", sent + [dict(r) for r in sent if rng.random() < 0.05])
    # Batches that broke off, one that ends with the very event, and events after the last batch.
    batches, last = [], 10_000
    while last < eid - 60:
        last = pick([last + rng.randint(1, 40), min(e["event_id"] for e in log if e["event_id"] > last)])
        batches.append({"batch_id": len(batches), "last_event_id": last,
                        "finished_ts": None if rng.random() < 0.2 else base + dt.timedelta(hours=last - 10_000 + rng.randint(-5, 5))})
    _write(folder, "stream_batches", batches)
    # Typing variants of a few names, shared contacts, fillers and gaps.
    names = ["Ana Lee", "ana  lee", "Ann Lee", "Anna Leigh", "Bo Li", "B\u00f6 Li", "Li", None, "", "\u00a0"]
    registered = [{"person_id": p, "full_name": pick(names), "birth_date": pick([dt.date(2007, 1, 2), dt.date(2007, 1, 3), None]),
                   "email": pick([f"p{p // 3}@example.org", f" P{p // 3}@Example.org", "none@example.org", "", None]),
                   "phone": pick([f"555-01{p // 4:02}", f"(555) 01{p // 4:02}", "000-000-0000", "x", None])} for p in ids]
    _write(folder, "registrations", registered)

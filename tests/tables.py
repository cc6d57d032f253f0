"""Builders for small input tables that tests write by hand."""

from __future__ import annotations

import datetime as dt

from cohortflow.schemas import SCHEMAS

TS = dt.datetime


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def history(spark, spec: dict[int, str]):
    """``{person: "202310:R 202420:N"}``; ``NULL`` stands for a NULL term or type."""
    rows = []
    for pid, text in spec.items():
        for i, item in enumerate(text.split()):
            term, typ = item.split(":")
            rows.append({
                "person_id": pid,
                "term_code": None if term == "NULL" else term,
                "student_type": None if typ == "NULL" else typ,
                "level_code": "UG",
                "activity_ts": TS(2023, 1, 1) + dt.timedelta(days=i),
            })
    return frame(spark, "learner_history", rows)


def terms(spark):
    """Terms around a run on 2024-01-15: 202420 and 202430 active, 202410 ends exactly then."""
    spec = [
        ("202310", TS(2023, 5, 8)),
        ("202410", TS(2024, 1, 15)),
        ("202420", TS(2024, 7, 31)),
        ("202430", TS(2024, 12, 12)),
        ("202515", TS(2025, 3, 10)),
        ("202540", None),
    ]
    return frame(spark, "terms", [
        {"term_code": c, "description": c, "start_ts": TS(2020, 1, 1), "end_ts": e} for c, e in spec
    ])

"""Declared schemas of the input tables; sources are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "people": _struct(("person_id", _L), ("name", _S), ("campus", _I)),
    "terms": _struct(("term_code", _S), ("description", _S), ("start_ts", _TS), ("end_ts", _TS)),
    "learner_history": _struct(
        ("person_id", _L), ("term_code", _S), ("student_type", _S), ("level_code", _S), ("activity_ts", _TS)
    ),
    "level_gpa": _struct(
        ("person_id", _L), ("level_code", _S), ("gpa_type", _S), ("hours_earned", _D), ("gpa", _D)
    ),
    "transfer_institutions": _struct(
        ("person_id", _L), ("institution_seq", _I), ("source_code", _S), ("entered_ts", _TS)
    ),
    "transfer_courses": _struct(
        ("person_id", _L), ("institution_seq", _I), ("course_seq", _I), ("subject", _S),
        ("course_number", _S), ("credit_hours", _D),
    ),
    "class_standing": _struct(("person_id", _L), ("level_code", _S), ("term_code", _S), ("class_code", _S)),
    "appointments": _struct(
        ("person_id", _L), ("appt_date", _DATE), ("from_time", _I), ("to_time", _I), ("reserved_5", _S),
        ("req_code", _S), ("result_code", _S), ("reserved_8", _S), ("reserved_9", _S), ("activity_ts", _TS),
    ),
    "holds": _struct(
        ("hold_id", _L), ("person_id", _L), ("hold_code", _S), ("from_ts", _TS), ("to_ts", _TS),
        ("reason", _S), ("origin_user", _S),
    ),
    "applications": _struct(
        ("person_id", _L), ("appl_no", _I), ("term_code", _S), ("admit_code", _S), ("student_type", _S),
        ("appl_ts", _TS),
    ),
    "result_updates": _struct(
        ("event_id", _L), ("ts", _TS), ("person_id", _L), ("req_code", _S), ("result_code", _S), ("source", _S)
    ),
    "templates": _struct(("id", _S), ("label", _S), ("text", _S), ("subject", _S)),
    "notice_calendar": _struct(("start_ts", _TS), ("stage", _I)),
    "sent_notices": _struct(("notice_id", _L), ("person_id", _L), ("stage", _I), ("sent_ts", _TS)),
    "registrations": _struct(("person_id", _L), ("full_name", _S), ("birth_date", _DATE), ("email", _S), ("phone", _S)),
    "stream_batches": _struct(("batch_id", _L), ("last_event_id", _L), ("finished_ts", _TS)),
}

APPOINTMENT_COLUMNS: list[str] = SCHEMAS["appointments"].fieldNames()

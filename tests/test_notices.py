"""Notice stage and template choice, and one-pass slot filling."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from cohortflow.functions import fill_slots
from cohortflow.operators.notices import load_templates, render_notices, select_notice_template
from tests.tables import frame

STAGES = {1: dt.datetime(2025, 10, 6), 2: dt.datetime(2025, 11, 3), 3: dt.datetime(2025, 12, 1),
          4: dt.datetime(2026, 1, 12)}


def fill(spark, text, name, extra=None):
    df = spark.createDataFrame([(text, name)], "text string, name string")
    values = {1: F.col("name"), 2: F.lit("Seminar 1\nSeminar 3\n")}
    values.update(extra or {})
    return df.select(fill_slots(F.col("text"), values).alias("out")).first()["out"]


def test_values_are_inserted_verbatim_and_never_expanded(spark):
    # Names made up for the test, holding slot tokens and regex replacement syntax.
    for name in ["<<2>>", "$1", "a\\b", "R&D", "<<1>> again"]:
        assert fill(spark, "Dear <<1>>,\n<<2>>done", name) == f"Dear {name},\nSeminar 1\nSeminar 3\ndone"


def test_null_name_gives_empty_and_unknown_slots_stay(spark):
    assert fill(spark, "Hi <<1>>! <<3>> <<2>>", None) == "Hi ! <<3>> Seminar 1\nSeminar 3\n"
    assert fill(spark, "no slots", "x") == "no slots"
    assert fill(spark, "<<1>><<1>>", "ab") == "abab"
    assert fill(spark, None, "x") is None


def _selection(spark, as_of, campus):
    open_people = spark.createDataFrame([(1, ["001", "003"])], "person_id bigint, open_codes array<string>")
    people = frame(spark, "people", [{"person_id": 1, "name": "Ana", "campus": campus}])
    templates = frame(spark, "templates", [
        {"id": f"seminar_notice_{s}_camp_{c}", "label": "L", "subject": f"S{s}",
         "text": "Dear <<1>>,\r\nattend:\r\n<<2>>bye"}
        for s in range(1, 5) for c in range(2, 6)
    ])
    return select_notice_template(open_people, people, templates, STAGES, as_of)


def test_stage_follows_the_calendar(spark):
    assert _selection(spark, dt.datetime(2025, 10, 5), 2).count() == 0
    assert _selection(spark, dt.datetime(2025, 11, 3), 2).first()["stage"] == 2
    row = _selection(spark, dt.datetime(2026, 1, 20), 3).first()
    assert (row["stage"], row["template_id"]) == (4, "seminar_notice_4_camp_3")


def test_rendered_body_and_missing_campus_template(spark):
    body = render_notices(_selection(spark, dt.datetime(2025, 12, 2), 5)).first()
    assert body["body"] == "Dear Ana,\nattend:\nSeminar 1\nSeminar 3\nbye"
    assert body["subject"] == "S3"
    none = render_notices(_selection(spark, dt.datetime(2025, 12, 2), 1)).first()
    assert (none["template_id"], none["subject"], none["body"]) == (None, None, None)
    assert none["open_codes"] == ["001", "003"]


TOKENS = st.sampled_from(["<<1>>", "<<2>>", "<<3>>", "<<12>>", "<<", ">>", "<", "$1", "\\", "&", "\r\n", "a", " "])


@settings(max_examples=40, deadline=None)
@given(text=st.lists(TOKENS, max_size=12).map("".join), name=st.one_of(st.none(), st.lists(TOKENS, max_size=5).map("".join)))
def test_fill_slots_equals_single_pass_substitution(spark, text, name):
    # Random texts and names, made up for the test.
    table = {"1": name or "", "2": "Seminar 1\n"}
    want = re.sub(r"<<(\d+)>>", lambda m: table.get(m.group(1), m.group(0)), text)
    df = spark.createDataFrame([(text, name)], "text string, name string")
    got = df.select(fill_slots(F.col("text"), {1: F.col("name"), 2: F.lit("Seminar 1\n")}).alias("o")).first()["o"]
    assert got == want


def test_template_ids_of_another_shape_have_no_stage(spark):
    rows = [(i, "", "", "") for i in ("seminar_notice_1_camp_2", "seminar_notice_1_camp_2\n", "x", "")]
    loaded = load_templates(spark.createDataFrame(rows, "id string, label string, text string, subject string")).collect()
    assert [(r["stage"], r["campus"]) for r in loaded] == [(1, 2)] + [(None, None)] * 3

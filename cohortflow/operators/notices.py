"""Staged reminder notices for people with open requirements.

Templates are stored per stage and campus under ids of the form
``seminar_notice_<stage>_camp_<campus>``. A run picks the latest stage whose
start has passed, joins each open person's campus template (a small, size
checked broadcast), and fills the template's slots in one pass: ``<<1>>`` is
the addressee and ``<<2>>`` the list of seminars still to attend.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import fill_slots, normalize_newlines

P = "person_id"
TEMPLATE_ID_PATTERN = r"^seminar_notice_(\d+)_camp_(\d+)\z"
TEMPLATE_ID_PREFIX = "seminar_notice_"
TEMPLATE_CAMPUS_INFIX = "_camp_"


def load_templates(templates: DataFrame) -> DataFrame:
    """Templates with CR LF made LF and the stage and campus parsed from the id.

    Nothing else changes; no slot is substituted while loading. Ids of any
    other shape get NULL stage and campus.
    """
    ok = F.col("id").rlike(TEMPLATE_ID_PATTERN)
    part = lambda i: F.when(ok, F.regexp_extract("id", TEMPLATE_ID_PATTERN, i).try_cast("int"))
    return templates.select(
        "id", "label", normalize_newlines("text").alias("text"), "subject",
        part(1).alias("stage"), part(2).alias("campus"),
    )


def notice_stage(stage_starts: Mapping[int, dt.datetime], as_of: dt.datetime) -> int | None:
    """The greatest stage whose start is at or before ``as_of`` (a run parameter, not data)."""
    started = [s for s, start in stage_starts.items() if start <= as_of]
    return max(started) if started else None


def template_id(stage: int, campus: Column) -> Column:
    return F.concat(F.lit(f"{TEMPLATE_ID_PREFIX}{stage}{TEMPLATE_CAMPUS_INFIX}"), campus.cast("string"))


def select_notice_template(
    outstanding: DataFrame,
    people: DataFrame,
    templates: DataFrame,
    stage_starts: Mapping[int, dt.datetime],
    as_of: dt.datetime,
) -> DataFrame:
    """Per open person: stage reached, campus and the id of their campus template (NULL if none).

    Also carries the template's ``subject`` and normalized ``text`` and the
    person's ``name`` for rendering, so rendering needs no second join.
    No stage started gives no rows.
    """
    stage = notice_stage(stage_starts, as_of)
    open_people = outstanding.filter(F.lit(stage is not None))
    tpl = (
        load_templates(templates).select(F.col("id").alias("_tid"), "subject", "text")
    )
    withcampus = open_people.join(people.select(P, "campus", "name"), P, "left")
    picked = withcampus.withColumn("_want", template_id(stage or 0, F.col("campus"))).join(
        tpl, F.col("_want") == F.col("_tid"), "left"
    )
    return picked.select(
        P,
        F.lit(stage).cast("int").alias("stage"),
        "campus",
        F.col("_tid").alias("template_id"),
        "subject",
        "text",
        "open_codes",
        "name",
    )


def seminar_list(open_codes: Column) -> Column:
    """'Seminar k' plus LF per open code, in the order given (k is the code's number)."""
    return F.array_join(
        F.transform(
            open_codes,
            lambda c: F.concat(
                F.lit("Seminar "), F.coalesce(c.try_cast("int").cast("string"), c), F.lit("\n")
            ),
        ),
        "",
    )


def render_notices(selected: DataFrame) -> DataFrame:
    """Fill each selected template: ``<<1>>`` the person's name (NULL gives empty), ``<<2>>`` the open seminars."""
    named = selected
    body = fill_slots(F.col("text"), {1: F.col("name"), 2: seminar_list(F.col("open_codes"))})
    return named.select(P, "stage", "template_id", "subject", body.alias("body"), "open_codes")

"""Effective-dated learner history: latest records and per-person profiles.

Every per-person question is answered by ``groupBy('person_id')`` aggregates
rather than windows: aggregates combine map-side, so a person owning a large
share of the rows costs one partial row per map task instead of one huge task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import run_clock
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"


def _whole_row(df: DataFrame) -> Column:
    """The row as a struct; equal structs are identical rows (NULLs equal)."""
    return F.struct(*[F.col(c) for c in df.columns])


def latest_term(history: DataFrame) -> DataFrame:
    """Each person's greatest non-NULL term (string order); all-NULL people are absent."""
    return (
        history.groupBy(P)
        .agg(F.max("term_code").alias("term_code"))
        .filter(F.col("term_code").isNotNull())
    )


def latest_records(history: DataFrame) -> DataFrame:
    """Distinct (person, term, type) rows at each person's greatest term; ties kept."""
    rows = history.select(P, "term_code", "student_type").filter(F.col("term_code").isNotNull()).distinct()
    latest = rows.groupBy(P).agg(F.max("term_code").alias("term_code"))
    return rows.join(latest, [P, "term_code"], "left_semi")


def tied_latest_records(history: DataFrame) -> DataFrame:
    """People whose latest term holds two or more distinct types (NULL counts as one)."""
    return (
        latest_records(history)
        .groupBy(P, "term_code")
        .agg(F.count(F.lit(1)).alias("type_count"))
        .filter(F.col("type_count") >= 2)
    )


def distinct_people(df: DataFrame) -> DataFrame:
    return df.select(P).distinct()


def of_student_type(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Rows whose type is exactly one of ``types``; NULL, other case or spacing fail."""
    return df.filter(F.col("student_type").isin(*types))


def people_of_type(history: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """People with any row whose type is exactly one of ``types``, in any term."""
    return of_student_type(history, types).select(P).distinct()


def new_row_counts(history: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct rows of the new type per person (repeated identical rows once); 0 when none."""
    is_new = F.col("student_type") == policy.new_type
    return history.groupBy(P).agg(
        F.count_distinct(F.when(is_new, _whole_row(history))).alias("new_rows")
    )


def repeat_new_people(history: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """People with more than one distinct new-type row and no dual-enrolment row."""
    is_new = F.col("student_type") == policy.new_type
    return (
        history.groupBy(P)
        .agg(
            F.count_distinct(F.when(is_new, _whole_row(history))).alias("new_rows"),
            F.count_if(F.col("student_type") == policy.dual_type).alias("dual_rows"),
        )
        .filter((F.col("new_rows") > 1) & (F.col("dual_rows") == 0))
        .select(P, "new_rows")
    )


def _profile_facts(history: DataFrame, policy: SeminarPolicy) -> dict[str, Column]:
    """Aggregates of a person's rows; those of several sets of rows combine by ``_COMBINE``."""
    t, ty = F.col("term_code"), F.col("student_type")
    is_new = ty == policy.new_type
    row = _whole_row(history)
    latest = F.when(
        t.isNotNull(),
        F.struct(t.alias("term"), F.coalesce(ty.isin(*policy.cohort_types), F.lit(False)).alias("hit")),
    )
    return {
        "_latest": F.max(latest),
        "has_prior": F.count_if(ty.isin(*policy.prior_types)) > 0,
        "has_dual": F.count_if(ty == policy.dual_type) > 0,
        "_new_min": F.min(F.when(is_new, row)),
        "_new_max": F.max(F.when(is_new, row)),
    }


_COMBINE = {"_latest": F.max, "has_prior": F.bool_or, "has_dual": F.bool_or, "_new_min": F.min, "_new_max": F.max}


def _profile(facts: DataFrame, *key: str) -> DataFrame:
    return facts.select(
        *key,
        F.col("_latest.term").alias("latest_term"),
        F.coalesce(F.col("_latest.hit"), F.lit(False)).alias("latest_cohort_type"),
        "has_prior",
        "has_dual",
        F.coalesce(F.col("_new_min") < F.col("_new_max"), F.lit(False)).alias("repeat_new"),
    )


def history_profile(history: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per person with everything rules R1-R3 and R5 need, in one aggregate.

    * ``latest_term``: greatest non-NULL term;
    * ``latest_cohort_type``: some row at that term has a cohort type (N or D);
    * ``has_prior``: some row, in any term, is returning, former or transfer;
    * ``has_dual``: some row is dual-enrolled;
    * ``repeat_new``: two or more distinct new-type rows. Two rows differ exactly
      when the smallest and greatest of them differ, so no distinct count is needed.
    """
    facts = _profile_facts(history, policy)
    return _profile(history.groupBy(P).agg(*[c.alias(name) for name, c in facts.items()]), P)


def history_profiles(history: DataFrame, runs: Sequence[dt.datetime], policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """:func:`history_profile` at each of ``runs`` that finds new rows of the person; ``run_ts`` is that run.

    A run sees the rows entered by its time. Until a person's next row here,
    later runs see the same profile.
    """
    first, *later = sorted(runs)
    seen_by = F.when(F.col("activity_ts") <= run_clock(first), run_clock(first))
    for run in later:
        seen_by = seen_by.when(F.col("activity_ts") <= run_clock(run), run_clock(run))
    facts = _profile_facts(history, policy)
    new = (
        history.withColumn("run_ts", seen_by)
        .filter(F.col("run_ts").isNotNull())
        .groupBy(P, "run_ts")
        .agg(*[c.alias(name) for name, c in facts.items()])
    )
    # At most one row per run and person.
    so_far = Window.partitionBy(P).orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    return _profile(new.select(P, "run_ts", *[_COMBINE[c](c).over(so_far).alias(c) for c in facts]), P, "run_ts")

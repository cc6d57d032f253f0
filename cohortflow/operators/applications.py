"""Admission applications: the older, application-based cohort definition.

Unlike the history-based cohort, terms are filtered first and the latest
application is taken among those left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.terms import active_terms
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"
APPLICATION_COLUMNS = ["person_id", "appl_no", "term_code", "admit_code", "student_type"]


def matching_admit_pairs(applications: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Applications whose (admit code, student type) is exactly one of the first-time pairs."""
    cond = F.lit(False)
    for admit, styp in policy.admit_pairs:
        cond = cond | ((F.col("admit_code") == admit) & (F.col("student_type") == styp))
    return applications.filter(F.coalesce(cond, F.lit(False)))


def latest_application(
    applications: DataFrame, terms: DataFrame, as_of: dt.datetime, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per person, the applications for active terms with the greatest application number (ties kept).

    The greatest number is a per-person aggregate joined back, rather than a
    window, so a person with very many applications does not become one task.
    """
    active = (active_terms(terms, as_of, policy).select("term_code"))
    kept = applications.select(*APPLICATION_COLUMNS).join(active, "term_code", "left_semi")
    top = kept.groupBy(P).agg(F.max("appl_no").alias("appl_no"))
    return kept.join(top, [P, "appl_no"], "left_semi").select(*APPLICATION_COLUMNS)


def applicant_cohort(
    applications: DataFrame, terms: DataFrame, as_of: dt.datetime, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """People whose latest active-term application is a first-time or dual-enrolment one."""
    latest = latest_application(applications, terms, as_of, policy)
    return matching_admit_pairs(latest, policy).select(P).distinct()

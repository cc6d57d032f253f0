"""Summaries for the people running the process: counts per code, campus and hold type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.holds import release_sweep
from cohortflow.operators.requirements import completed_all, completion_masks, is_complete, outstanding_requirements
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"


def hold_status_summary(holds: DataFrame, appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per hold code: holds, distinct people, and holds a sweep would release now."""
    swept = release_sweep(holds, completed_all(appointments, policy), policy)
    return swept.groupBy("hold_code").agg(
        F.count(F.lit(1)).alias("holds"),
        F.count_distinct(P).alias("people"),
        F.count_if("released").alias("releasable"),
    )


def completion_by_campus(appointments: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per campus: people with required appointments, how many completed all and how many are open."""
    masks = completion_masks(appointments, policy).join(people.select(P, "campus"), P, "left")
    done = is_complete(F.col("attended_mask"), policy)
    return masks.groupBy("campus").agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(done).alias("complete"),
        F.count_if(~done).alias("open"),
    )


def approx_open_people_by_campus(
    appointments: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Number of open people per campus (NULL campus for unknown people)."""
    open_people = outstanding_requirements(appointments, policy).join(people.select(P, "campus"), P, "left")
    return open_people.groupBy("campus").agg(
        F.count(F.lit(1)).alias("people_estimate")
    )


def approx_history_people_by_term(history: DataFrame) -> DataFrame:
    """Number of people per latest term of the learner history."""
    latest = history.groupBy(P).agg(F.max("term_code").alias("term_code")).filter(F.col("term_code").isNotNull())
    return latest.groupBy("term_code").agg(
        F.count(F.lit(1)).alias("people_estimate")
    )


def run_report(seeded: DataFrame, swept: DataFrame) -> DataFrame:
    """Three rows (job, action, row_count): appointments appended, holds released and retained."""
    a = seeded.agg(F.count(F.lit(1)).alias("appended"))
    r = swept.agg(
        F.count_if(F.col("released")).alias("released"), F.count_if(~F.col("released")).alias("retained")
    )
    both = a.unionByName(r, allowMissingColumns=True).agg(
        F.sum("appended").alias("appended"), F.sum("released").alias("released"), F.sum("retained").alias("retained")
    )
    return both.select(
        F.expr(
            "stack(3, 'seed_required_seminars', 'appended', coalesce(appended, 0L), "
            "'release_seminar_holds', 'released', coalesce(released, 0L), "
            "'release_seminar_holds', 'retained', coalesce(retained, 0L)) as (job, action, row_count)"
        )
    ).select("job", "action", F.col("row_count").cast("bigint"))


def open_seminar_demand(appointments: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per campus and required code, how many people still have to attend it.

    Seminar coordinators schedule sessions per campus from these counts. A code
    is open for a person with a required appointment when they have not
    attended it; NULL campus groups people with no campus or no people row.
    """
    open_pairs = outstanding_requirements(appointments, policy).select(P, F.explode("open_codes").alias("req_code"))
    return (
        open_pairs.join(people.select(P, "campus"), P, "left")
        .groupBy("campus", "req_code")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def attendance_distribution(appointments: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per campus, how many people with a required appointment have attended 0, 1, ... of the required seminars.

    The count of attended codes is the number of set bits in the person's
    completion bitmask; NULL campus groups people with no campus or no people row.
    """
    masks = completion_masks(appointments, policy).join(people.select(P, "campus"), P, "left")
    return (
        masks.groupBy("campus", F.bit_count("attended_mask").cast("int").alias("attended_count"))
        .agg(F.count(F.lit(1)).alias("people"))
    )

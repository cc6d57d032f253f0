"""Evidence for people who appeal a seminar hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.requirements import outstanding_requirements
from cohortflow.operators.results import dedupe_events
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P, C = "person_id", "req_code"


def reads_as_attended(result: Column, policy: SeminarPolicy = DEFAULT_POLICY) -> Column:
    """Whether a result is the attended one but for case and white space around it; NULL is not."""
    return F.coalesce(F.upper(F.regexp_replace(result, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")) == policy.attended_result, F.lit(False))


def appeal_evidence(
    appointments: DataFrame, updates: DataFrame, holds: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Records suggesting that a person with a seminar hold attended a seminar that still counts as open.

    ``appointments`` is the state after ``updates``. One row per person, code
    and kind of evidence: ``misspelt`` (appointments whose result is written
    differently), ``unmatched`` (logged results without an appointment) and
    ``replaced`` (logged results that a later one took back). Identical
    records count once.
    """
    held = holds.filter(F.col("hold_code") == policy.seminar_hold).select(P)
    pairs = outstanding_requirements(appointments, policy).join(held, P, "left_semi").select(P, F.explode("open_codes").alias(C))
    attended = reads_as_attended(F.col("result_code"), policy)

    misspelt = (
        appointments.filter(attended)
        .join(pairs, [P, C], "left_semi")
        .distinct()
        .select(P, C, F.lit("misspelt").alias("kind"), F.col("activity_ts").alias("at"))
    )

    # One row a pair: whether it has an appointment, and its last result that is not attendance.
    scheduled = appointments.select(P, C).distinct().withColumn("scheduled", F.lit(True))
    order = F.struct("ts", "event_id")
    retracted = updates.filter(~attended).groupBy(P, C).agg(F.max(order).alias("retracted"))
    known = pairs.join(scheduled, [P, C], "left").join(retracted, [P, C], "left")
    kind = F.when(F.col("scheduled").isNull(), "unmatched").when(order < F.col("retracted"), "replaced")
    logged = dedupe_events(updates.filter(attended)).join(known, [P, C]).select(P, C, kind.alias("kind"), F.col("ts").alias("at"))

    return (
        misspelt.unionByName(logged.filter(F.col("kind").isNotNull()))
        .groupBy(P, C, "kind")
        .agg(F.count(F.lit(1)).alias("records"), F.max("at").alias("last_ts"))
    )

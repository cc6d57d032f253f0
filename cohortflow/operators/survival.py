"""How long people take to complete, with those who have not finished counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import placeholder_date
from cohortflow.operators.replay import first_completion_events
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"


def completion_curves(appointments: DataFrame, updates: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per campus and day on which someone completed: people at risk, completed ones and the share still open after it.

    Time runs from a person's first seeded appointment. Unfinished people leave
    the risk set when the log ends, without counting as completed.
    """
    placeholders = F.array(*[placeholder_date(F.lit(c), policy.placeholder_decade) for c in policy.required_codes])
    seeded = appointments.filter(F.col("req_code").isin(*policy.required_codes) & F.array_contains(placeholders, F.col("appt_date")))
    starts = seeded.groupBy(P).agg(F.min("activity_ts").alias("start"))
    ends = first_completion_events(appointments, updates, policy=policy).select(P, F.col("ts").alias("end"))
    log_end = updates.agg(F.max("ts").alias("ts")).scalar()
    timed = (
        starts.join(ends, P, "left")
        .withColumns({"completed": F.col("end").isNotNull(), "end": F.coalesce("end", log_end)})
        .filter(F.col("end") > F.col("start"))
        .withColumn("days", F.floor(F.timestamp_diff("SECOND", F.col("start"), F.col("end")) / 86400).cast("int"))
        .join(people.select(P, "campus"), P, "left")
    )
    # From here on there is one row a campus and day.
    daily = timed.groupBy("campus", "days").agg(F.count(F.lit(1)).alias("people"), F.count_if("completed").alias("completed"))
    risk = daily.withColumn("at_risk", F.sum("people").over(Window.partitionBy("campus").orderBy(F.desc("days")))).filter("completed > 0")
    so_far = Window.partitionBy("campus").orderBy("days")
    left = F.when(F.col("completed") < F.col("at_risk"), F.ln(1 - F.col("completed") / F.col("at_risk")))
    nobody = F.max(F.col("completed") == F.col("at_risk")).over(so_far)
    share = F.when(nobody, F.lit(0.0)).otherwise(F.exp(F.sum(left).over(so_far)))
    return risk.select("campus", "days", "at_risk", "completed", share.alias("share_open"))

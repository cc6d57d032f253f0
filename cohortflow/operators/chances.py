"""Each open person's chance to complete before a deadline, learned from an earlier stretch of the same log.

People are put into groups by what is known of them at a moment. The share of
each group that completed within the time since an earlier moment is the
estimate for people who are in that group now. The fitted model is this small
table of groups, so it can be read, stored and applied by a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import run_clock
from cohortflow.operators.requirements import completed_all, completion_masks, is_complete
from cohortflow.operators.results import apply_result_updates
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"
GROUP = ["open_count", "recent_results", "noticed"]
MOST_RESULTS = 3  # more results than this in one stretch tell no more
PRIOR_PEOPLE = 20  # weight of all people with as many open seminars in the estimate of one group


def state_at(appointments: DataFrame, updates: DataFrame, moment: dt.datetime) -> DataFrame:
    """Appointments with the results dated up to ``moment`` applied."""
    return apply_result_updates(appointments, updates.filter(F.col("ts") <= run_clock(moment)))


def open_people(
    appointments: DataFrame, updates: DataFrame, notices: DataFrame, moment: dt.datetime, stretch: dt.timedelta,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """People with open seminars at ``moment``, their group, and whether they ``can_complete``.

    Only results and notices of the ``stretch`` before the moment form groups, so
    that groups mean the same at any time of a season. Results never create
    appointments: who lacks one for a required seminar cannot complete.
    """
    within = lambda column: (F.col(column) > run_clock(moment - stretch)) & (F.col(column) <= run_clock(moment))
    masks = completion_masks(state_at(appointments, updates, moment), policy)
    people = masks.filter(~is_complete(F.col("attended_mask"), policy)).select(
        P,
        (F.lit(len(policy.required_codes)) - F.bit_count("attended_mask")).cast("int").alias("open_count"),
        is_complete(F.col("scheduled_mask"), policy).alias("can_complete"),
    )
    # Repeated deliveries count once; both sides have one row a person.
    results = updates.filter(within("ts")).select(P, "event_id").distinct().groupBy(P).agg(F.count(F.lit(1)).alias("results"))
    noticed = notices.filter(within("sent_ts")).select(P).distinct().withColumn("noticed", F.lit(True))
    return people.join(results, P, "left").join(noticed, P, "left").select(
        P,
        "open_count",
        "can_complete",
        F.least(F.coalesce("results", F.lit(0)), F.lit(MOST_RESULTS)).cast("int").alias("recent_results"),
        F.coalesce("noticed", F.lit(False)).alias("noticed"),
    )


def fit_chances(
    appointments: DataFrame, updates: DataFrame, notices: DataFrame, now: dt.datetime, stretch: dt.timedelta,
    policy: SeminarPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The model: ``chance`` for each group, from who was open one ``stretch`` ago and has completed by ``now``.

    Nothing dated after ``now`` is used. A row without ``recent_results`` and
    ``noticed`` speaks for all people with that ``open_count``; small groups lean
    towards it. At most a few rows for each possible ``open_count``.
    """
    before = open_people(appointments, updates, notices, now - stretch, stretch, policy).filter("can_complete")
    done = completed_all(state_at(appointments, updates, now), policy).withColumn("done", F.lit(True))
    groups = before.join(done, P, "left").rollup(*GROUP).agg(F.count(F.lit(1)).alias("people"), F.count("done").alias("completed"), F.grouping_id().alias("level"))
    groups = groups.checkpoint()
    # One person more of each kind keeps the chance between 0 and 1.
    overall = groups.filter("level = 3").select("open_count", ((F.col("completed") + 1) / (F.col("people") + 2)).alias("overall"))
    leaning = (F.col("completed") + PRIOR_PEOPLE * F.col("overall")) / (F.col("people") + PRIOR_PEOPLE)
    chance = F.when(F.col("level") == 0, leaning).otherwise(F.col("overall"))
    return groups.filter("level IN (0, 3)").join(overall, "open_count").select(*GROUP, "people", "completed", chance.alias("chance"))


def apply_chances(people: DataFrame, model: DataFrame) -> DataFrame:
    """``person_id``, ``open_count`` and ``chance`` of ``open_people``, by the fitted ``model``.

    A group that the model has not seen takes the chance of all with as many open
    seminars; if there were none, one half, as nothing is known.
    """
    # The model has a bounded number of rows: groups, not people.
    exact = model.filter("recent_results IS NOT NULL").select(*GROUP, "chance")
    overall = model.filter("recent_results IS NULL").select("open_count", F.col("chance").alias("overall"))
    known = people.join(F.broadcast(exact), GROUP, "left").join(F.broadcast(overall), "open_count", "left")
    chance = F.when(F.col("can_complete"), F.coalesce("chance", "overall", F.lit(0.5))).otherwise(0.0)
    return known.select(P, "open_count", chance.alias("chance"))

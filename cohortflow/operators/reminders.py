"""The log of sent notices: who is due for the next one, and which notices work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import run_clock
from cohortflow.operators.notices import TEMPLATE_CAMPUS_INFIX, TEMPLATE_ID_PREFIX
from cohortflow.operators.scan import order_buckets
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"


def notice_history(
    outstanding: DataFrame, people: DataFrame, templates: DataFrame, calendar: DataFrame, sent: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Per open person, the last notice of this season and whether the current stage's is due.

    A season begins with stage 1. A notice is due if the person was last sent
    an earlier stage or none, and their campus has a template for this one.
    Without a started stage there are no rows.
    """
    now = run_clock(as_of)
    season = calendar.filter(F.col("start_ts") <= now).agg(
        F.max_by("stage", "start_ts").alias("stage"), F.max(F.when(F.col("stage") == 1, F.col("start_ts"))).alias("began")
    )
    stage, began = season.select("stage").scalar(), season.select("began").scalar()
    last = (
        sent.filter(F.col("stage").isNotNull() & (F.col("sent_ts") <= now))
        .filter(began.isNull() | (F.col("sent_ts") >= began))
        .groupBy(P)
        .agg(F.max(F.struct("sent_ts", "notice_id", "stage")).alias("last"))
    )
    wanted = F.concat(F.lit(TEMPLATE_ID_PREFIX), F.col("stage").cast("string"), F.lit(TEMPLATE_CAMPUS_INFIX), F.col("campus").cast("string"))
    known = templates.select("id").distinct()
    return (
        outstanding.select(P)
        .withColumn("stage", stage)
        .filter(F.col("stage").isNotNull())
        .join(people.select(P, "campus"), P, "left")
        .withColumn("wanted", wanted)
        .join(known, F.col("wanted") == F.col("id"), "left")
        .join(last, P, "left")
        .select(
            P,
            "stage",
            F.col("last.stage").alias("last_stage"),
            F.col("last.sent_ts").alias("last_sent_ts"),
            (F.col("id").isNotNull() & F.coalesce(F.col("last.stage") < F.col("stage"), F.lit(True))).alias("due"),
        )
    )


def notice_response(sent: DataFrame, updates: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per stage and campus, how many notices were followed by an attended seminar before the person's next notice.

    Only notices sent since the result log began count. The visit that follows
    each notice is found in one scan back in time, whose slices spread even a
    person with a large share of the log over many tasks.
    """
    log_start = updates.agg(F.min("ts").alias("ts")).scalar()
    in_turn = Window.partitionBy(P).orderBy("sent_ts", "notice_id")
    notices = (
        sent.filter(F.col("stage").isNotNull() & (F.col("sent_ts") >= log_start))
        .distinct()
        .withColumn("next_ts", F.lead("sent_ts").over(in_turn))
    )
    visits = updates.filter(
        F.col("req_code").isin(*policy.required_codes) & (F.col("result_code") == policy.attended_result)
    ).select(P, "ts", F.lit(False).alias("is_notice"), F.col("ts").alias("visit"))
    # Notices and visits in one line, a notice after the visits of its very moment.
    marked = notices.select(P, F.col("sent_ts").alias("ts"), F.lit(True).alias("is_notice"), "notice_id", "stage", "sent_ts", "next_ts")
    line = order_buckets(marked.unionByName(visits, allowMissingColumns=True), [P, "ts", "is_notice"])
    later = Window.partitionBy(P).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = line.groupBy(P, "_bucket").agg(F.min("visit").alias("first")).select(P, "_bucket", F.min("first").over(later).alias("carry"))
    onward = Window.partitionBy(P, "_bucket").orderBy(F.desc("ts"), F.desc("is_notice")).rowsBetween(Window.unboundedPreceding, 0)
    following = line.withColumn("own", F.min("visit").over(onward)).filter("is_notice").join(carry, [P, "_bucket"])
    answer = F.least("own", "carry")
    answered = following.withColumn("answered_ts", F.when(F.col("next_ts").isNull() | (answer <= F.col("next_ts")), answer))
    seconds = F.expr("CAST(CAST(answered_ts - sent_ts AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return (
        answered.join(people.select(P, "campus"), P, "left")
        .groupBy("stage", "campus")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.count("answered_ts").alias("answered"),
            F.avg(seconds / 86400).alias("mean_days"),
        )
    )

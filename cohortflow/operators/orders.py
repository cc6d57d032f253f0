"""In which order people attend the seminars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P, C = "person_id", "req_code"


def attendance_orders(updates: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per campus and sequence of two or more seminars, how many people first attended them in this order.

    Others may lie in between, so somebody who attended all four counts for eleven
    sequences. People are counted by their whole order first; only these counts,
    at most a few dozen a campus, are then split into sequences.
    """
    attended = updates.filter(F.col(C).isin(*policy.required_codes) & (F.col("result_code") == policy.attended_result))
    firsts = attended.groupBy(P, C).agg(F.min(F.struct("ts", "event_id")).alias("at"))
    # One entry for each required code at most.
    lines = firsts.groupBy(P).agg(F.sort_array(F.collect_list(F.struct("at", C)))[C].alias("line")).filter("size(line) > 1")
    whole = lines.join(people.select(P, "campus"), P, "left").groupBy("campus", "line").agg(F.count(F.lit(1)).alias("people"))
    # Each number's bits say which entries a sequence takes.
    picks = F.expr("transform(sequence(1, shiftleft(1, size(line)) - 1), pick -> filter(line, (code, at) -> getbit(pick, at) = 1))")
    return (
        whole.select("campus", "people", F.explode(picks).alias("codes"))
        .filter("size(codes) > 1")
        .groupBy("campus", "codes")
        .agg(F.sum("people").alias("people"))
    )

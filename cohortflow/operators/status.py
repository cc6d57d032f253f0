"""What a person's learner status was when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.results import dedupe_events

P = "person_id"


def status_spans(history: DataFrame, terms: DataFrame) -> DataFrame:
    """Per person, ``spans``: from each term's start on, the greatest term begun by then, with its student types.

    A person has at most one span for each academic term, so the list is short.
    """
    begun = terms.filter("start_ts is not null").select("term_code", "start_ts")
    known = history.groupBy(P, "term_code").agg(F.sort_array(F.collect_set("student_type")).alias("student_types")).join(begun, "term_code")
    so_far = Window.partitionBy(P).orderBy("start_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    greatest = F.max(F.struct("term_code", "student_types")).over(so_far).alias("status")
    return known.select(P, "start_ts", greatest).groupBy(P).agg(F.sort_array(F.collect_set(F.struct("start_ts", "status"))).alias("spans"))


def results_with_status(updates: DataFrame, history: DataFrame, terms: DataFrame) -> DataFrame:
    """Each logged result once, with the person's term and student types at its time.

    The few people who own more than a task's share of the log have their spans
    sent to the results, wherever these lie; all other results meet them by person.
    """
    parts = int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events, spans = dedupe_events(updates), status_spans(history, terms)
    # At most ``parts`` people can each own more than 1/parts of the rows.
    total = updates.agg(F.count(F.lit(1)).alias("n")).scalar()
    busy = updates.groupBy(P).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * parts > total).select(P)
    busy = busy.join(spans, P, "left").withColumn("busy", F.lit(True))
    marked = events.join(F.broadcast(busy), P, "left")
    rest = marked.filter("busy is null").drop("busy", "spans").join(spans, P, "left")
    joined = marked.filter("busy").drop("busy").unionByName(rest)
    status = F.element_at(F.filter("spans", lambda s: s["start_ts"] <= F.col("ts")), -1)["status"]
    found = joined.withColumn("now", F.when(F.exists("spans", lambda s: s["start_ts"] <= F.col("ts")), status))
    return found.select("event_id", P, "req_code", "result_code", "ts", "now.term_code", "now.student_types")

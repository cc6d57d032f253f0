"""How long the stream takes to release a hold once its owner is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.replay import first_completion_events
from cohortflow.operators.requirements import completed_all
from cohortflow.operators.results import BY_ARRIVAL
from cohortflow.operators.scan import numbered, order_buckets
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P = "person_id"


def with_finish_times(events: DataFrame, batches: DataFrame, buckets: int | None = None) -> DataFrame:
    """``events`` with ``finished_ts``: when the first batch that covers each was done.

    A batch covers all events up to its ``last_event_id``. Batches that broke
    off have no finish time; a later one covers their events. NULL if none does.
    Events and batches are laid out together in event order and scanned from
    the end, bucket by bucket, so neither side is joined to all of the other.
    """
    ends = batches.filter(F.col("finished_ts").isNotNull()).select(F.col("last_event_id").alias("event_id"), "finished_ts")
    marked = events.withColumns({"finished_ts": F.lit(None).cast("timestamp_ntz"), "is_event": F.lit(True)})
    line = order_buckets(marked.unionByName(ends.withColumn("is_event", F.lit(False)), allowMissingColumns=True), ["event_id"], buckets)
    later = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        line.groupBy("_bucket").agg(F.min("finished_ts").alias("first"))  # one row a bucket
        .select("_bucket", F.min("first").over(later).alias("_carry"))
    )
    # Backwards, so that each row adds to a running minimum. A range takes in the batch that ends with this very event.
    onward = Window.partitionBy("_bucket").orderBy(F.desc("event_id")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        line.withColumn("_own", F.min("finished_ts").over(onward))
        .join(carry, "_bucket")
        .filter("is_event")
        .select(*events.columns, F.least("_own", "_carry").alias("finished_ts"))
    )


def hold_release_latency(
    appointments: DataFrame, holds: DataFrame, updates: DataFrame, batches: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per day of the completing event: people released and pending, and how long the release took.

    People complete before the log began are left out. The 95th percentile is
    the least latency that at least 95% of the day's released people do not exceed.
    """
    held = holds.filter(F.col("hold_code") == policy.seminar_hold).select(P)
    completing = (
        first_completion_events(appointments, updates, BY_ARRIVAL, policy)
        .join(completed_all(appointments, policy), P, "left_anti")
        .join(held, P, "left_semi")
    )
    seconds = F.expr("CAST(CAST(finished_ts - ts AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    timed = with_finish_times(completing.select("event_id", "ts"), batches).select(F.to_date("ts").alias("day"), seconds.alias("seconds")).checkpoint()
    counts = timed.groupBy("day").agg(
        F.count("seconds").alias("released"),
        F.count_if(F.col("seconds").isNull()).alias("pending"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    ).checkpoint()
    ranked = numbered(timed.filter("seconds is not null"), ["day"], ["seconds"]).join(counts.select("day", "released"), "day")
    high = ranked.filter((F.col("nth") + 1) * 100 >= F.col("released") * 95).groupBy("day").agg(F.min("seconds").alias("p95_seconds"))
    return counts.join(high, "day", "left").select("day", "released", "pending", "mean_seconds", "p95_seconds", "max_seconds")

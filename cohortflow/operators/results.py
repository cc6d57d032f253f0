"""The result-change log: deduplication, last change per pair, applying it to appointments.

Each event sets the result of every appointment row of its (person, code).
Re-delivered copies share an ``event_id`` and are identical, so a "greatest
event" aggregate needs no prior deduplication: copies cannot change a max.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.scan import order_buckets
from cohortflow.schemas import APPOINTMENT_COLUMNS

P, C = "person_id", "req_code"
# Replay orders: by change time (ties by arrival), or by arrival alone.
BY_TIME: tuple[str, ...] = ("ts", "event_id")
BY_ARRIVAL: tuple[str, ...] = ("event_id",)


def dedupe_events(updates: DataFrame) -> DataFrame:
    """One row per event_id (re-delivered copies are identical)."""
    return updates.dropDuplicates(["event_id"])


def latest_results(updates: DataFrame, order: Sequence[str] = BY_TIME) -> DataFrame:
    """The last event per (person, code) in ``order``, NULL results kept.

    A map-side-combining max over a struct whose leading fields are the order.
    """
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in ("event_id", "ts", "result_code") if c not in order])
    last = F.max(key).alias("_last")
    return (
        updates.groupBy(P, C)
        .agg(last)
        .select(P, C, F.col("_last.event_id").alias("event_id"), F.col("_last.ts").alias("ts"),
                F.col("_last.result_code").alias("result_code"))
    )


def apply_results(appointments: DataFrame, latest: DataFrame) -> DataFrame:
    """Set ``result_code`` of every row whose (person, exact code) has a last event.

    NULL is a valid new result, so the match is tested explicitly rather than
    with ``coalesce``. Rows without an event, or with a NULL code, keep their
    result; events matching no row add nothing. Row count is unchanged.
    """
    upd = latest.select(P, C, F.lit(True).alias("_hit"), F.col("result_code").alias("_new"))
    joined = appointments.join(upd, [P, C], "left")
    cols = [
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("result_code")).alias("result_code")
        if c == "result_code"
        else F.col(c)
        for c in APPOINTMENT_COLUMNS
    ]
    return joined.select(*cols)


def apply_result_updates(appointments: DataFrame, updates: DataFrame) -> DataFrame:
    """Appointments as they stand after the whole log, newest change by (ts, event_id) winning."""
    return apply_results(appointments, latest_results(updates, BY_TIME))


def unmatched_result_updates(updates: DataFrame, appointments: DataFrame) -> DataFrame:
    """Events (once each) whose (person, exact code) has no appointment row."""
    pairs = appointments.filter(F.col(C).isNotNull()).select(P, C).distinct()
    return (
        dedupe_events(updates)
        .join(pairs, [P, C], "left_anti")
        .select("event_id", P, C, "result_code")
    )


def late_result_events(updates: DataFrame, buckets: int | None = None) -> DataFrame:
    """Events whose change time precedes that of an earlier-arrived event.

    Arrival order is ascending ``event_id``. The running maximum of ``ts`` is a
    two-level scan: events are range-partitioned into contiguous buckets of
    arrival order, each bucket's maximum is carried forward over the (few)
    buckets, and a window within each bucket finishes the scan. No task ever
    holds more than one bucket.
    """
    ev = dedupe_events(updates).select("event_id", P, C, "ts")
    b = order_buckets(ev, ["event_id"], buckets)
    stats = b.groupBy("_bucket").agg(F.max("ts").alias("_bmax"))
    carry = stats.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    within = F.max("ts").over(
        Window.partitionBy("_bucket").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    # ``carry`` has one row per bucket: bounded by the bucket count, not the data.
    scanned = b.join(F.broadcast(carry), "_bucket").withColumn("_prev", F.greatest(within, F.col("_carry")))
    return scanned.filter(F.col("_prev") > F.col("ts")).select(
        "event_id",
        P,
        C,
        "ts",
        F.timestamp_diff("SECOND", F.col("ts"), F.col("_prev")).cast("bigint").alias("behind_seconds"),
    )

"""Streaming deduplication, appointment state and hold release from the result log.

What a stream has to remember between batches is in Spark's own keyed state: the
events seen, or the newest result of each person and code. Each batch then
publishes whole snapshots of the tables it changes, in one manifest. Its part of
the stream's output is named after the batch, so a batch that Spark repeats after
a failure is recognized and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from cohortflow.operators.replay import first_completion_events
from cohortflow.operators.results import BY_ARRIVAL, BY_TIME, apply_results, latest_results
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy
from cohortflow.schemas import SCHEMAS
from cohortflow.sources.snapshots import SnapshotStore

EVENT_SCHEMA = SCHEMAS["result_updates"]
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
# All that a release needs of an event, so the stream shuffles and keeps no more.
REPLAYED_COLUMNS = ["event_id", "ts", "person_id", "req_code", "result_code"]
APPTS_SCHEMA = SCHEMAS["appointments"]
HOLDS_SCHEMA = SCHEMAS["holds"]
STREAM_ID = "sql.streaming.queryId"  # Spark sets it while a batch runs; a checkpoint keeps it
RELEASE_DDL = "hold_id bigint, person_id bigint, event_id bigint"
EVENT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)


def read_result_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The result log as a stream of Parquet files under ``source``, with the declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*EVENT_COLUMNS)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
           processing_time: str | None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _part_of(batch: DataFrame, batch_id: int) -> str:
    """The name of what a batch writes: its stream's id, the same after every restart from its checkpoint, and its own."""
    stream = batch.sparkSession.sparkContext.getLocalProperty(STREAM_ID) or "batch"
    return f"{stream}-{batch_id}"


def _ensure(store: SnapshotStore, tables: dict[str, str]) -> None:
    """Publish an empty table (given as DDL) for each name the store does not hold yet, in one manifest."""
    missing = {t: ddl for t, ddl in tables.items() if not store.has(t)}
    if missing:
        parts = {
            t: store.write_part(t, store.spark.createDataFrame([], ddl), part="initial") for t, ddl in missing.items()
        }
        store.publish(replaced=parts)


# -- deduplication ---------------------------------------------------------------
def dedupe_result_stream(
    stream: DataFrame, store: SnapshotStore, checkpoint: str, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pass every event on exactly once into the store's ``events`` table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _part_of(batch, batch_id)
        if part not in store.tables()["events"]:
            store.publish(appended={"events": store.write_part("events", batch.select(*EVENT_COLUMNS), part)})

    _ensure(store, {"events": EVENT_DDL})
    return _start(stream.dropDuplicates(["event_id"]), handle, checkpoint, available_now, processing_time)


# -- appointment state -------------------------------------------------------------
def stream_appointment_state(
    stream: DataFrame, store: SnapshotStore, checkpoint: str, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``appointments`` current from the stream; it starts as ``base_appointments`` if the store lacks it.

    The newest change by (ts, event_id) of each person and code is a running
    aggregate of the stream. A batch gets the ones that had events; an event
    older than one already applied leaves it as it was.
    """

    def handle(latest: DataFrame, batch_id: int) -> None:
        part = _part_of(latest, batch_id)
        if part not in store.tables()["appointments"]:
            updated = apply_results(store.read("appointments", APPTS_SCHEMA), latest)
            store.publish(replaced={"appointments": store.write_part("appointments", updated, part)})

    if not store.has("appointments"):
        base = [store.part_path("base_appointments", p) for p in store.tables()["base_appointments"]]
        store.publish(replaced={"appointments": base})
    return _start(latest_results(stream, BY_TIME), handle, checkpoint, available_now, processing_time, "update")


# -- hold release ------------------------------------------------------------------
def hold_release_batch(
    store: SnapshotStore, policy: SeminarPolicy = DEFAULT_POLICY, buckets: int | None = None
) -> Callable[[DataFrame, int], None]:
    """Batch handler: replay new events in arrival order, releasing holds as people complete.

    The batch's first event also releases everyone who is complete already: people
    complete before the log started, and those whom a batch job completed since.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _part_of(batch, batch_id)
        events = batch.select(*REPLAYED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if part not in store.tables()["hold_releases"] and not events.isEmpty():
                _release_batch(store, events, part, policy, buckets)
        finally:
            events.unpersist()

    return handle


def _release_batch(store: SnapshotStore, events: DataFrame, part: str, policy: SeminarPolicy, buckets: int | None) -> None:
    """Write and publish the released holds, the ones left, and the appointments after ``events``."""
    appts, holds = store.read("appointments", APPTS_SCHEMA), store.read("holds", HOLDS_SCHEMA)
    firsts = first_completion_events(appts, events, BY_ARRIVAL, policy, buckets)
    released = (
        holds.filter(F.col("hold_code") == policy.seminar_hold)
        .join(firsts, "person_id", "inner")
        .select("hold_id", "person_id", "event_id")
    )
    store.write_part("hold_releases", released, part)
    gone = store.read_part("hold_releases", part).select("hold_id")
    updated = apply_results(appts, latest_results(events, BY_ARRIVAL))
    store.publish(
        replaced={
            "holds": store.write_part("holds", holds.join(gone, "hold_id", "left_anti"), part),
            "appointments": store.write_part("appointments", updated, part),
        },
        appended={"hold_releases": part},
    )


def prepare_hold_release(store: SnapshotStore) -> None:
    """Set up the table the hold-release stream appends to."""
    _ensure(store, {"hold_releases": RELEASE_DDL})


def stream_hold_releases(
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    policy: SeminarPolicy = DEFAULT_POLICY,
    available_now: bool = False,
    processing_time: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Release seminar holds continuously; the store must hold ``appointments`` and ``holds``.

    Released holds are appended, with their releasing event, to
    ``hold_releases``. Re-delivered events count once. Batch jobs and other
    streams may use the same store. As every batch writes appointments and holds
    anew, the trigger should be minutes rather than seconds apart on large tables.
    """
    prepare_hold_release(store)
    new_events = stream.select(*REPLAYED_COLUMNS).dropDuplicates(["event_id"])
    return _start(new_events, hold_release_batch(store, policy, buckets), checkpoint, available_now, processing_time)

"""Structured Streaming jobs over the result-change log.

Each job reads the log as a file stream with a declared schema and handles
every micro-batch in ``foreachBatch``: it reads the state published by the
previous batch from a :class:`~cohortflow.sources.snapshots.SnapshotStore`,
writes the new state as parts named after the batch id, and publishes them in
one manifest that records the batch id. A batch that is delivered again after
a failure either rewrites its own unpublished parts or, once published, is
skipped, so restarts neither lose nor repeat work. Progress lives in the
stream's checkpoint folder.
"""

from cohortflow.streaming.results import (
    dedupe_result_stream,
    read_result_stream,
    stream_appointment_state,
    stream_hold_releases,
)

__all__ = ["dedupe_result_stream", "read_result_stream", "stream_appointment_state", "stream_hold_releases"]

"""Undoing a faulty source: tables as if it had never logged anything, and only once."""

import os
from cohortflow.operators.requirements import completed_all, outstanding_requirements
from cohortflow.operators.results import apply_result_updates
from cohortflow.plans import jobs
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.tables import load_table, table_path


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_tables_after_an_undo(spark, data_root, tmp_path):
    location = os.path.join(data_root, "odd")
    appts, holds, updates = [load_table(spark, location, name) for name in ("appointments", "holds", "result_updates")]
    store = SnapshotStore(spark, os.path.join(tmp_path, "store"), fresh=True)
    store.attach({name: table_path(location, name) for name in ("appointments", "holds")})
    released = jobs.replay_results(store, updates).counts["released"]
    assert store.read("holds").count() == holds.count() - released
    done = jobs.undo_source(store, updates, "kiosk-02")
    back = {r.hold_id for r in done.output.collect()}
    assert 0 < len(back) == done.counts["put_back"] < released
    assert rows(store.read("appointments")) == rows(apply_result_updates(appts, updates.filter("source is null or source != 'kiosk-02'")))
    assert store.read("holds").count() == holds.count() - released + len(back)
    assert not set(rows(store.read("holds").select(*holds.columns))) - set(rows(holds)), "all columns are as they were"
    version = store.version()
    assert jobs.undo_source(store, updates, "kiosk-02").manifest == version
    # Another source is undone on top of the first.
    jobs.undo_source(store, updates, "kiosk-01")
    assert rows(store.read("appointments")) == rows(apply_result_updates(appts, updates.filter("source is null or source not in ('kiosk-01', 'kiosk-02')")))
    ids = [r.hold_id for r in store.read("holds").collect()]
    assert len(ids) == len(set(ids)) >= holds.count() - released + len(back)


def with_reads(df):
    """``df``, and a counter of the rows that were read from it."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def seen(row):
        reads.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(seen), df.schema), reads

"""Reading inputs with declared schemas and publishing versioned snapshots."""

from cohortflow.sources.tables import load_table, load_tables, require_non_null
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.workspace import work_dir

__all__ = ["load_table", "load_tables", "require_non_null", "SnapshotStore", "work_dir"]

"""Versioned table snapshots published through manifests.

Parquet folders cannot be updated in place, so every job writes new parts and
then publishes them by writing one manifest naming, per table, the parts that
make up its current content. A reader takes the newest committed manifest, so
a failed or half-written run leaves the previous snapshot readable, and several
tables written by one run become visible together.

Layout under ``root``::

    <table>/<part>/            Parquet written by Spark (committed with _SUCCESS)
    manifests/seq=<n>/         JSON rows (table, part) published after all writes

Appending adds a part to the table's list; replacing writes a single part.
Everything is read and written through Spark, so the store works on any file
system Spark does. It assumes a single writer per root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table", T.StringType(), False), T.StructField("part", T.StringType(), False)]
)


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """Open the store under ``root``; ``fresh=True`` declares a new, empty root.

        The newest manifest is read once and then kept in memory; publishing
        through this instance updates it (one writer per root).
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: tuple[int, dict[str, list[str]]] | None = (0, {}) if fresh else None
        self._own: set[str] = set()  # folders that this instance made and may remove
        self._published: list[tuple[int, set[str]]] = []  # its manifests and the folders they name

    # -- reading -------------------------------------------------------------
    def _manifest(self) -> tuple[int, dict[str, list[str]]]:
        if self._cached is None:
            self._cached = self._read_manifest()
        seq, parts = self._cached
        return seq, {k: list(v) for k, v in parts.items()}

    def refresh(self) -> None:
        """Forget the cached manifest, to see what another writer published."""
        self._cached = None

    def _read_manifest(self) -> tuple[int, dict[str, list[str]]]:
        """The newest committed manifest.

        Manifest folders are listed without opening their files (the binary
        file source reads no content when only the folder's ``seq`` is used);
        only the newest manifest is parsed. A manifest still being written has
        no visible file yet and is not seen.
        """
        path = f"{self.root}/manifests"
        try:
            latest = self.spark.read.format("binaryFile").load(path).agg(F.max("seq")).first()[0]
        except Exception as exc:  # no manifest written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0, {}
            raise
        if latest is None:
            return 0, {}
        parts: dict[str, list[str]] = {}
        # A manifest holds one row per table part: bounded by the number of
        # parts, never by the data.
        rows = self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/seq={int(latest)}").collect()
        for row in rows:
            listed = parts.setdefault(row["table"], [])
            if row["part"]:
                listed.append(row["part"])
        return int(latest), parts

    def version(self) -> int:
        return self._manifest()[0]

    def tables(self) -> dict[str, list[str]]:
        return self._manifest()[1]

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        parts = self.tables().get(table)
        if parts is None:
            raise KeyError(f"table {table} has no published snapshot under {self.root}")
        if not parts:
            if schema is None:
                raise KeyError(f"table {table} is empty; pass its schema to read it")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[self.part_path(table, p) for p in parts])

    def part_path(self, table: str, part: str) -> str:
        if part.startswith("/") or "://" in part:
            return part
        return f"{self.root}/{table}/{part}"

    def has(self, table: str) -> bool:
        return table in self.tables()

    # -- writing -------------------------------------------------------------
    def write_part(self, table: str, df: DataFrame, part: str | None = None) -> str:
        """Write ``df`` as a new part of ``table``; unpublished until :meth:`publish`.

        Naming the part after a batch id makes a retried batch overwrite its own
        earlier attempt instead of adding a second copy.
        """
        part = part or f"part-{uuid.uuid4().hex[:16]}"
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/{part}")
        self._own.add(f"{self.root}/{table}/{part}")
        return part

    def write_split(self, table: str, df: DataFrame, column: str) -> str:
        """Write ``df`` as one part split by the values of ``column``; returns the part's path."""
        path = f"{self.root}/{table}/part-{uuid.uuid4().hex[:16]}"
        df.write.mode("overwrite").partitionBy(column).parquet(path)
        self._own.add(path)
        return path

    def read_part(self, table: str, part: str, schema: T.StructType | None = None) -> DataFrame:
        """Read one written part, published or not (for example, the rows a run appended)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.part_path(table, part))

    def mark(self, name: str) -> str | None:
        """A small named value recorded in the newest manifest (see ``publish(marks=...)``)."""
        values = self.tables().get(name)
        return values[0] if values else None

    def publish(
        self,
        appended: Mapping[str, str | list[str]] | None = None,
        replaced: Mapping[str, str | list[str]] | None = None,
        base: Mapping[str, list[str]] | None = None,
        marks: Mapping[str, str] | None = None,
    ) -> int:
        """Publish a new manifest: ``base`` (default: current) plus the given parts.

        ``marks`` records small named values with it.
        """
        seq, current = self._manifest()
        parts = {k: list(v) for k, v in (current if base is None else base).items()}
        as_list = lambda v: [v] if isinstance(v, str) else list(v)
        for table, part in (appended or {}).items():
            parts.setdefault(table, []).extend(as_list(part))
        for table, part in (replaced or {}).items():
            parts[table] = as_list(part)
        for name, value in (marks or {}).items():
            parts[name] = [str(value)]
        # A table without parts is recorded with an empty part name so it stays known (and empty).
        rows = [{"table": t, "part": p} for t, ps in sorted(parts.items()) for p in (ps or [""])]
        new_seq = seq + 1
        # Parsed by Spark itself, as rows made in Python would need a Python worker.
        listed = F.from_json(F.lit(json.dumps(rows)), T.ArrayType(_MANIFEST_SCHEMA))
        manifest = self.spark.range(0, 1, 1, 1).select(F.inline(listed))
        manifest.write.mode("overwrite").json(f"{self.root}/manifests/seq={new_seq}")
        self._cached = (new_seq, parts)
        self._published.append((new_seq, {self.part_path(t, p) for t, ps in parts.items() for p in ps}))
        return new_seq

    def remove_old_snapshots(self, keep: int = 3) -> int:
        """Remove what only older snapshots than the last ``keep`` need; returns the number of folders removed.

        Only folders that this instance wrote itself go, so tables that came from
        elsewhere and other runs' parts stay. Readers of the last snapshots see no change.
        """
        if keep < 1:
            raise ValueError("the current snapshot must stay")
        old, kept = self._published[:-keep], self._published[-keep:]
        needed = {path for _, paths in kept for path in paths}
        listed = {path for _, paths in old for path in paths}
        within = lambda folder, paths: any(p == folder or p.startswith(f"{folder}/") for p in paths)
        # A part that no snapshot lists yet may be about to be published.
        gone = {folder for folder in self._own if within(folder, listed) and not within(folder, needed)}
        manifests = {f"{self.root}/manifests/seq={seq}" for seq, _ in old}
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for folder in sorted(gone | manifests):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        self._own -= gone
        self._published = kept
        return len(gone)

    def append_rows(self, table: str, rows: DataFrame) -> str:
        """Append ``rows`` to ``table`` as a new part and publish it; returns the part."""
        part = self.write_part(table, rows)
        self.publish(appended={table: part})
        return part

    def delete_by_key(self, table: str, keys: DataFrame, on: list[str]) -> str:
        """Publish ``table`` without the rows whose ``on`` columns match a row of ``keys``."""
        current = self.read(table)
        part = self.write_part(table, current.join(keys.select(*on).distinct(), on, "left_anti"))
        self.publish(replaced={table: part})
        return part

    def merge_parts(self, table: str, schema: T.StructType | None = None) -> str:
        """Publish the same rows of ``table`` as one part, written in files of Spark's usual size."""
        part = self.write_part(table, self.read(table, schema))
        self.publish(replaced={table: part})
        return part

    def put(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` with ``df`` and publish it; returns the published snapshot."""
        part = self.write_part(table, df)
        self.publish(replaced={table: part})
        return self.read(table)

    def attach(self, paths: Mapping[str, str], publish: bool = True) -> int:
        """Point tables at existing Parquet locations, without copying.

        With ``publish=False`` the tables are only known to this instance until
        its next publish writes them into a manifest (for a scratch store).
        """
        if publish:
            return self.publish(replaced=dict(paths))
        seq, parts = self._manifest()
        parts.update({t: [p] for t, p in paths.items()})
        self._cached = (seq, parts)
        return seq

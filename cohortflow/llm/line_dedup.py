"""Drop lines that an earlier document already has, from a corpus that keeps changing.

An index remembers which documents hold which lines. Documents can be added and
taken out again at any time, and what the index then says is as if they had
never been there. It consists of three tables, published together:

* ``references``: one row for each line a document holds, and one that undoes
  it for each line of a document taken out.
* ``filters``: a cuckoo filter for each shard of the lines' keys. Most lines of
  a new document are in no other; the filters tell so, and only the rest is
  looked up.
* ``shared``: for each line that several documents hold, their exact number and
  the first of them, which keeps the line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.cuckoo import CuckooFilter
from cohortflow.sources.snapshots import SnapshotStore
from cohortflow.sources.workspace import checkpoint_root

MIN_CHARS = 10  # shorter lines always stay
SHARDS = 64
BUCKETS = 1 << 13  # of each layer of a shard's filter
SPACE = " \t\n\v\f\r"
KEY = ["high", "low"]


def _line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``text_key``, the 128-bit key of each line that counts (``high``, ``low``) and its ``place`` in the text.

    A line's key is taken without white space around it and in lower case
    (ASCII only). Lines with fewer than ``min_chars`` code points then have none.
    """
    kind = documents.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), *[T.StructField(n, T.LongType()) for n in ("text_key", *KEY)]])
    schema = schema.add("place", T.IntegerType())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            lines = pc.ascii_lower(pc.ascii_trim(pc.list_flatten(lists), SPACE))
            rows = pc.list_parent_indices(lists)
            place = np.arange(len(lines)) - lists.offsets.to_numpy()[rows.to_numpy()] + lists.offsets[0].as_py()
            counts = pc.greater_equal(pc.utf8_length(lines), min_chars)
            hashes = b"".join(xxhash.xxh3_128_digest(line.as_buffer()) for line in lines.filter(counts))
            key = np.frombuffer(hashes, "<i8").reshape(-1, 2)
            rows = rows.filter(counts)
            columns = [batch["id"].take(rows), batch["text_key"].take(rows), pa.array(key[:, 0].copy()), pa.array(key[:, 1].copy())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place, pa.int32()).filter(counts)], schema.names)

    return documents.select("id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(split, schema)


def _first(document: str) -> Column:
    """The least id; NULL comes last."""
    return F.min(F.struct(F.col(document).isNull().alias("unknown"), F.col(document).alias("id")))


class LineIndex:
    """The index kept under ``path``; only one job may change it at a time.

    ``shards``, ``buckets`` and ``min_chars`` must stay the same for an index.
    About 25,000 lines fill a layer of a shard's filter.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS, buckets: int = BUCKETS, min_chars: int = MIN_CHARS):
        checkpoint_root(spark)
        self.store = SnapshotStore(spark, path)
        self.shards, self.buckets, self.min_chars = shards, buckets, min_chars

    def _filtered(self, keys: DataFrame, work: Callable[[CuckooFilter, np.ndarray], np.ndarray | None]) -> DataFrame:
        """``work`` on each shard's filter and keys: the keys it returns and, if it returns none, the changed filter."""
        buckets = self.buckets

        def one(shard: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter(buckets, filters["filter"].iloc[0] if len(filters) else b"")
            found = work(cuckoo, keys["high"].to_numpy("int64"))
            if found is None:
                return pd.DataFrame({"shard": [shard[0]], "high": [0], "low": [0], "filter": [cuckoo.to_bytes()]})
            return keys[found].assign(shard=shard[0], filter=None)[["shard", *KEY, "filter"]]

        shard = F.pmod("low", F.lit(self.shards)).cast("int").alias("shard")
        sides = keys.select(*KEY, shard).groupBy("shard"), self.filters().groupBy("shard")
        return sides[0].cogroup(sides[1]).applyInPandas(one, "shard int, high long, low long, filter binary")

    def filters(self) -> DataFrame:
        schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("filter", T.BinaryType())])
        return self.store.read("filters", schema) if self.store.has("filters") else self.store.spark.createDataFrame([], schema)

    def _held(self, references: DataFrame) -> DataFrame:
        """The lines that documents still hold, once for each document."""
        # Dealt out by document too, as one line may lie in a third of them.
        return references.repartition(*KEY, "id").groupBy(*KEY, "id").agg(F.sum("change").alias("change")).filter("change > 0")

    def _counted(self, held: DataFrame) -> DataFrame:
        return held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), _first("id").alias("first"))

    def _publish(self, references: str, changed: DataFrame, filters: DataFrame) -> None:
        """Publish new references together with ``changed`` counts and the filters of some shards."""
        shared = changed.filter("n_docs > 1")
        if self.store.has("shared"):
            shared = self.store.read("shared").join(changed, KEY, "left_anti").unionByName(shared)
        fresh = filters.select("shard", "filter").checkpoint()
        rest = self.filters().join(fresh, "shard", "left_anti")
        replaced = {"shared": self.store.write_part("shared", shared), "filters": self.store.write_part("filters", rest.unionByName(fresh))}
        self.store.publish(appended={"references": references}, replaced=replaced)

    def add(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Add documents that the index does not hold. Rows with the same id are one document, also those without an id."""
        lines = _line_keys(documents.select(F.col(key).alias("id"), F.col(text).alias("text")), self.min_chars)
        fresh = lines.select(*KEY, "id").distinct().withColumn("change", F.lit(1).cast("long"))
        part = self.store.write_part("references", fresh)
        counts = self._counted(self.store.read_part("references", part)).checkpoint()
        new = counts
        if self.store.has("references"):
            maybe = self._filtered(counts, lambda cuckoo, keys: cuckoo.holds(keys))
            earlier = self._counted(self._held(self.store.read("references").join(maybe, KEY, "left_semi"))).checkpoint()
            new = counts.join(earlier, KEY, "left_anti")
            both = counts.join(earlier, KEY, "left_semi").unionByName(earlier)
            known = both.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.min("first").alias("first"))
            counts = known.unionByName(new)
        self._publish(part, counts.filter("n_docs > 1"), self._filtered(new, lambda cuckoo, keys: cuckoo.add(keys)))

    def remove(self, ids: DataFrame) -> None:
        """Take documents out again, given their ids in the only column of ``ids``; unknown ids change nothing."""
        references, ids = self.store.read("references"), ids.toDF("gone").distinct()
        gone = self._held(references.join(ids, F.col("id").eqNullSafe(F.col("gone")), "left_semi"))
        part = self.store.write_part("references", gone.withColumn("change", -F.col("change")))
        keys = self.store.read_part("references", part).select(*KEY).distinct().checkpoint()
        # A line that was not shared had one document only, which is gone.
        shared = keys.join(self.store.read("shared"), KEY, "left_semi")
        after = references.unionByName(self.store.read_part("references", part)).join(shared, KEY, "left_semi")
        left = self._counted(self._held(after)).checkpoint()
        lost = keys.join(left, KEY, "left_anti")
        changed = left.unionByName(shared.join(left, KEY, "left_anti").select(*KEY, F.lit(0).cast("long").alias("n_docs"), F.lit(None).alias("first")))
        self._publish(part, changed, self._filtered(lost, lambda cuckoo, keys: cuckoo.remove(keys)))

    def drop_repeated(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``documents`` without the lines that a document of smaller id holds, and with ``n_lines`` and ``n_dropped``.

        ``n_lines`` counts the lines before. All columns are kept, but for ones
        of these two names; a NULL text counts as one empty line and stays NULL.
        """
        named = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
        first = self.store.read("shared").select(*KEY, "first")
        # Rows with the same id and text lose the same lines.
        drops = (
            _line_keys(named, self.min_chars)
            .join(first, KEY)
            .filter(~F.col("id").eqNullSafe(F.col("first.id")))
            .groupBy("id", "text_key")
            .agg(F.collect_set("place").alias("dropped"))
        )
        rest = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
        whole = documents.select(F.struct(*rest).alias("document"))
        at = whole["document"]
        same = at[key].eqNullSafe(drops["id"]) & (F.xxhash64(at[text]) == drops["text_key"])
        whole_text = F.coalesce(at[text], F.lit(""))
        lines = F.split(whole_text, "\n", -1)
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        kept = F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")
        text_left = F.when(F.col("dropped").isNull(), at[text]).otherwise(kept)
        return whole.join(drops, same, "left").select(
            *[(text_left if c == text else at[c]).alias(c) for c in rest],
            (F.octet_length(whole_text) - F.octet_length(F.replace(whole_text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )

"""Align the tokens of two tokenizers over the same texts.

Where a token of each ends at the same byte, the text is cut; the tokens between
two cuts are a group, and all its tokens of one side are linked to all of the
other. How many documents link two ids tells how well the ids correspond.

A text never leaves its task. Spark deals the documents out, and each task
works on Arrow tables: token lists are flattened with their parent indices,
cumulative byte lengths within each document give the tokens' ends, and hash
joins on (document, end) find the cuts. Documents keep their distinct pairs;
counts are added up per batch first, then by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.tokens import load_byte_bpe, load_piece_bpe
from cohortflow.sources.workspace import work_dir

SLICE_BYTES = 1 << 21  # texts are aligned in slices of about this size
SECOND = 1 << 16  # a pair is ``a * SECOND + b``
# The pairs that most documents link are looked up in a broadcast table of this many rows at most.
COMMON_PAIRS = 1 << 18


class _Side:
    """One tokenizer's vocabulary as Arrow arrays, and its tokens of a slice of texts."""

    def __init__(self, tokenizer, lead: str):
        self.encode, self.lead = tokenizer.encode, lead
        known = tokenizer.vocabulary
        if max(known) >= SECOND:
            raise ValueError(f"ids above {SECOND - 1} do not fit into a pair")
        self.bytes = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.binary())
        self.sizes = pc.binary_length(self.bytes)
        self.names = pa.array([str(i) for i in range(max(known) + 1)], pa.string())

    def tokens(self, texts: list[str]) -> pa.ListArray:
        ids = [self.encode(self.lead + text) if text else np.empty(0, "uint32") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype="int32")
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids, dtype="int64"))

    def spell(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes that each list of tokens stands for."""
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, self.bytes.take(tokens.values)), b"")

    def ends(self, tokens: pa.ListArray) -> pa.Table:
        """One row a token: its document, id, end in the document's bytes and place in the slice."""
        ids, parents = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
        running = pc.cumulative_sum(pc.cast(self.sizes.take(ids), pa.int64()))
        before = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(tokens.offsets[:-1])
        return pa.table({
            "doc": parents, "end": pc.subtract(running, before.take(parents)), "id": ids, "at": pa.array(np.arange(len(ids))),
        })

    def write(self, tokens: pa.Table, bounds: np.ndarray) -> pa.Array:
        """The ids of each group as text."""
        names = self.names.take(tokens["id"].combine_chunks())
        return pc.binary_join(pa.ListArray.from_arrays(bounds, names), ",")


def _grouped(tokens: pa.Table, closing: pa.ChunkedArray) -> tuple[pa.Table, np.ndarray]:
    """``tokens`` with the group that each lies in, and where the groups begin and end."""
    closes = np.zeros(len(tokens), "int64")
    closes[closing.to_numpy()] = 1
    group = np.cumsum(closes) - closes
    return tokens.append_column("group", pa.array(group)), np.append(0, np.flatnonzero(closes) + 1).astype("int32")


def _counted(tokens: pa.Table, name: str) -> pa.Table:
    """How often each group holds each id."""
    key = pa.table({"key": pc.add(pc.multiply(tokens["group"], SECOND), tokens["id"])})
    found = key.group_by("key", use_threads=False).aggregate([("key", "count")])
    group, ids = np.divmod(found["key"].to_numpy(), SECOND)
    return pa.table({"group": group, name: ids, f"n_{name}": found["key_count"]})


def _align_slice(texts: list[str], first: _Side, second: _Side) -> dict[str, pa.Array]:
    """The columns of :func:`align_documents` but the key, for a few texts."""
    a, b = first.tokens(texts), second.tokens(texts)
    spelled = pa.array([(" " + text if text else "").encode() for text in texts], pa.binary())
    same = pc.and_(pc.equal(first.spell(a), spelled), pc.equal(second.spell(b), spelled))
    if not pc.all(same).as_py():
        kept = [text if ok else "" for text, ok in zip(texts, same.to_pylist())]
        return _align_slice(kept, first, second)

    left, right = first.ends(a), second.ends(b)
    cuts = left.select(["doc", "end", "at"]).join(
        right.select(["doc", "end", "at"]), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False
    )
    left, left_bounds = _grouped(left, cuts["at"])
    right, right_bounds = _grouped(right, cuts["at_b"])
    groups = np.bincount(cuts["doc"].to_numpy(), minlength=len(texts))

    # A group links two ids as often as it holds the one times the other.
    linked = _counted(left, "a").join(_counted(right, "b"), "group", join_type="inner", use_threads=False)
    of_doc = pa.array(np.repeat(np.arange(len(texts)), groups)).take(linked["group"])
    key = pc.add(pc.multiply(of_doc, SECOND * SECOND), pc.add(pc.multiply(linked["a"], SECOND), linked["b"]))
    pairs = pa.table({"key": key, "links": pc.multiply(linked["n_a"], linked["n_b"])})
    pairs = pairs.group_by("key", use_threads=False).aggregate([("links", "sum")]).sort_by("key")
    docs, pair = np.divmod(pairs["key"].to_numpy(), SECOND * SECOND)
    bounds = np.searchsorted(docs, np.arange(len(texts) + 1)).astype("int32")

    written = pc.binary_join_element_wise(first.write(left, left_bounds), second.write(right, right_bounds), "|")
    written = pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(groups)).astype("int32"), written), ";")
    return {
        "n_a": pc.list_value_length(a),
        "n_b": pc.list_value_length(b),
        "groups": written,
        "n_groups": pa.array(groups),
        "pairs": pa.ListArray.from_arrays(bounds, pair),
        "links": pa.ListArray.from_arrays(bounds, pairs["links_sum"].combine_chunks()),
    }


def align_documents(
    documents: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text", with_groups: bool = False
) -> DataFrame:
    """One row a document: its aligned tokens of the two vocabularies, given as paths that every executor can open.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, ``groups_sha256``
    is a digest of ``groups`` (``a1,a2|b1;a3|b2,b3`` in ids), which is returned if
    asked for. ``pairs`` are the distinct linked ids, each as ``a * SECOND + b``,
    and ``links`` how often each is linked. Special tokens inside texts are
    plain text. A text that is NULL or empty, or that one of the tokenizers
    does not give back exactly, has no tokens and an empty digest. ``row`` tells
    documents apart whose keys are equal or NULL; other input columns are left out.

    The result is written to the shared folder, so texts are tokenized once.
    """
    numbers, lists, strings = (T.LongType(), pa.int64()), (T.ArrayType(T.LongType()), pa.list_(pa.int64())), (T.StringType(), pa.string())
    kinds = {"n_a": numbers, "n_b": numbers, "n_groups": numbers, "pairs": lists, "links": lists, "groups_sha256": strings}
    kinds |= {"groups": strings} if with_groups else {}
    schema = T.StructType([T.StructField("key", documents.schema[key].dataType)])
    for name, (kind, _) in kinds.items():
        schema = schema.add(name, kind)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _Side(load_byte_bpe(byte_bpe), " "), _Side(load_piece_bpe(piece_bpe), "")
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="int64") // SLICE_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                out = _align_slice(pc.fill_null(part["text"], "").to_pylist(), first, second)
                out["groups_sha256"] = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in out["groups"].to_pylist()])
                columns = [part["key"], *[pc.cast(out[name], kind) for name, (_, kind) in kinds.items()]]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    path = work_dir(documents.sparkSession, "aligned")
    aligned = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(align, schema)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path).withColumnRenamed("key", key)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs``: how many documents link each two ids; ``best`` where no pair of the same first id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table({"pair": pc.list_flatten(batch["pairs"])}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
            yield from found.rename_columns(["pair", "n"]).to_batches()

    merged = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    # At most one row for each id of the second vocabulary.
    of_first = Window.partitionBy(F.shiftright("pair", 16))
    return merged.withColumn("best", F.col("n_docs") == F.max("n_docs").over(of_first))


def score_links(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Per ``row`` of ``aligned``: ``n_links``, those that are ``best`` (``n_best``), and the sum of all links' ``n_docs``.

    Pairs that many documents share are looked up where the documents lie.
    Only the other pairs are shuffled, and none of these is frequent.
    """
    counts = counts.checkpoint()
    common = counts.orderBy(F.desc("n_docs"), "pair").limit(common_pairs).checkpoint()
    rare = counts.join(common, "pair", "left_anti")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select("row", "l.pairs", "l.links")
    found = links.join(F.broadcast(common), F.col("pairs") == F.col("pair"), "left")
    sums = [
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_docs")).alias("count_sum"),
    ]
    seldom = found.filter("pair is null").select("row", "pairs", "links").join(rare, F.col("pairs") == F.col("pair"))
    parts = [part.groupBy("row").agg(*sums) for part in (found.filter("pair is not null"), seldom)]
    totals = parts[0].unionByName(parts[1]).groupBy("row")
    return totals.agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])

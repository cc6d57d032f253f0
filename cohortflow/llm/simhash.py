"""Near-duplicate detection by SimHash with bit-sliced comparison.

A text's fingerprint has a bit for each bit position that is set in over half
of its shingles' hashes. Texts link if their fingerprints differ in few bits.

Candidates come from an exact argument: cut the 64 bits into ``radius`` + 2
blocks; fingerprints within the radius agree on two blocks at least. So each
pair of blocks makes a table in which near fingerprints share a bucket.

Within a bucket, fingerprints are stored as bit planes: word *i* of plane *b*
holds bit *b* of 64 of them. One XOR then compares a bit of 64 fingerprints,
and bitwise counters with carries add up the distances. A block is abandoned
once all of its distances exceed the radius. Each bucket reports only who
belongs together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.sources.workspace import checkpoint_root

BITS = 64
SEED = 42
TILE = 4096  # a larger bucket is compared in pairs of tiles of about this size
LANES = np.arange(BITS, dtype="uint64")
ONE, ALL = np.uint64(1), np.uint64(2**64 - 1)


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of all shingles of lower-cased words; zero without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    grams = map(b" ".join, zip(*[tokens[i:] for i in range(shingle)])) if len(tokens) >= shingle else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), "uint64")
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("uint64")[0])


def add_fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key``, its text's ``fingerprint`` as a signed long, and ``row``, a hash of both columns."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return documents.select(
        F.col(key).alias("key"), fingerprint(F.col(text)).alias("fingerprint"), F.xxhash64(key, text).alias("row")
    )


def bit_planes(lanes: np.ndarray) -> np.ndarray:
    """Planes of fingerprints given as (words, 64 lanes): plane b, word i has bit b of lane 0 to 63."""
    return np.stack([(((lanes >> b) & ONE) << LANES).sum(axis=-1, dtype="uint64") for b in LANES])


def near_lanes(planes: np.ndarray, probes: np.ndarray, radius: int) -> np.ndarray:
    """Which lanes lie within ``radius`` of a probe, as bits.

    ``probes`` has the probes' own bits plane by plane, spread to whole words,
    and broadcasts against ``planes``.
    """
    shape = np.broadcast_shapes(planes.shape[1:], probes.shape[1:])
    # Counters start so that the last carry comes with difference radius + 1.
    width = radius.bit_length() or 1
    start = (1 << width) - 1 - radius
    counters = [np.full(shape, ALL if start >> k & 1 else 0, "uint64") for k in range(width)]
    beyond = np.zeros(shape, "uint64")
    for plane, probe in zip(planes, probes):
        carry = plane ^ probe
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if (beyond == ALL).all():
            break
    return ~beyond


def spread(planes: np.ndarray, lane: np.ndarray) -> np.ndarray:
    """A lane's bit in each plane, repeated over a whole word."""
    return np.uint64(0) - ((planes >> lane) & ONE)


def small_groups(lanes: np.ndarray, valid: np.ndarray, radius: int) -> np.ndarray:
    """For groups of up to 64 (a row each), the first lane that each lane is connected to."""
    planes = bit_planes(lanes)
    near = np.stack([near_lanes(planes, spread(planes, lane), radius) & valid for lane in LANES])
    for lane in LANES:  # reachable through this lane
        near |= spread(near, lane) & near[int(lane)]
    first = near & (~near + ONE)
    return np.where(first > 0, np.bitwise_count(first - ONE), 0).T


def large_group(values: np.ndarray, radius: int, rows: int = 256) -> np.ndarray:
    """The same for one group of any size: the first member that each is connected to."""
    padded = np.resize(values, -(-len(values) // BITS) * BITS).reshape(-1, BITS)
    planes = bit_planes(padded)[:, None, :]
    label = np.arange(len(values), dtype="int32")
    neighbours = []
    for at in range(0, len(values), rows):
        probes = values[at : at + rows]
        own = np.stack([np.uint64(0) - ((probes >> b) & ONE) for b in LANES])[:, :, None]
        neighbours.append(near_lanes(planes, own, radius).view("uint8"))

    def lowest(near: np.ndarray) -> np.ndarray:
        linked = np.unpackbits(near, axis=1, count=len(values), bitorder="little").view(bool)
        return np.where(linked, label, len(values)).min(axis=1)

    while True:  # lower labels spread over neighbours and follow their own label
        new = np.concatenate([lowest(near) for near in neighbours])
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_sorted(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within runs of equal ``bucket``, of rows sorted by it."""
    rest = pd.DataFrame()

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        buckets = rows["bucket"].to_numpy()
        begins = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        sizes = np.diff(np.append(begins, len(rows)))
        values, nodes = rows["fingerprint"].to_numpy().view("uint64"), rows["node"].to_numpy()
        small = (sizes > 1) & (sizes <= BITS)
        if small.any():
            lane = np.arange(BITS)
            own = lane < sizes[small][:, None]
            at = begins[small][:, None] + np.where(own, lane, 0)
            valid = (own.astype("uint64") << LANES).sum(axis=1, dtype="uint64")
            first = np.take_along_axis(at, small_groups(values[at], valid, radius).astype("int64"), 1)
            yield pd.DataFrame({"a": nodes[at[own]], "b": nodes[first[own]]})
        for begin, size in zip(begins[sizes > BITS], sizes[sizes > BITS]):
            first = large_group(values[begin : begin + size], radius)
            yield pd.DataFrame({"a": nodes[begin : begin + size], "b": nodes[begin + first]})

    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        whole = rows["bucket"].ne(rows["bucket"].iloc[-1]) if len(rows) else []
        rest = rows[~whole] if len(rows) else rows  # its bucket may go on in the next batch
        if any(whole):
            yield from (x[x["a"] != x["b"]] for x in linked(rows[whole]))
    if len(rest):
        yield from (x[x["a"] != x["b"]] for x in linked(rest))


def link_fingerprints(nodes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``nodes`` (``node``, ``fingerprint``, each once) within ``radius`` bits."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    block = lambda i: F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))
    tables = [F.xxhash64(F.lit(n), block(i), block(j)) for n, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*tables)).alias("key"))

    # Every two tiles of a large bucket meet in a bucket of their own.
    large = keyed.groupBy("key").count().filter(F.col("count") > tile).select("key", F.ceil(F.col("count") / tile).alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)),
    )
    bucketed = keyed.join(large, "key", "left").select(
        "node", "fingerprint", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(pairs)).alias("bucket")
    )
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = bucketed.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return runs.mapInPandas(lambda batches: link_sorted(batches, radius), "a long, b long")


def _labelled(documents: DataFrame, key: str, text: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``key`` and ``fingerprint``; each fingerprint's ``label``, shared by its group, and ``first`` row."""
    checkpoint_root(documents.sparkSession)
    printed = add_fingerprints(documents, key, text, shingle).checkpoint()
    # Equal fingerprints are one node. Rows without a key come last.
    first = F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "row")).alias("first")
    nodes = printed.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")).checkpoint()
    groups = connected_components(link_fingerprints(nodes, radius))
    labelled = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("label"), "first")
    return printed, labelled


def group_near_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row an input row: ``key`` (an integer), ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest key that links of at most ``radius``
    differing bits lead to, NULL if none of these rows has a key. Texts without
    words, NULL ones included, have fingerprint zero and link like others.
    """
    printed, labelled = _labelled(documents, key, text, shingle, radius)
    labelled = labelled.checkpoint()
    names = labelled.groupBy("label").agg(F.min("first.key").cast("long").alias("component"))
    named = labelled.join(names, "label").select("fingerprint", "component")
    return printed.join(named, "fingerprint").select(
        F.col("key").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def without_near_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``documents`` with one of each group of near copies, the one with the smallest key."""
    _, labelled = _labelled(documents, key, text, shingle, radius)
    kept = labelled.groupBy("label").agg(F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
    marked = documents.withColumn("_row", F.xxhash64(key, text))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row", key, text]).drop("_row")

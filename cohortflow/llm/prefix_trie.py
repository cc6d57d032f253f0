"""The trie of what conversations have in common from their beginning on.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it. Serving or training on a node's text once
saves its tokens for every member but one, and sums over subtrees tell where
that pays most.

A node is named by its smallest member and its depth, which no other node
shares. The sums come from a centroid decomposition: a tree is split at a node
that has at least half of the weight at or below it, while none of its children
has; the total at or below it is added to the nodes from there up to the top,
and the parts are split in turn. So a conversation of a million turns takes
twenty rounds, not a million. Spark splits the trees that are too large for a
task, and tasks finish the parts by the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.words import word_count
from cohortflow.sources.workspace import checkpoint_root

PART_NODES = 50_000  # parts of so many nodes are finished in a task
VALUES = ["n_leaves", "saved_tokens"]
NODE, PART = ["conv_id", "depth"], ["part_conv", "part_depth"]


def number_turns(turns: DataFrame, columns: dict[str, F.Column] | None = None) -> DataFrame:
    """``conv_id`` and ``depth`` (from 1) of each turn, with ``columns`` computed from it (default: role and text).

    Turns are in order of ``turn`` (NULL first), then role and text; NULL roles
    and texts are empty. Turns without a ``conv_id`` belong to no conversation
    and are left out. Rows are dealt out in this order, so that even a single
    conversation spreads over many tasks.
    """
    checkpoint_root(turns.sparkSession)
    filled = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order, buckets = ["conv_id", "turn", "role", "text"], int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = columns or {"role": F.col("role"), "text": F.col("text")}
    line = (
        filled.repartitionByRange(buckets, *order)
        .sortWithinPartitions(*order)
        .select("conv_id", *[c.alias(name) for name, c in columns.items()], F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("bucket"))
        .checkpoint()
    )
    # A row for each conversation and bucket that it has turns in.
    parts = line.groupBy("conv_id", "bucket").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start"))
    before = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start") + 1).drop("n", "start")
    return line.join(parts, ["conv_id", "bucket"]).select("conv_id", (F.col("at") + F.col("before")).alias("depth"), "bucket", *columns)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row a turn: a 128-bit digest (``high``, ``low``) of all turns up to it, and its words.

    Each turn is hashed with its place, so that the digest of a sequence is the
    XOR of its turns and can be summed up in parts.
    """
    salted = lambda salt, *columns: F.xxhash64(F.lit(salt), *columns)
    line = number_turns(turns, {"high": salted(1, "role", "text"), "low": salted(2, "role", "text"), "words": word_count(F.col("text"))})
    line = line.withColumns({"high": salted(3, "depth", "high", "low"), "low": salted(4, "depth", "high", "low")})
    xor = lambda window: [F.bit_xor(c).over(window).alias(f"{c}_before") for c in ("high", "low")]
    before = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = line.groupBy("conv_id", "bucket").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"))
    running = Window.partitionBy("conv_id", "bucket").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    so_far = lambda c: F.bit_xor(c).over(running).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(c)
    return line.join(parts.select("conv_id", "bucket", *xor(before)), ["conv_id", "bucket"]).select(
        "conv_id", "depth", so_far("high"), so_far("low"), "words"
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = PART_NODES) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each conversation ends.

    A node's row holds ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root, which has depth 0 and no text),
    ``n_convs`` and ``n_children``; over its subtree, itself included,
    ``n_leaves`` and ``saved_tokens``, the words of each node's last turn times
    its members but one. The second table names the node (``conv_id``,
    ``depth``) at which each ``member`` ends.

    ``conversations`` (``conv_id``) adds conversations without turns, which end
    at the root. Repeated turns all count. Without conversations there are no nodes.
    """
    prefixes = _prefixes(turns).checkpoint()
    known = prefixes.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    # Each conversation's length; each also passes the root.
    lengths = known.distinct().join(prefixes.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left").na.fill(0, ["length"])
    roots = lengths.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "high", "low", "words")], "length")
    passed = prefixes.join(lengths, "conv_id").unionByName(roots)
    trie = passed.groupBy("depth", "high", "low").agg(
        F.min("conv_id").alias("owner"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("words").alias("words"),
        # The members of all nodes at or below, as each conversation passes one node a turn.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    ).checkpoint()
    # Which node each conversation passes at each depth.
    below_root = passed.filter("depth > 0").join(trie.select("depth", "high", "low", "owner"), ["depth", "high", "low"])
    root = trie.filter("depth = 0").select("owner").scalar()
    paths = below_root.select("conv_id", "depth", "owner", "length").unionByName(
        roots.select("conv_id", "depth", root.alias("owner"), "length")
    ).checkpoint()

    up = paths.select(F.col("conv_id").alias("owner"), (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    nodes = trie.drop("high", "low").join(up, ["owner", "depth"], "left").withColumnRenamed("owner", "conv_id")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = nodes.join(children, NODE, "left").na.fill(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    }).checkpoint()
    sums = sum_subtrees(nodes.select(*NODE, "parent_conv_id", "weight", *VALUES), paths, part_nodes)
    ends = paths.filter("depth = length").select(F.col("conv_id").alias("member"), F.col("owner").alias("conv_id"), "depth")
    return nodes.drop("weight", "words", *VALUES).join(sums, NODE), ends


def sum_subtrees(nodes: DataFrame, paths: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """``VALUES`` of ``nodes`` summed over each node's subtree, by centroid decomposition.

    ``weight`` is a positive weight summed over each subtree already. ``paths``
    names the node (``owner``, ``depth``) that each ``conv_id`` passes at each depth.
    """
    at = lambda name, shift=0: paths.select(F.col("conv_id"), (F.col("depth") + shift).alias("c_depth"), F.col("owner").alias(name))
    work = nodes.withColumns({"part_conv": F.lit(None).cast(nodes.schema["conv_id"].dataType), "part_depth": F.lit(0).cast("long")})
    work = work.withColumn("part_conv", nodes.filter("depth = 0").select("conv_id").scalar())
    added = []
    while True:
        large = work.groupBy(*PART).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("all")).filter(F.col("n") > part_nodes).drop("n").checkpoint()
        if large.isEmpty():
            break
        rest, split = work.join(large, PART, "left_anti"), work.join(large, PART)
        # Nodes with at least half the weight form a path from the top; the last of them is the centroid.
        centroids = split.filter(F.col("weight") * 2 >= F.col("all")).groupBy(*PART).agg(
            F.max(F.struct("depth", "conv_id", "weight")).alias("c")
        ).select(*PART, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv"), F.col("c.weight").alias("c_weight")).checkpoint()
        # A node lies below the centroid if its own path passes it; then the next node on the path tops its new part.
        split = (
            split.drop("all").join(centroids, PART)
            .join(at("passes"), ["conv_id", "c_depth"], "left")
            .join(at("next", -1), ["conv_id", "c_depth"], "left")
            .withColumn("below", F.coalesce((F.col("passes") == F.col("c_conv")) & (F.col("depth") >= F.col("c_depth")), F.lit(False)))
            .checkpoint()
        )
        totals = split.filter("below").groupBy(*PART).agg(*[F.sum(v).alias(v) for v in VALUES])
        # From the centroid up to the top of its part.
        upward = centroids.join(totals, PART).join(
            paths.select(F.col("conv_id").alias("c_conv"), "depth", F.col("owner").alias("conv_id")), "c_conv"
        ).filter("depth between part_depth and c_depth").select(*NODE, "c_weight", *VALUES).checkpoint()
        added.append(upward.select(*NODE, *VALUES))
        lighter = upward.select(*NODE, F.col("c_weight").alias("less"))
        is_centroid = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        parts = split.filter(~is_centroid).join(lighter, NODE, "left").withColumns({
            "weight": F.col("weight") - F.coalesce("less", F.lit(0)),
            "part_conv": F.when(F.col("below"), F.col("next")).otherwise(F.col("part_conv")),
            "part_depth": F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("part_depth")),
        })
        work = rest.unionByName(parts.select(*rest.columns)).checkpoint()

    schema = T.StructType([work.schema[c] for c in NODE] + [T.StructField(v, T.LongType()) for v in VALUES])
    # Equal parts come together, so a task sees each part whole.
    sums = work.repartition(*PART).sortWithinPartitions(*PART, "depth").mapInPandas(_finish_parts, schema)
    for more in added:
        sums = sums.unionByName(more)
    return sums.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in VALUES])


def _finish_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up the subtrees of whole parts, which come one after the other in order of depth."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero((held[PART] != held[PART].shift()).any(axis=1))
        yield _sum_parts(held[: starts[-1]])
        held = held[starts[-1] :].reset_index(drop=True)  # the last part may go on
    if held is not None:
        yield _sum_parts(held)


def _sum_parts(nodes: pd.DataFrame) -> pd.DataFrame:
    place = {node: i for i, node in enumerate(zip(nodes["conv_id"], nodes["depth"]))}
    parents = [place.get(node, -1) for node in zip(nodes["parent_conv_id"], nodes["depth"] - 1)]
    tops = [d == top for d, top in zip(nodes["depth"], nodes["part_depth"])]
    starts = [*np.flatnonzero(tops), len(nodes)]
    values, weight = nodes[VALUES].to_numpy("int64"), nodes["weight"].tolist()
    sums = np.zeros_like(values)
    parts = [list(range(a, b)) for a, b in zip(starts, starts[1:])]
    while parts:
        part = parts.pop()
        centroid = next(v for v in reversed(part) if 2 * weight[v] >= weight[part[0]])
        top_of, upper, lower = {}, [], {}  # the part below the centroid that a node falls into
        for v in part:
            if v == centroid:
                top_of[v] = v
            elif (above := top_of.get(parents[v])) is not None:
                top_of[v] = v if above == centroid else above
                lower.setdefault(top_of[v], []).append(v)
            else:
                upper.append(v)
        total, share, v = values[list(top_of)].sum(axis=0), weight[centroid], centroid
        while True:
            sums[v] += total
            weight[v] -= share
            if v == part[0]:
                break
            v = parents[v]
        parts += [p for p in (upper, *lower.values()) if p]
    return nodes[NODE].assign(**{name: sums[:, i] for i, name in enumerate(VALUES)})


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ``member`` ids that end there, ascending and joined by commas.

    Ids are written together in runs that fit a task, and the digest is fed run by run.
    """
    from hashlib import sha256

    runs = (
        ends.repartitionByRange(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), *NODE, "member")
        .withColumn("run", F.spark_partition_id())
        .checkpoint()
        .groupBy(*NODE, "run")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("ids"))
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, so_far = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"]):
                if (conv, depth) == node:
                    so_far.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, so_far.hexdigest()))
                node, so_far = (conv, depth), sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, so_far.hexdigest())], columns=[*NODE, "ends_sha256"])

    schema = T.StructType([ends.schema[c] for c in NODE] + [T.StructField("ends_sha256", T.StringType())])
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInPandas(digest, schema)

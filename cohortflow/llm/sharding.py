"""Shuffle a data set of any size into evenly filled shards.

Two passes, as for a card deck that does not fit on the table:

1. scatter the records into buckets by a seeded hash of their key, so that each
   bucket is a uniform sample small enough for one task's memory;
2. shuffle each bucket (Fisher-Yates, Spark's ``shuffle``) and lay the buckets
   end to end.

Shards are equal cuts of that order, so their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 24 << 20


def shuffle_into_shards(
    records: DataFrame, key: str, size: Column, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` should tell records apart and ``size`` estimates a record's bytes.
    NULL keys are allowed. Repeated rows each get a slot of their own. Input
    columns named ``shard`` or ``slot`` are replaced. No rows give no rows.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    drawn = records.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
        size.cast("long").alias("bytes"),
    )
    total, rows = drawn.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count(F.lit(1))).first()
    buckets = max(1, -(-total // bucket_bytes))
    scattered = drawn.select("record", "draw", F.pmod("draw", F.lit(buckets)).alias("bucket"))

    # One row a bucket: where each begins in the shuffled order.
    filled = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    begins = filled.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("begin"))

    # The sort gives every rerun the same order to shuffle.
    shuffled = (
        scattered.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "draw")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    placed = (
        shuffled.join(begins, "bucket")
        .select("begin", F.posexplode("records").alias("at", "record"))
        .select("record", (F.col("begin") + F.col("at")).alias("place"))
        .withColumn("shard", F.expr(f"place * {shards} div {max(rows, 1)}"))
    )
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return placed.select("record.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=<n>`` a shard; each file holds a run of slots in order."""
    sharded.write.partitionBy("shard").parquet(path)

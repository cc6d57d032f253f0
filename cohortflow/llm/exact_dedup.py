"""Exact deduplication by mergeable counting filters.

Each partition counts the 64-bit fingerprints of its texts in a counting
quotient filter: a fingerprint's high bits (the quotient) say which run it is
in, its low bits (the remainder) are stored in order within the run, with a
count. Such filters hold whole fingerprints, so merging two loses nothing: it
is a merge of sorted remainders. They are merged by ranges of quotients.

Only fingerprints that count more than one can hide equal texts. Their
documents, and no others, are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.workspace import checkpoint_root

QUOTIENT_BITS = 16
REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
RANGE_ROWS = 2_000_000  # fingerprints that one task merges
LARGE_GROUPS = 1000  # a group with more than this part of all rows is spread out

FILTER = "range int, runs array<int>, remainders array<long>, counts array<long>"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each quotient's run, and all remainders with their counts, in order."""
    order = np.argsort(fingerprints, kind="stable")
    values = fingerprints[order]
    firsts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    values = values[firsts]
    runs = np.bincount((values >> REMAINDER_BITS).astype("int64"), minlength=1 << QUOTIENT_BITS)
    remainders = values & ((np.uint64(1) << REMAINDER_BITS) - np.uint64(1))
    return runs, remainders, np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]


def read_filter(first: int, runs: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The fingerprints of a filter whose runs begin at quotient ``first``."""
    quotients = np.repeat(np.arange(first, first + len(runs), dtype="uint64"), runs)
    return (quotients << REMAINDER_BITS) | remainders.astype("uint64")


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """``fingerprint`` and ``count`` of those that occur more than once in the one (long) column given.

    ``rows`` is the number of rows; it sets how many tasks merge the filters.
    """
    ranges = 1 << min(QUOTIENT_BITS, max(0, (rows // RANGE_ROWS).bit_length()))
    width = (1 << QUOTIENT_BITS) // ranges

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch.iloc[:, 0].to_numpy().view("uint64") for batch in batches]
        values = np.concatenate([*found, np.empty(0, "uint64")])
        runs, remainders, counts = build_filter(values, np.ones(len(values), "int64"))
        ends = np.append(0, np.cumsum(runs))
        for part in range(ranges):
            cut = slice(ends[part * width], ends[(part + 1) * width])
            if cut.start < cut.stop:
                own = runs[part * width : (part + 1) * width]
                yield pd.DataFrame({"range": [part], "runs": [own], "remainders": [remainders[cut].view("int64")], "counts": [counts[cut]]})

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        first = int(filters["range"].iloc[0]) * width
        values = [read_filter(first, runs, rest) for runs, rest in zip(filters["runs"], filters["remainders"])]
        runs, remainders, counts = build_filter(np.concatenate(values), np.concatenate(list(filters["counts"])))
        more = counts > 1
        return pd.DataFrame({"fingerprint": read_filter(0, runs, remainders)[more].view("int64"), "count": counts[more]})

    return fingerprints.mapInPandas(count, FILTER).groupBy("range").applyInPandas(merge, "fingerprint long, count long")


def _with_groups(digests: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """``digests`` with the group of each text, NULL for texts that occur once.

    Fewer than ``LARGE_GROUPS`` groups can each own more than that part of all ``rows``. They are
    sent to their rows; only rows of smaller groups meet by text.
    """
    large = F.col("group_size") * LARGE_GROUPS > rows
    marked = digests.join(F.broadcast(groups.filter(large)), "text_sha256", "left")
    rest = marked.filter("group_size IS NULL").drop("keep_id", "group_size").join(groups.filter(~large), "text_sha256", "left")
    return marked.filter("group_size IS NOT NULL").unionByName(rest)


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row an input row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if their bytes are; NULL counts as empty. Of equal texts the
    row with the largest key stays, one without a key only if none has one. Rows
    that also share that key all count as kept here; ``without_copies`` leaves one
    of them.
    """
    checkpoint_root(documents.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = documents.select(
        F.col(key).alias("key"), F.xxhash64(whole).alias("fingerprint"), F.sha2(whole, 256).alias("text_sha256")
    ).checkpoint()
    rows = digests.count()
    repeated = repeated_fingerprints(digests.select("fingerprint"), rows)

    # Grouping on the text itself compares every byte; copies collapse before the shuffle.
    # Key and fingerprint together tell rows without a key apart.
    row = F.xxhash64("key", "fingerprint").alias("row")
    suspects = digests.join(repeated, "fingerprint", "left_semi").select(row).distinct()
    groups = (
        documents.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(key, F.xxhash64(whole)).alias("row"))
        .join(suspects, "row", "left_semi")
        .groupBy("text")
        .agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .checkpoint()
    )
    return _with_groups(digests, groups, rows).select(
        F.col("key").alias(key),
        F.coalesce("keep_id", "key").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def without_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row for each different text, the one with the largest key."""
    row = ["_digest", "_row"]  # the second spreads a text's copies over the tasks
    kept = find_copies(documents, key, text).filter("kept").select(
        F.col("text_sha256").alias("_digest"), F.xxhash64(key, "text_sha256").alias("_row")
    )
    marked = documents.withColumn("_digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).withColumn("_row", F.xxhash64(key, "_digest"))
    # Rows left with the same key and text are repeats of one row.
    return marked.join(kept.distinct(), row, "left_semi").dropDuplicates(row).drop(*row)

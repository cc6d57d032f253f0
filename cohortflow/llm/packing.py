"""Pack tokenized documents into training sequences with little padding.

A document is cut into full windows and one rest. Rests are routed to context
sizes (256, 512, 1024 tokens) by length. From the longest context down, rests
that share a length are packed alike: a rest opens a window, and the gap is
filled with the longest shorter rests that fit. A shorter window stands only if
it is exactly full, else it is filled on to the full length.

The packing is decided on the histogram of lengths, which is bounded by the
window and not by the corpus. Each piece then finds its sequence from its rank
among the pieces of its length, so no text moves and no group is gathered.
Sequences of each context are dealt in turn to steps, so that steps are alike.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.tokens import load_byte_bpe
from cohortflow.sources.workspace import checkpoint_root

WINDOW = 1024
CONTEXTS = (1024, 512, 256)
STEP_TOKENS = 1 << 19
END = 0  # closes every document

# Pieces of a length are ranked in so many parts at once; full windows are by far the most.
REST_PARTS, FULL_PARTS = 64, 4096

def cut_documents(
    documents: DataFrame, vocabulary: str, key: str, text: str, window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """Tokenize and cut: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` a piece, ``ids`` if asked for.

    Ids are those of ``vocabulary``, a ``tokenizers`` file of a byte-level BPE at a
    path that every executor can open, with an end id after each document.
    Strings of special tokens become these tokens. NULL text is empty and so just the end id.
    """
    kind = documents.schema[key].dataType
    fields = [("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()), ("doc_tokens", T.LongType())]
    fields += [("ids", T.ArrayType(T.IntegerType()))] * with_ids
    schema = T.StructType([T.StructField("key", kind), *[T.StructField(n, t) for n, t in fields]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_byte_bpe(vocabulary, special=True)
        for batch in batches:
            rows = []
            for name, words in zip(batch["key"], batch["text"]):
                ids = np.append(tokenizer.encode(words or ""), END).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((name, start, len(piece), crc32(piece.tobytes()), len(ids), piece.astype("i4"))[: len(schema)])
            yield pd.DataFrame(rows, columns=schema.names).astype({"key": batch["key"].dtype} if rows else {})

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(cut, schema)


def plan_windows(counts: dict[int, int], window: int = WINDOW, contexts: tuple[int, ...] = CONTEXTS) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are.

    A row is a run of pieces of one length, from rank ``first`` on: ``copies``
    of them, ``length`` apart from ``offset`` on, go into each of the sequences
    from ``sequence`` on. ``context`` is the length those are padded to and
    ``turn`` the number of sequences of that context before them.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    placed = dict.fromkeys(left, 0)
    turns = dict.fromkeys(contexts, 0)
    rows, sequence = [], 0

    def fill(opening: int, size: int) -> tuple[dict[int, int], int]:
        parts, gap = {opening: 1}, size - opening
        at = bisect_right(lengths, gap) - 1
        while gap and at >= 0:
            length = lengths[at]
            if n := min(gap // length, left[length] - parts.get(length, 0)):
                parts[length] = parts.get(length, 0) + n
                gap -= n * length
            at = min(at, bisect_right(lengths, gap)) - 1
        return parts, gap

    while lengths:
        opening = lengths[-1]
        context = min(c for c in contexts if c >= opening)
        parts, gap = fill(opening, context)
        if gap and context < window:
            context = window
            parts, gap = fill(opening, window)
        times = min(left[length] // n for length, n in parts.items())
        offset = 0
        for length, n in parts.items():
            rows.append((length, placed[length], n, offset, sequence, context, turns[context]))
            placed[length] += n * times
            left[length] -= n * times
            offset += n * length
        lengths = [length for length in lengths if left[length]]
        sequence += times
        turns[context] += times
    names = ["length", "first", "copies", "offset", "sequence", "context", "turn"]
    return pd.DataFrame(rows, columns=names, dtype="int64").sort_values(["length", "first"], ignore_index=True)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """One row a piece of a document: which ids it holds and where they lie.

    ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` (and ``ids``)
    describe the piece; ``sequence_id``, ``offset``, ``context`` and ``step``
    place it. Every id lies in exactly one piece. Repeated rows are packed as
    documents of their own; other input columns are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    pieces = cut_documents(documents, vocabulary, key, text, window, with_ids).checkpoint()
    parts = F.when(F.col("length") == window, FULL_PARTS).otherwise(REST_PARTS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("key", "start"), parts).cast("int"))

    # At most window * REST_PARTS + FULL_PARTS rows, whatever the corpus holds.
    histogram = pieces.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    plan = plan_windows(histogram.groupby("length")["count"].sum().to_dict(), window, contexts)
    cells = (histogram["length"] * FULL_PARTS + histogram["part"]).to_numpy()
    before = (histogram.groupby("length")["count"].cumsum() - histogram["count"]).to_numpy()
    runs = {name: plan[name].to_numpy() for name in plan}
    apart = 1 << 50  # more than the pieces of any length
    begins = runs["length"] * apart + runs["first"]
    steps = max(1, round(int((histogram["length"] * histogram["count"]).sum()) / step_tokens))

    fields = T.StructType([T.StructField(n, T.LongType()) for n in ("sequence_id", "offset", "context", "step")])

    @F.pandas_udf(fields)
    def place(length: pd.Series, part: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = before[np.searchsorted(cells, length * FULL_PARTS + part)] + rank.to_numpy()
        run = np.searchsorted(begins, length.to_numpy() * apart + rank, side="right") - 1
        of = {name: column[run] for name, column in runs.items()}
        nth, copy = np.divmod(rank - of["first"], of["copies"])
        return pd.DataFrame(
            {
                "sequence_id": of["sequence"] + nth,
                "offset": of["offset"] + copy * of["length"],
                "context": of["context"],
                "step": (of["turn"] + nth) % steps,
            }
        )

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "start")) - 1
    placed = pieces.withColumn("rank", rank.cast("long")).withColumn("at", place("length", "part", "rank"))
    columns = [c for c in pieces.columns if c not in ("key", "part")]
    return placed.select(F.col("key").alias(key), *columns, "at.*")

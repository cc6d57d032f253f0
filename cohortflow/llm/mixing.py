"""Mix text sources to target weights, in repeatable random order.

Every source is one long stream of words, cut into fixed-length blocks. A mix
takes whole passes over a source's blocks plus a partial one, never more than
``max_epochs`` passes. Each slot of the mix is dealt to an output shard by a
seeded hash: given the sources' totals, the shards' source counts are then
multinomial draws. Within a pass a slot's block is its index under a
pseudorandom permutation of the source's blocks, so nothing is sorted; slots
and documents meet in a join on (source, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.words import bind, word_count
from cohortflow.sources.workspace import checkpoint_root

BLOCK_WORDS = 64
SHARD_WORDS = 50_000_000
STREAM_PARTS = 256  # a source's stream is laid out in so many parts at once
SLOT_RUN = 4096  # slots one generating row stands for


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row a source: ``source``, ``source_no``, ``source_size``, ``target`` (in words).

    ``sizes`` has ``source`` and ``size``. Sources in code point order, NULL
    last, take the weights in turn. They share the sum of all sizes by weight;
    no target exceeds ``max_epochs`` times its source, and what that cuts off
    is shared among the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.desc("room"), F.desc("source_no")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sources fill up in order of room (limit / weight). The level at which the
    # rest still fits is the words a unit of weight gets.
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
        .withColumn("limit", F.col("source_size").cast("double") * max_epochs)
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.sum("weight").over(onward))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("room"), F.col("level")), F.when(F.col("level") <= F.col("room"), F.col("room"))).over(everything))
        .select("source", "source_no", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def permuted(index: Column, size: Column, *keys: Column, rounds: int = 24) -> Column:
    """``index`` under a pseudorandom permutation of 0 to ``size`` - 1 chosen by ``keys``.

    A swap-or-not shuffle: each round pairs the indices off and swaps each pair
    or not by a keyed hash, which is one to one for every size.
    """

    def swap_or_not(i: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *keys), size) - i, size)
        swap = F.xxhash64(F.greatest(i, partner), r, *keys).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(i)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def _slots(sources: DataFrame, seed: int, block_words: int, shard_words: int, tasks: int) -> DataFrame:
    """One row for each block the mix takes: its shard, source, block and how many words of it."""
    shards = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words))
    planned = (
        sources.filter("source_size > 0")
        .withColumn("shards", shards)
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("passes", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .filter("slots > 0")
    )
    # A large source's slots are generated by many tasks.
    runs = planned.withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOT_RUN})")))
    slot = runs.repartition(tasks, "source_no", "run").withColumn(
        "slot", F.explode(F.expr(f"sequence(run * {SLOT_RUN}, least(slots, (run + 1) * {SLOT_RUN}) - 1)"))
    )
    seeded = (F.lit(seed), F.col("source_no"), F.col("epoch"))
    return (
        slot.withColumn("epoch", F.expr("slot div blocks"))
        .withColumn("index", F.expr("slot % blocks"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards")))
        .withColumn("block", permuted(F.col("index"), F.col("blocks"), *seeded))
        .withColumn("words", F.expr(f"if(epoch < passes, {block_words}, least({block_words}, rest - index * {block_words}))"))
        .select("shard", "source_no", "epoch", "block", "words")
    )


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 11,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents``, and each document's share of it.

    The first result has a row for each stretch of a document that a slot takes:
    ``shard``, ``epoch`` (pass over the source), ``document`` (a hash of key and
    text), ``row`` (which of the documents with that hash), ``key``, ``from_word``, ``n_words`` and ``doc_words`` (words of the whole document). The second has
    one row an input row: ``key``, ``size`` (words), ``source_size``, ``target``
    and ``taken`` (words in the mix, repeats counted).
    A source's taken words come within two blocks of its target, and no document
    is taken more than ``max_epochs`` times. Texts without words, NULL ones
    included, are never taken. Repeated rows are documents of their own. The mix
    depends on the rows and the seed, not on how the input is split into files.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # Texts are read once; from here on only sizes move. Rows are numbered after
    # the checkpoint, where every reader sees them in the same places. The numbers
    # tell repeated rows apart; the order is the keys', however the input is split.
    sized = documents.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(key, text).alias("document"),
    ).checkpoint()
    sized = sized.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "part", F.pmod(F.when(F.col("key").isNull(), F.col("document")).otherwise(F.xxhash64("key")), F.lit(STREAM_PARTS))
    )
    sources = source_targets(sized, weights, max_epochs).checkpoint()

    # A document's place in its source's stream: parts end to end, keys in order within each.
    part_sizes = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = part_sizes.withColumn(
        "begin", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    ).join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    parts = parts.select(F.col("of").alias("source_of"), F.col("part").alias("part_of"), "begin", "source_no", "source_size", "target")
    within = Window.partitionBy("source", "part").orderBy("key", "size", "document", "row").rowsBetween(Window.unboundedPreceding, 0)
    laid = (
        sized.withColumn("after", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("source_of")) & (F.col("part") == F.col("part_of")))
        .withColumn("start", F.col("begin") + F.col("after") - F.col("size"))
    )

    pieces = (
        laid.filter("size > 0")
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("low", F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)))
        .withColumn("high", F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words)))
        .select("source_no", "block", "row", "key", "document", "size", "start", "low", "high")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = _slots(sources, seed, block_words, shard_words, tasks)
    mix = (
        # Both sides grow with the corpus, which their estimates, made before exploding, do not show.
        pieces.hint("merge").join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("n_words", F.least("high", "words") - F.col("low"))
        .filter("n_words > 0")
        .select(
            "shard",
            "epoch",
            "row",
            "document",
            F.col("key").alias(key),
            (F.col("block") * block_words + F.col("low") - F.col("start")).alias("from_word"),
            "n_words",
            F.col("size").alias("doc_words"),
        )
    )
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    shares = laid.hint("merge").join(taken.hint("merge"), "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return mix, shares


def mixed_documents(documents: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix as documents: a row for each stretch that a pass takes of a document, its text cut to it.

    A document taken whole keeps its text unchanged. Otherwise each unbroken
    stretch is a row of its own, so no text has a gap; it keeps the white space
    between its words.
    """
    # Stretches that touch are one.
    joined = lambda done, s: F.when(
        F.get(done, F.size(done) - 1)["end"] == s["begin"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.get(done, F.size(done) - 1)["begin"].alias("begin"), s["end"].alias("end")))),
    ).otherwise(F.concat(done, F.array(s)))
    pieces = F.sort_array(F.collect_list(F.struct(F.col("from_word").alias("begin"), (F.col("from_word") + F.col("n_words")).alias("end"))))
    taken = (
        mix.groupBy(F.col("document").alias("_document"), "row", "epoch")
        .agg(F.max("doc_words").alias("_words"), pieces.alias("_pieces"))
        .groupBy("_document")
        .agg(F.flatten(F.collect_list(F.transform(
            F.aggregate("_pieces", F.slice("_pieces", 1, 0), joined),
            lambda s: F.struct(s["begin"].cast("int").alias("begin"), (s["end"] - s["begin"]).cast("int").alias("n"), (s["end"] - s["begin"] == F.col("_words")).alias("whole")),
        ))).alias("_taken"))
    )
    spaced = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = lambda words: F.transform("_taken", lambda s: F.when(~s["whole"], F.array_join(F.slice(words, s["begin"] + 1, s["n"]), "")))
    some = F.exists("_taken", lambda s: ~s["whole"])
    return (
        # Equal rows are taken one by one already.
        documents.withColumn("_document", F.xxhash64(key, text)).dropDuplicates(["_document"])
        .join(taken, "_document")
        .withColumn("_cut", F.explode(F.when(some, bind(spaced, cut)).otherwise(F.transform("_taken", lambda s: F.lit(None).cast("string")))))
        .withColumn(text, F.coalesce("_cut", text))
        .select(*documents.columns)
    )

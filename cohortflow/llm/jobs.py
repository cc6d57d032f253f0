"""The corpus operators as jobs over a folder of tables, with their production settings.

Each job takes the session and the folder, reads its whole table and returns
one row a record (or piece of a record), with digests of what was produced.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.alignment import align_documents, count_pairs, score_links
from cohortflow.llm.exact_dedup import find_copies
from cohortflow.llm.html_wrappers import extract_main_text
from cohortflow.llm.language import identify_language, learn_profiles
from cohortflow.llm.line_dedup import LineIndex
from cohortflow.llm.mixing import mix_sources
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.prefix_trie import build_trie, digest_ends
from cohortflow.llm.quality import apply_quality_rules
from cohortflow.llm.sharding import shuffle_into_shards, write_shards
from cohortflow.llm.simhash import group_near_copies
from cohortflow.llm.warc import read_archives, write_archives
from cohortflow.sources.tables import table_path
from cohortflow.sources.workspace import work_dir

SHARDS = 8
NOTHING = sha256(b"").hexdigest()


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def bpe_vocabulary() -> str:
    """File of the byte-level BPE, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to eight shards in random order; then list what lies where."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    path = work_dir(spark, "shards")
    write_shards(shuffle_into_shards(_table(spark, location, "documents"), "doc_id", size, SHARDS), path)
    return spark.read.parquet(path).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, location, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pack_training_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of at most 1,024 tokens."""
    return pack_documents(_table(spark, location, "documents"), bpe_vocabulary())


def mix_corpus(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document a mix takes in which the sources weigh 1, 2, 3 in turn."""
    return mix_sources(_table(spark, location, "documents"))[1]


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, location, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    profiles = learn_profiles(documents.filter(~F.col("held_out")))
    return identify_language(documents, profiles).select("doc_id", "held_out", "lang_pred", "score")


def find_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return group_near_copies(_table(spark, location, "documents"))


def find_exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return find_copies(_table(spark, location, "documents"))


def judge_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = apply_quality_rules(_table(spark, location, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in counts], "quality.failed_rules")


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives with revisit records; then read the archives back."""
    path = work_dir(spark, "archives")
    write_archives(_table(spark, location, "pages"), path)
    records = read_archives(spark, path).select(
        "page_id", "payload_digest", "record_type", "refers_to", F.octet_length("html").cast("long").alias("stored")
    ).checkpoint()
    # A revisit's payload is its original's.
    originals = records.filter("record_type = 'response'").select(F.col("page_id").alias("original"), F.col("stored").alias("shared"))
    return records.join(originals, F.col("refers_to") == F.col("original"), "left").select(
        "page_id", F.coalesce("stored", "shared").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def align_tokenizers(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_documents(_table(spark, location, "documents"), bpe_vocabulary(), pieces)
    scores = ["n_links", "n_best", "count_sum"]
    scored = aligned.join(score_links(aligned, count_pairs(aligned)), "row", "left").na.fill(0, scores)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", *scores, "groups_sha256")


def drop_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without the lines that earlier documents have.

    The documents reach the index in two deliveries, as those of a growing corpus do.
    """
    documents = _table(spark, location, "documents")
    index = LineIndex(spark, work_dir(spark, "lines"))
    early = F.xxhash64("doc_id") < 0
    index.add(documents.filter(early))
    index.add(documents.filter(~early))
    return index.drop_repeated(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def summarize_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of common beginnings, with a digest of the conversations that end at each."""
    nodes, ends = build_trie(turns, conversations)
    return nodes.join(digest_ends(ends), ["conv_id", "depth"], "left").na.fill({"ends_sha256": NOTHING}).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )

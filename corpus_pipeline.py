"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Stages are written out between
each other, so a lost machine costs a stage's tasks and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.exact_dedup import without_copies
from cohortflow.llm.jobs import bpe_vocabulary
from cohortflow.llm.mixing import mix_sources, mixed_documents
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.quality import apply_quality_rules
from cohortflow.llm.simhash import without_near_copies
from cohortflow.sources.tables import table_path
from cohortflow.sources.workspace import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs).filter("quality.kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source weights ask for; some of them in part, in stretches of about a training window."""
    return mixed_documents(docs, mix_sources(docs, block_words=512)[0])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, bpe_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Input tables: Parquet read with a declared schema, never inferred.

``location`` is a folder holding one ``<name>.parquet`` file or folder per
table. The reader projects the declared columns by name, so a source with
extra columns still loads and Catalyst prunes what a plan does not use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` under ``location`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(location, name))
    return df.select(*schema.fieldNames())


def load_tables(spark: SparkSession, location: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, location, n) for n in names}


def require_non_null(tables: dict[str, DataFrame], columns: dict[str, Iterable[str]]) -> None:
    """Fail before a job starts when a key column holds NULL in any row of a table.

    Each probe is ``filter(key IS NULL).limit(1)``: the predicate is pushed to
    the Parquet reader, whose row-group statistics skip every group without
    NULLs, so a clean table costs little more than reading its footers. All
    probes run as one Spark job.
    """
    probes = [
        tables[name].filter(F.col(c).isNull()).limit(1).select(F.lit(f"NULL {c} in {name}").alias("problem"))
        for name, cols in columns.items()
        if name in tables
        for c in cols
    ]
    if not probes:
        return
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    # At most one row per probe reaches the driver.
    problems = [r["problem"] for r in union.collect()]
    if problems:
        raise ValueError("; ".join(sorted(problems)))

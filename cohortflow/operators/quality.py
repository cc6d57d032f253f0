"""Data-quality report on the raw inputs: the defects the jobs tolerate or reject.

Each table is scanned once; its checks are sums over one grouping of the table
(by whole row or by key), which combines map-side, so even a key repeated in a
third of the rows costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _checks(table: str, grouped: DataFrame, checks: dict[str, Column]) -> DataFrame:
    agg = grouped.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(name) for name, expr in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) as (check_name, bad_rows)"),
    )

def validate_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (table_name, check_name, bad_rows); zero when clean, never absent."""
    n = F.col("_n")
    parts = []

    h = tables["learner_history"]
    hg = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts.append(_checks("learner_history", hg, {
        "null_person_id": F.sum(F.when(F.col("person_id").isNull(), n)),
        "repeated_row": F.sum(n - 1),
        "null_term_code": F.sum(F.when(F.col("term_code").isNull(), n)),
    }))

    a = tables["appointments"]
    ag = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts.append(_checks("appointments", ag, {
        "null_person_id": F.sum(F.when(F.col("person_id").isNull(), n)),
        "repeated_row": F.sum(n - 1),
        "null_req_code": F.sum(F.when(F.col("req_code").isNull(), n)),
    }))

    t = tables["transfer_institutions"]
    tg = t.groupBy("person_id", "institution_seq").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("source_code") == "").alias("_empty")
    )
    parts.append(_checks("transfer_institutions", tg, {
        "duplicate_key": F.sum(n - 1),
        "empty_source_code": F.sum("_empty"),
    }))

    r = tables["result_updates"]
    rg = r.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(_checks("result_updates", rg, {"redelivered": F.sum(n - 1)}))

    ho = tables["holds"]
    hog = ho.groupBy("hold_id").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(_checks("holds", hog, {"duplicate_hold_id": F.sum(n - 1)}))

    c = tables["class_standing"]
    cg = c.groupBy("person_id", "level_code", "term_code").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(_checks("class_standing", cg, {"duplicate_key": F.sum(n - 1)}))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

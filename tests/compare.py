"""Helpers for comparing a Spark query with its expected-result SQL run in DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "cohortflow" / "plans" / "sql"
TABLES = (
    "people terms learner_history level_gpa transfer_institutions transfer_courses class_standing "
    "appointments holds applications result_updates templates notice_calendar sent_notices stream_batches registrations"
).split()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, location: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float):
        return round(v, 9)  # sums of doubles depend on their order
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat() + " 00:00:00"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return int(v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(r[c]) for c in columns) for r in df[columns].to_dict("records")]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same(spark_df, oracle_df: pd.DataFrame, drop: tuple[str, ...] = ()) -> None:
    cols = [c for c in spark_df.columns if c not in drop]
    left = normalized_rows(spark_rows(spark_df), cols)
    right = normalized_rows(oracle_df, cols)
    if left != right:
        ls, rs = set(left), set(right)
        raise AssertionError(
            f"rows differ: spark={len(left)} oracle={len(right)}; "
            f"only spark (first 5): {sorted(ls - rs, key=str)[:5]}; only oracle (first 5): {sorted(rs - ls, key=str)[:5]}"
        )

"""Expected-result SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans."""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """The expected-result SQL of query ``name`` over tables registered under their own names.

    ``{other}`` in a file stands for the SQL of query ``other`` as a subquery.
    """
    text = (_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"(\n{expected_sql(other[1])})", text)


def expected_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))

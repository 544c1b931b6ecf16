"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file beside this module is one query over views named after the landed
tables (``price_rows``, ``asset_records``, ``ranking_reports``, ``screen_requests``). Shared
building blocks (``bars``, ``assets``, ``features``) are CTE bodies in ``_NAME.sql`` files and
are spliced in where a query writes ``{{NAME}}``. The test suite runs them in DuckDB and
compares with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        return _expand((HERE / f"_{m.group(1)}.sql").read_text())

    return re.sub(r"\{\{(\w+)\}\}", sub, text)


def sql_for(name: str) -> str:
    """The expanded reference SQL of one query."""
    return _expand((HERE / f"{name}.sql").read_text())


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: sql_for(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
from the stored tables, registered as views under their table names.  The
price rule is written once, as the ``{price:<column>}`` placeholder, and
expanded here.
"""

from __future__ import annotations

import re
from pathlib import Path

from rentlens.functions.price import price_sql

SQL_DIR = Path(__file__).with_name("sql")
_PRICE = re.compile(r"\{price:([A-Za-z_][A-Za-z_0-9.]*)\}")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _PRICE.sub(lambda m: "(" + price_sql(m.group(1)) + ")", text)


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL for the jobs, as an independent second implementation.

``plans/sql`` holds one SELECT per job (DuckDB dialect), written from each
job's definition rather than from the Spark code. A file may read the input
tables (``weekly_feed``, ``store_regions``, ...) and any other file by its
name; ``compose`` inlines the files it needs as CTEs in dependency order,
giving one self-contained query over the input tables. Tests run these in
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

# Relations that exist only to be read by others.
HELPERS = {"parsed_lines", "scored_rows", "dual_frames"}
# Relations whose surrogate keys or load times differ by engine by design.
KEYED_BY_ENGINE = {"store_versions", "sales_fact"}


@cache
def sources() -> dict[str, str]:
    return {p.stem: p.read_text().strip() for p in sorted(SQL_DIR.glob("*.sql"))}


def _deps(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", sources()[name])
    return [other for other in sources() if other != name and re.search(rf"\b{other}\b", text)]


def compose(name: str) -> str:
    """One self-contained query for ``name`` over the input tables."""
    order: list[str] = []

    def visit(n: str, stack: tuple = ()):
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle through {n}")
        for d in _deps(n):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{sources()[n]}\n)" for n in order if n != name]
    body = sources()[name]
    return ("WITH " + ",\n".join(ctes) + "\n" + f"SELECT * FROM ({body})") if ctes else body


def oracle_queries() -> dict[str, str]:
    """Composed SQL for every job that has a reference query."""
    return {n: compose(n) for n in sources() if n not in HELPERS | KEYED_BY_ENGINE}

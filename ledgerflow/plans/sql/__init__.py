"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

A file may start with ``-- base: <name>``; the named file's common table expressions are then put
in front of it, so a family of queries shares one statement of its stages.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The full reference statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if first.startswith("-- base:"):
        base = first.split(":", 1)[1].strip()
        return reference_sql(base) + "\n" + rest
    return body


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL (shared bases excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_base"))

"""DuckDB statements of query results, kept beside the jobs as test oracles.

Each ``sql/<name>.sql`` states what job ``name`` returns over the stored
tables registered as views under their own names. A first-lines marker
``-- with: <file>`` prepends a shared prefix from ``sql/<file>.sql``.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def oracle_names() -> list:
    """Jobs that have a DuckDB statement."""
    return sorted(
        f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_")
    )


def oracle(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    text = _read(name)
    prefix = ""
    body = []
    for line in text.splitlines():
        if line.startswith("-- with:"):
            shared = _read(line.split(":", 1)[1].strip()).strip()
            if prefix:
                # a second shared prefix continues the first WITH list
                lines = [x for x in shared.splitlines() if not x.startswith("--")]
                shared = "\n".join(lines).replace("WITH", ",", 1)
            prefix += shared + "\n"
        else:
            body.append(line)
    return prefix + "\n".join(body)


def all_oracles() -> dict:
    """name -> DuckDB statement for every job that has one."""
    return {n: oracle(n) for n in oracle_names()}

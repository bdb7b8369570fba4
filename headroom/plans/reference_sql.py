"""SQL statements that state what a query returns, for checking the Spark jobs.

Each ``sql/<query>.sql`` file computes the same rows as the Spark query of that name
from the fleet tables (registered as views under their table names). What several
queries need is defined once in ``sql/parts``; a query names the files it takes
definitions from, may replace some by its own, and ends with its SELECT. A file with
a WITH clause of its own stands as it is.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PARTS = re.compile(r"^-- Parts: (.*)\n", re.MULTILINE)
DEFINITION = re.compile(r"^(\w+) AS \(\n(.*?)\n\)\n", re.MULTILINE | re.DOTALL)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as file:
        return file.read()


def load(name: str) -> str:
    """One statement for a query, with the definitions it needs in a WITH clause."""
    text = _read(name)
    if re.search(r"^WITH\b", text, re.MULTILINE):
        return text
    parts = re.search(PARTS, text)
    definitions = {}
    for source in [*(_read(f"parts/{part}") for part in (parts[1].split(", ") if parts else [])), text]:
        definitions |= dict(re.findall(DEFINITION, source))
    seen, needed = set(), {}

    def add(sql: str) -> None:
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if table in definitions and table not in seen:
                seen.add(table)
                add(definitions[table])
                needed[table] = definitions[table]

    select = re.sub(PARTS, "", re.sub(DEFINITION, "", text))
    add(select)
    clause = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in needed.items())
    return f"WITH RECURSIVE {clause}\n{select}" if needed else select


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}

"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``stratus/sql/<query>.sql`` file states what the job of the same name
returns, over the landed tables registered as views under their own names
(DuckDB dialect). Files starting with ``_`` are shared common table
expressions, included where a statement names them in braces.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"merged_table": "keyed_table_merge.sql", "valid_observations": "_valid_observations.sql", "store_current": "_store_current.sql"}


def _text(name: str) -> str:
    return resources.files("stratus.sql").joinpath(name).read_text()


def _expand(sql: str) -> str:
    for key, name in _SHARED.items():
        shared = "\n".join(line for line in _text(name).splitlines() if not line.startswith("--"))
        sql = sql.replace("{" + key + "}", shared)
    return sql


def statements() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    folder = resources.files("stratus.sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = _expand(entry.read_text())
    return out


SQL: dict[str, str] = statements()

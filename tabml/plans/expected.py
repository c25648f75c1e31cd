"""Expected-result SQL for the queries whose result plain SQL can state.

Each ``<name>.sql`` file in this folder, beside the runner of the query of that
name, computes in DuckDB's dialect over the input tables (registered as views
under their own names) exactly what that query returns.  The tests compare
every such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file of this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

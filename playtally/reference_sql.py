"""Reference SQL (DuckDB dialect) of the reports whose result can be stated in SQL.

Each ``.sql`` file sits in a ``sql`` folder beside the module that computes
the report and is named after the report. The SQL reads the landed tables
as views named after the tables (``game_actions``, ``messages``,
``word_count_lines``) and is used to test the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "sources" / "sql"]


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out

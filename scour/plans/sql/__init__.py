"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file is a complete query over the line tables registered as
views under their table names, written independently of the Spark code. ``{curated}``
in a file stands for the common table expressions of ``shared/curated.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

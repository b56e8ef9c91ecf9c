"""Reference SQL of the reports, one ``<query>.sql`` file per query beside this module.

Each file states, in DuckDB SQL over the raw tables (one view per table
name), what the query of the same name returns. The test suite runs both
and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()

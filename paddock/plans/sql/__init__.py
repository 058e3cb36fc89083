"""DuckDB statements that state what some jobs return, over the landed feed
tables registered as views under their own names. They serve as independent
checks of the Spark jobs (tests compare both on the same tables).

Each ``<job>.sql`` holds the statement of one job; ``views.sql`` holds the
curated views they share, prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The full statement of job ``name``, with the shared views."""
    views = (_HERE / "views.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    lines = [line for line in views.splitlines() if not line.startswith("--")]
    prelude = "WITH " + "\n".join(lines)
    if body.lstrip().upper().startswith("WITH "):
        return prelude + ",\n" + body.lstrip()[5:]
    return prelude + "\n" + body


def statements() -> dict[str, str]:
    """Every job statement in this folder, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "views"}

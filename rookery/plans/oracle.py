"""Reference SQL (DuckDB) stating what each report returns.

Every statement runs over views named like the landing tables
(``pgn_chunks``, ``archives``, ``ranking_runs``, ``chunk_manifest``).  ``records.sql`` assembles
the archive text and parses the records; each other file continues its CTEs
(a leading comma) or selects from them.  Reports on moves also build on ``moves.sql``.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).with_name("sql")
SHARED = ["records", "moves"]
ON_MOVES = ["moves_table_load", "opening_explorer", "evaluation_loss_by_rating", "thinking_time_by_move"]


def statement(name: str) -> str:
    """The full SQL of one report."""
    parts = SHARED if name in ON_MOVES else SHARED[:1]
    return "\n".join((FOLDER / f"{part}.sql").read_text().rstrip() for part in [*parts, name])


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(FOLDER.glob("*.sql")) if p.stem not in SHARED}

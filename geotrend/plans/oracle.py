"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` computes what the job of the same name returns, over
views named after the tables.  Files starting with ``_`` are shared leading
CTEs, spliced in where a query names them in braces.  Jobs that need the
Unicode decomposition of hashtag keys, or that cluster points, have no
entry here; their tests use brute-force versions instead.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem.lstrip("_"): p.read_text() for p in _SQL.glob("_*.sql")}


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    parts = _fragments()
    out = {}
    for path in sorted(_SQL.glob("[!_]*.sql")):
        text = path.read_text()
        # Fragments may name other fragments: splice until none is left.
        while any("{" + name + "}" in text for name in parts):
            for name, body in parts.items():
                text = text.replace("{" + name + "}", body)
        out[path.stem] = text
    return out

"""Reference SQL of the jobs, for DuckDB, used by the tests to check results.

Each ``<job>.sql`` file beside the job modules states in plain SQL what the job
of that name returns, over the raw tables registered as views under their own
names. Files may begin their ``WITH`` list with ``@listings_cte,`` to reuse the
cleaned-listings expressions of ``listings_cte.sql``, and use ``(@project_price_configs)``
as a table.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SHARED = {"listings_cte"}
_INSERTED = [*_SHARED, "project_price_configs"]


def _expand(text: str) -> str:
    for name in _INSERTED:
        marker = f"@{name}"
        if marker in text:
            text = text.replace(marker, (_HERE / f"{name}.sql").read_text())
    return text


def reference_sql() -> dict[str, str]:
    """Job name → DuckDB SQL text."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem in _SHARED:
            continue
        out[path.stem] = _expand(path.read_text())
    return out

"""Reference SQL (DuckDB dialect) stating what each report returns.

The ``.sql`` files beside the plans are plain SELECT statements over the
tables, registered as views under their names, and over shared derived
relations: ``bronze`` (every feed line typed), ``typed_lines`` (the same with
its file path) and ``silver`` (the latest row per business key).
:func:`reference_sql` returns a self-contained statement with those relations
prepended as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def with_layers(body: str) -> str:
    """A statement over ``bronze`` and ``silver`` made self-contained."""
    prefix = (f"WITH typed_lines AS ({_read('bronze_rows')}), bronze AS (SELECT * EXCLUDE (file_path) FROM typed_lines), "
              f"silver AS ({_read('silver_rows')})")
    return f"{prefix}\nSELECT * FROM ({body.strip().rstrip(';')})"


def reference_sql(name: str) -> str:
    body = _read(name)
    if name in ("bronze_rows",):
        return body
    return with_layers(body)

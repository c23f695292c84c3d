"""SQL statements of what the queries return, for the queries SQL can state.

Each ``<query>.sql`` file sits beside the module that computes the query and
is written for DuckDB over the input tables registered as views under their
own names. The tests run both and compare the results; the SQL computes the
exact binomial p-value with ``lgamma``, a different formula from the Spark
expression, so the comparison checks one against the other.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

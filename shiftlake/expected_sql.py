"""Expected-result SQL: statements that state, independently of Spark, what a job returns.

Each ``<name>.sql`` file sits beside the module that computes the same result and is written
in portable analytic SQL (run with DuckDB over views named after the stored tables:
``line_readings``, ``maintenance_log``, ``operator_roster``). Calendar parts are taken in UTC
with ``timezone('UTC', ts)``, and rounded statistics are rounded half-up on their decimal
value, as the jobs do.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all expected-result statements."""
    return sorted(_index())


def load(name: str) -> str:
    """The text of expected-result statement ``name``."""
    return _index()[name].read_text()

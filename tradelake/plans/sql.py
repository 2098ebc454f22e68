"""Plain-SQL statements of what several jobs compute.

Each ``<name>.sql`` file beside this module states one job's result in the
simple join-then-group shape, over tables named ``order_headers``,
``order_items``, ``order_payments``, ``order_reviews``, ``customers``,
``sellers`` and ``products`` (raw measures).  They are written in a dialect
DuckDB and Spark SQL both accept and serve as independent checks of the
DataFrame plans, which are shaped for scale instead.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

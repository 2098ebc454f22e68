"""Order-status tests.

Statuses arrive in mixed case (``DELIVERED``, ``Shipped``), sometimes with a
trailing space, sometimes spelled ``cancelled``, sometimes null.  Case is
ignored; spaces and spelling are not.  A null status passes none of the
tests, so it is neither delivered, cancelled nor kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(status: Column | str) -> Column:
    return F.col(status) if isinstance(status, str) else status


def is_delivered(status: Column | str = "order_status") -> Column:
    """True when the status equals ``delivered`` in any case."""
    return F.coalesce(F.lower(_col(status)) == F.lit("delivered"), F.lit(False))


def is_canceled(status: Column | str = "order_status") -> Column:
    """True when the status contains ``cancel`` in any case (``canceled``, ``Cancelled``)."""
    return F.coalesce(F.lower(_col(status)).contains("cancel"), F.lit(False))


def is_kept(status: Column | str = "order_status") -> Column:
    """True for a known status that is not a cancellation: the orders that count as sales."""
    s = _col(status)
    return s.isNotNull() & ~F.lower(s).contains("cancel")

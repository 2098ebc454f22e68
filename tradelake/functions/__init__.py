"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and take part in whole-stage code generation.
"""

from tradelake.functions.files import (
    is_csv_name,
    route_other_files,
    route_order_files,
    table_name_from_file,
)
from tradelake.functions.status import is_canceled, is_delivered, is_kept
from tradelake.functions.time import days_between, hours_between, month_start

__all__ = [
    "is_csv_name",
    "route_order_files",
    "route_other_files",
    "table_name_from_file",
    "is_canceled",
    "is_delivered",
    "is_kept",
    "days_between",
    "hours_between",
    "month_start",
]

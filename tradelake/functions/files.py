"""File-name rules of a landing folder.

Exports land as ``<prefix>_<table>_dataset.csv``.  A table's name is the file
name without its extension and with every ``<prefix>_`` and ``_dataset``
removed.  Three loaders share the folder, each taking files by substring:

* order files: names containing ``order`` (any case), which includes the
  ``orders`` header file;
* other files: names containing none of ``order``, ``product`` or
  ``geolocation`` (any case);
* the products export, taken by its fixed name.

Only names ending in ``.csv`` (case matters) are CSV exports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that send a file to a loader, compared in lower case.
ORDER_TOKENS = ("order",)
OTHER_EXCLUDED_TOKENS = ("order", "product", "geolocation")
DATASET_SUFFIX = "_dataset"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_csv_name(name: Column | str) -> Column:
    return _col(name).endswith(".csv")


def route_order_files(name: Column | str) -> Column:
    n = F.lower(_col(name))
    return is_csv_name(name) & F.greatest(*[n.contains(t) for t in ORDER_TOKENS], F.lit(False))


def route_other_files(name: Column | str) -> Column:
    n = F.lower(_col(name))
    hit = F.greatest(*[n.contains(t) for t in OTHER_EXCLUDED_TOKENS])
    return is_csv_name(name) & ~hit


def table_name_from_file(name: Column | str, prefix: str) -> Column:
    """Table name of an export file: extension dropped, every ``prefix_`` and ``_dataset`` removed."""
    stem = F.regexp_replace(_col(name), r"\.[^.]*$", "")
    if prefix:
        stem = F.replace(stem, F.lit(f"{prefix}_"), F.lit(""))
    return F.replace(stem, F.lit(DATASET_SUFFIX), F.lit(""))


def table_name_from_file_py(name: str, prefix: str) -> str:
    """Plain-Python twin of ``table_name_from_file`` for names already on the driver."""
    stem = name.rsplit(".", 1)[0] if "." in name else name
    if prefix:
        stem = stem.replace(f"{prefix}_", "")
    return stem.replace(DATASET_SUFFIX, "")

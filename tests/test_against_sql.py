"""Every job with a plain-SQL statement of its result matches it on real snapshots.

The statements are written in the simple join-then-group shape, so they
check the rewrites the DataFrame plans make for scale.  ``odd`` is a copy of
the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tradelake.plans import block_jobs, mart_jobs, report_jobs
from tradelake.plans.sql import available, statement

SNAPSHOTS = ["sf0.001", "odd"]


def _job(name):
    for module in (report_jobs, mart_jobs, block_jobs):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, data_dir, snapshot, name):
    folder = os.path.join(data_dir, snapshot)
    assert_matches_sql(_job(name)(spark, folder), statement(name), folder, name)

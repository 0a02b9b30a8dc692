"""Each query with reference SQL must return exactly the SQL's rows on the sf0.01 tables."""

import os

import pytest

from partylink import jobs
from partylink.plans import sql
from tests.compare import assert_same, duck, read_sql

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, rows = duck(root, read_sql(name))
    assert_same(getattr(jobs, name)(spark, root), cols, rows, f"{name} on {folder}")

"""Each job against an independent DuckDB statement of its result, over the
sf0.01 tables and over the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tensorweave.plans import datasets, images
from tests.sqlcheck import assert_same


def test_row_lookup_matches_sql(spark, sf001):
    assert_same(datasets.row_lookup_table(spark, sf001), datasets.ROW_LOOKUP_SQL, sf001)

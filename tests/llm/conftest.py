"""Helpers for tests of the web-text operators, on small rows that each test makes up."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """Build a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture
def rows():
    """The rows of a result as a sorted list of tuples."""
    return lambda df: sorted(map(tuple, df.collect()), key=repr)

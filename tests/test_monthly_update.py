"""Comparing versions of tables, and taking a month's new delivery through all of them. All rows are made up."""

from __future__ import annotations

import uuid

import pytest

from tests.test_reloads import manifest
from tripcraft.operators.comparison import compare_columns, count_changes
from tripcraft.plans.monthly_update import run_monthly_update
from tripcraft.plans.warehouse import  Warehouse, shared_dir


def test_columns_are_compared_over_null_keys_and_null_values(spark):
    schema = "zone bigint, hour bigint, name string, fare double, airport boolean"
    old = spark.createDataFrame([(1, 1, "a", 2.0, True), (1, None, None, 5.0, None), (2, 1, "gone", 1.0, False)], schema)
    new = spark.createDataFrame([(1, 1, "A", 2.5, True), (1, None, None, None, True), (3, 1, "new", 1.0, False), (4, 1, "new", 1.0, False)], schema)
    found = {r["column_name"]: tuple(r)[1:] for r in compare_columns(old, new, ("zone", "hour")).collect()}
    assert found == {"name": (1, 2, 2, 1, None), "fare": (1, 2, 2, 2, 0.5), "airport": (1, 2, 2, 1, None)}
    none = compare_columns(old.limit(0), new.limit(0), ("zone", "hour"), ("name",)).collect()
    assert [tuple(r) for r in none] == [("fare", 0, 0, 0, 0, None), ("airport", 0, 0, 0, 0, None)]


def test_repeated_rows_and_nulls_count_as_bags(spark):
    schema = "a bigint, b string, file bigint"
    old = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (1, "x", 1), (None, None, 1), (2, "gone", 1)], schema)
    new = spark.createDataFrame([(1, "x", 2), (None, None, 2), (None, None, 2)], schema)
    assert tuple(count_changes(old, new, ("file",)).first()) == (3, 1)
    assert tuple(count_changes(old.limit(0), new.limit(0)).first()) == (0, 0)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/test-{uuid.uuid4().hex}")

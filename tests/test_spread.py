"""Large tables are dealt by number of rows, so that no task gets more of them as they grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clubops import queries
from clubops.functions import spread as spreading
from clubops.operators import coverage
from clubops.plans import validation
from clubops.sources import STORED_TABLES, load_tables
from tests.helpers import assert_same
from tests.test_plans import plan_text


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS", 5_000)


def test_parts_stay_small(spark, small_tasks):
    parts = spreading.spread(spark.range(100_000), 100_000, "id").groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.max("count")).first()[0] < 8_000
    few = spark.range(5_000)
    assert spreading.spread(few, 5_000, "id") is few


def test_unpaid_visits_deal_their_rows(spark, data_root, small_tasks):
    found = queries.unpaid_visits(spark, f"{data_root}/sf0.01")
    assert plan_text(found).count("REPARTITION_BY_NUM") == 3
    assert_same(found, f"{data_root}/sf0.01", coverage.UNPAID_VISITS_SQL)


def test_validation_deals_its_rows(spark, data_root, small_tasks):
    problems = validation.find_problems(load_tables(spark, f"{data_root}/sf0.01", STORED_TABLES))
    assert plan_text(problems).count("REPARTITION_BY_NUM") >= 2
    assert_same(problems, f"{data_root}/sf0.01", validation.VALIDATE_TABLES_SQL)

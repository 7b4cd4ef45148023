"""Order lines held back until their customer arrives: odd rows, empty versions and how often the state is read."""

from __future__ import annotations

import datetime as dt

import pytest

from silverline.schemas import BRONZE
from silverline.session import scratch_path
from silverline.streaming.held_lines import HeldLines, start_held_lines

FIRST, SECOND = dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 13)


def _customers(spark, ids, landed_at):
    return spark.createDataFrame([(i, landed_at) for i in ids], "cst_id int, landed_at timestamp")


def _lines(spark, ids, arrived_at):
    schema = BRONZE["crm_sales_details"]
    rows = [tuple(i if f.name == "sls_cust_id" else None for f in schema.fields) for i in ids]
    arrived = spark.createDataFrame([(arrived_at,)], "arrived_at timestamp")
    return spark.createDataFrame(rows, schema).crossJoin(arrived)


def _held(table):
    rows = table.read().select("sls_cust_id", "arrived_at", "released_at").collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture
def table(spark):
    return HeldLines(spark, scratch_path(spark, "held"), buckets=2)


def test_missing_and_repeated_ids(spark, table):
    bronze_lines = _lines(spark, [1, 2, 2, 3, 0, None], None).drop("arrived_at")
    start_held_lines(table, _customers(spark, [1, 1, 0, None], None), bronze_lines)
    assert _held(table) == [(2, None, None), (2, None, None), (3, None, None)]
    for _ in range(2):  # a replayed version changes nothing
        table.advance(_customers(spark, [2, 2, None], FIRST), _lines(spark, [2, 4, 4, None, 0], FIRST), 1)
        assert _held(table) == sorted([(2, None, FIRST), (2, None, FIRST), (3, None, None), (4, FIRST, None), (4, FIRST, None)], key=str)


def test_versions_without_rows(spark, table):
    none = _customers(spark, [], None), _lines(spark, [], None)
    start_held_lines(table, none[0], none[1].drop("arrived_at"))
    assert _held(table) == []
    table.advance(*none, 1)
    table.advance(none[0], _lines(spark, [5], FIRST), 2)
    table.advance(*none, 3)
    table.advance(_customers(spark, [5], SECOND), none[1], 4)
    assert _held(table) == [(5, FIRST, SECOND)]


def test_a_version_reads_the_state_once_for_customers_and_once_for_lines(spark, table, monkeypatch):
    start_held_lines(table, _customers(spark, [1], None), _lines(spark, [1, 2, 3], None).drop("arrived_at"))
    stored, seen = table.state.read, spark.sparkContext.accumulator(0)

    def counted(**which):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return stored(**which).mapInArrow(count, table.state.schema)

    with monkeypatch.context() as patched:
        patched.setattr(table.state, "read", counted)
        table.advance(_customers(spark, [1, 2, 3], FIRST), _lines(spark, [4], FIRST), 1)
    assert seen.value == 2 * 3  # one known customer and two lines that wait
    assert _held(table) == sorted([(2, None, FIRST), (3, None, FIRST), (4, FIRST, None)], key=str)

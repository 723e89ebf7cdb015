"""Loads of rooms, books and advisor links, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from quadrangle.plans.holdings import load_holdings
from quadrangle.plans.ingest import IngestError, new_load
from quadrangle.session import work_dir
from quadrangle.sources import catalog

DAY = dt.date(2025, 9, 1)


@pytest.fixture
def namespace(spark):
    name = "quadrangle_holdings_test"
    catalog.setup_campus_database(spark, name, work_dir(spark, "campus-db"))
    yield name
    catalog.teardown_campus_database(spark, name)


def test_first_broken_rule_and_dangling_references(spark, namespace):
    rooms = [(1, "HALL", 20), (2, "HALL", None), (2, "WEST", 5), (None, "WEST", 5), (3, "A LONG NAME", 5), (None, "A LONG NAME", 5)]
    addresses = [(1, "Made Up Road 1"), (2, None), (2, "Made Up Road 2"), (None, None)]
    advisors = [("s1", "f1"), ("s1", "f1"), (None, "f1"), ("s2", "f1"), ("s1", "f2"), ("s1234567", "f2")]
    batches = {"rooms": spark.createDataFrame(rooms, "room_id bigint, building_name string, capacity int"),
               "addresses": spark.createDataFrame(addresses, "address_id bigint, address_1 string"),
               "advisors": spark.createDataFrame(advisors, "student_id string, faculty_id string")}
    parents = {c: spark.createDataFrame([(i,), (i,)], "id string") for c, i in (("student_id", "s1"), ("faculty_id", "f1"))}
    courses = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "room_id bigint")
    got = load_holdings(spark, batches, parents, {"rooms": courses}, namespace, new_load(spark, DAY))
    assert {tuple(r) for r in got.collect()} == {("rooms", 6, 2, 0, 1, 2, 0, 1, 3), ("addresses", 4, 0, 2, 0, 1, 0, 1, None),
                                                 ("advisors", 6, 1, 0, 0, 0, 2, 3, None)}
    assert [tuple(r) for r in spark.table(f"{namespace}.rooms").collect()] == [(1, "HALL", 20)]


def test_all_or_nothing_writes_no_row_of_a_failing_table(spark, namespace):
    batch = {"books": spark.createDataFrame([(1, "A"), (1, "B"), (2, "C")], "book_id bigint, title string")}
    with pytest.raises(IngestError):
        load_holdings(spark, batch, {}, {}, namespace, new_load(spark, DAY, on_error="raise"))
    assert spark.table(f"{namespace}.books").count() == 0

"""People with several netids become one, and a second run finds nothing left to merge."""

from __future__ import annotations

import datetime as dt

import pytest

from quadrangle.plans.identities import merge_duplicate_people
from quadrangle.session import work_dir
from quadrangle.sources.schemas import PERSON_REFERENCES, RAW
from quadrangle.sources.tables import read_raw

DAY = dt.date(2001, 5, 6)


def person(netid, first, last="Moss", dob=DAY):
    # A made-up person, for the test only.
    return (netid, "hidden-word", first, last, "a@email.com", 1, None, dob, "S")


def test_linked_netids_keep_the_one_most_rows_name(spark):
    """a and b share a name, b and c another one; d and e are named equally often; f has no birth date."""
    users = [person("a", "Ada"), person("b", " ADA "), person("b", "Bea"), person("c", "Bea"), person("c", "Bea"),
             person("d", "Dan"), person("e", "dan"), person("f", "Ada", dob=None), person("g", "Ada", "Mott")]
    loans = [("c", 1, None, None), ("c", 1, None, None), ("b", 2, None, None), ("f", 3, None, None), (None, 4, None, None)]
    rows = {"users": users, "loans": loans, "students": [(1, "c", None, None, None, None, None, None, None)]}

    def tables(name):
        return spark.createDataFrame(rows.get(name, []), RAW[name])

    folder = work_dir(spark, "merged-test")
    got = merge_duplicate_people(tables("users"), tables, folder)
    assert {tuple(r) for r in got.collect()} == {("a", "c", 0), ("b", "c", 1), ("e", "d", 0)}
    assert sorted(r["netid"] for r in read_raw(spark, folder, "users").collect()) == ["c", "c", "d", "f", "g"]
    assert sorted(str(r["borrower_id"]) for r in read_raw(spark, folder, "loans").collect()) == ["None", "c", "c", "c", "f"]


def test_second_run_finds_nothing(spark, odd):
    folder = work_dir(spark, "merged-once")
    first = merge_duplicate_people(read_raw(spark, odd, "users"), lambda name: read_raw(spark, odd, name), folder)
    assert first.count() > 0
    for table, _ in PERSON_REFERENCES:
        assert read_raw(spark, folder, table).count() == read_raw(spark, odd, table).count()
    again = merge_duplicate_people(read_raw(spark, folder, "users"), lambda name: read_raw(spark, folder, name),
                                   work_dir(spark, "merged-twice"))
    assert again.count() == 0

"""Quarantined rows that a second check recovers, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quadrangle.plans.ingest import load_campus, new_load
from quadrangle.plans.retry import retry_quarantined_rows, run_retry_quarantined_rows
from quadrangle.session import work_dir
from quadrangle.sources.schemas import RAW

DAY, COURSE = dt.date(2025, 9, 1), Decimal("5.00")


def person(netid, last="Moss"):
    # A made-up person, for the test only.
    return (netid, "hidden-word", "Ada", last, "a@email.com", 1, None, DAY, "S")


ROWS = {
    # one repeated person, one with two versions, one whose double has too long a name
    "users": [person("aaa0001"), person("AAA0001"), person("bbb0002"), person("bbb0002", "Mott"),
              person("ccc0003"), person("ccc0003", "M" * 40), person("ddd0004")],
    "students": [(1, "aaa0001", 3.0, "BS", None, None, 1, 2, 3), (2, "bbb0002", 3.0, "BS", None, None, 1, 2, 3),
                 (None, "aaa0001", 3.0, "BS", None, None, 1, 2, 3)],
    "appointments": [(9, "aaa0001", "FACULTY", None, 1, 1, None)],
    "departments": [(1, "Biology", "Science", None)],
    "levels": [(1, "Lecturer", 5)],
    "courses": [(COURSE, "Botany", "aaa0001", "FALL", "ONLINE", 3, None, None)],
    "enrollments": [(" aaa0001 ", COURSE, 90.0), ("aaa0001", COURSE, 80.0), ("bbb0002", COURSE, 70.0),
                    ("aaa0001x", COURSE, 60.0), ("aaa0001", COURSE, 5000.0)],
    "attendance": [("aaa0001", COURSE, DAY, "P"), ("aaa0001 ", COURSE, DAY, "A"), ("bbb0002", COURSE, DAY, "A"),
                   ("aaa0001", COURSE, DAY, "L")],
    "loans": [("aaa0001 ", 1, None, None), ("aaa0001", 2, None, None), ("zzz0009", 3, None, None)],
    "departures": [], "stops": [],
}
WANT = {("users", 6, 1, 1, 4), ("students", 3, 0, 2, 1), ("appointments", 1, 0, 1, 0), ("courses", 1, 0, 1, 0),
        ("enrollments", 5, 0, 2, 3), ("attendance", 4, 0, 2, 2), ("loans", 3, 0, 2, 1)}


@pytest.mark.parametrize("batch", [None, "monday"])
def test_recovered_parents_free_their_dependents(spark, batch):
    def tables(name):
        return spark.createDataFrame(ROWS[name], RAW[name])

    run = load_campus(spark, tables, new_load(spark, DAY, root=work_dir(spark, "retry-test"), batch_id=batch))
    assert {tuple(r) for r in retry_quarantined_rows(spark, tables, run).collect()} == WANT
    assert {r["netid"] for r in run.table(spark, "users").collect()} == {"ddd0004", "aaa0001"}
    assert sorted(r["score"] for r in run.table(spark, "enrollments").collect()) == [80, 90]
    left = run.rejected(spark, "enrollments", "student_id string, reject_reason string")
    assert {tuple(r) for r in left.select("student_id", "reject_reason").collect()} == {("bbb0002", "missing_parent"), ("aaa0001x", "too_long"),
                                        ("aaa0001", "bad_number")}
    again = retry_quarantined_rows(spark, tables, run).collect()
    assert {(r["table_name"], r["n_quarantined"], r["n_left"]) for r in again} == {(w[0], w[4], w[4]) for w in WANT}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_counts_add_up(spark, request, folder):
    rows = run_retry_quarantined_rows(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == 7 and sum(r["n_recovered"] for r in rows) > 0
    assert all(r["n_quarantined"] == r["n_merged"] + r["n_recovered"] + r["n_left"] for r in rows)

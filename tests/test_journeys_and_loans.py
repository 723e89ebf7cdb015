"""Bus journeys, late loans, room pressure and companion courses on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from quadrangle.plans import catalog, lending, transit

DEPARTURES, STOPS = "route bigint, start_secs int", "stop_name string, offset_secs int, route bigint"


def test_journey_changes_buses_and_never_rides_backwards(spark):
    departures = spark.createDataFrame([(1, 90), (1, 100), (1, None), (2, 150), (2, 400), (3, 10)], DEPARTURES)
    stops = spark.createDataFrame(
        [("Depot", 0, 1), ("Quad", 10, 1), ("Library", 50, 1), ("Library", 0, 2), ("Gym", 30, 2),
         ("library", 60, 2), ("Quad", 0, 3), ("Lake", 5, 3), (None, 70, 1)], STOPS)
    got = {r.stop_name: r.arrival_secs for r in transit.earliest_bus_arrivals(departures, stops, "Quad", 101).collect()}
    assert got == {"Quad": 101, "Library": 150, "Gym": 180, "library": 210}


def test_journey_from_an_unknown_stop_stays_there(spark):
    nothing = spark.createDataFrame([], DEPARTURES), spark.createDataFrame([], STOPS)
    assert [tuple(r) for r in transit.earliest_bus_arrivals(*nothing, "Quad", 5).collect()] == [("Quad", 5)]


def _by_every_call(departures, stops, start, ready):
    known, changed = {start: ready}, True
    while changed:
        changed = False
        for route, left in departures:
            calls = sorted((o, s) for s, o, r in stops if r == route)
            for board, at in calls:
                if known.get(at, 10**9) <= left + board:
                    for leave, to in calls:
                        if leave >= board and left + leave < known.get(to, 10**9):
                            known[to], changed = left + leave, True
    return known


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50)), min_size=1, max_size=8),
       st.lists(st.tuples(st.sampled_from("ABCDE"), st.integers(0, 20), st.integers(1, 3)), min_size=1, max_size=9))
def test_journeys_match_trying_every_call(spark, departures, stops):
    got = transit.earliest_bus_arrivals(spark.createDataFrame(departures, DEPARTURES),
                                        spark.createDataFrame(stops, STOPS), "A", 10)
    assert {r.stop_name: r.arrival_secs for r in got.collect()} == _by_every_call(departures, stops, "A", 10)


def test_stop_counts_skip_missing_times(spark):
    departures = spark.createDataFrame([(1, 10), (1, 10), (1, None), (2, 5)], DEPARTURES)
    stops = spark.createDataFrame([("Quad", 0, 1), ("Quad", 7, 2), ("Gym", None, 1), (None, 3, 1)], STOPS)
    got = {tuple(r) for r in transit.stop_arrival_counts(departures, stops).collect()}
    assert got == {("Quad", 3, 10, 12, 2), (None, 2, 13, 13, 1)}


def test_late_loans(spark):
    day = dt.date
    loans = spark.createDataFrame(
        [("s1", 1, day(2025, 12, 1)), ("s1", 1, day(2025, 12, 1)), ("s1", 2, day(2025, 12, 1)),
         ("x9", 3, day(2025, 12, 10)), ("x9", 4, day(2025, 12, 14)), ("x9", 5, None)],
        "borrower_id string, book_id bigint, borrow_date date")
    users = spark.createDataFrame([("s1", "s")], "netid string, category string")
    returns = spark.createDataFrame(
        [("s1", 1, day(2025, 12, 1), day(2025, 12, 10)), ("s1", 1, day(2025, 12, 1), day(2025, 12, 12)),
         ("s1", 2, day(2025, 12, 1), day(2025, 12, 8)), ("x9", 3, day(2025, 12, 10), day(2025, 12, 20))],
        "borrower_id string, book_id bigint, borrow_date date, return_date date")
    got = {tuple(r) for r in lending.late_loans(loans, users, returns).collect()}
    assert got == {("s1", 1, day(2025, 12, 1), day(2025, 12, 8), day(2025, 12, 10), 2),
                   ("x9", 3, day(2025, 12, 10), day(2025, 12, 15), None, 4)}


def test_room_pressure_and_companions(spark):
    a, b, c = Decimal("1.00"), Decimal("2.00"), Decimal("3.00")
    taken = spark.createDataFrame([("p", a), ("p", a), ("q", a), (None, a), ("p", b), ("q", c), ("p", c)],
                                  "student_id string, course_id decimal(7,2)")
    courses = spark.createDataFrame([(a, 1), (a, 1), (a, 9), (b, 2), (c, None)],
                                    "course_id decimal(7,2), room_id bigint")
    rooms = spark.createDataFrame([(1, 4), (2, 0)], "room_id bigint, capacity int")
    got = {tuple(r) for r in catalog.course_capacity_pressure(courses, taken, rooms).collect()}
    assert got == {(a, 1, 4, 2, 4, 0.5), (a, 9, 4, 2, None, None), (b, 2, 1, 1, 0, None)}
    got = {tuple(r) for r in catalog.course_companions(taken, k=1).collect()}
    assert got == {(a, c, 2, 1.0, 1), (b, a, 1, 1.0, 1), (c, a, 2, 1.0, 1)}


def test_companions_are_counted_by_as_many_tasks_as_there_are_pairs_for(spark, monkeypatch):
    """40 students take the same 6 courses: 600 pairs, so 7 tasks of about 100, and equal counts."""
    monkeypatch.setattr(catalog, "PAIRS_PER_TASK", 100)
    taken = spark.range(240).selectExpr("CAST(id DIV 6 AS STRING) AS student_id", "CAST(id % 6 AS DECIMAL(7,2)) AS course_id")
    companions = catalog.course_companions(taken)
    plan = companions._jdf.queryExecution().executedPlan().toString()
    assert "companion_id" in plan and ", 7), REPARTITION_BY_NUM" in plan
    assert companions.count() == 30 and companions.where("n_shared = 40 AND share = 1").count() == 30

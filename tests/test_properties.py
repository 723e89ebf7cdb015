"""Bag properties of the rules and invariance of reports under repartitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quadrangle.plans import attendance, ingest, reports, transit

USERS = ("netid string, password string, first_name string, last_name string, email string, "
         "address_id bigint, phone string, dob date, category string")

# Made-up people, passwords and e-mail addresses, for the tests only.
people = st.tuples(
    st.sampled_from(["abc1234", "ABC1234", "xyz0001", "toolongid9", None]),
    st.sampled_from(["secret1", "pw", "ééé", None]),
    st.sampled_from(["Ann", None]),
    st.sampled_from(["Lee", "  Lee "]),
    st.sampled_from(["a@email.com", "a@EMAIL.com.example", "a@other.org", None]),
    st.just(1), st.just(None), st.sampled_from([dt.date(2000, 1, 1), None]),
    st.sampled_from(["S", "a", "X", None]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(people, min_size=1, max_size=12))
def test_checked_users_are_the_input_as_a_bag(spark, rows):
    batch = spark.createDataFrame(rows, USERS)
    checked = ingest.check_users(batch).collect()
    assert len(checked) == len(rows)
    key = [(r[0].lower() if r[0] else None, r[4]) for r in rows]
    assert Counter(key) == Counter((r.netid, r.email) for r in checked)
    accepted = [r.netid for r in checked if r.reject_reason is None]
    assert len(accepted) == len(set(accepted))


def test_reports_do_not_depend_on_partitioning(spark, small):
    from quadrangle.sources.tables import read_raw
    marks = read_raw(spark, small, "attendance")
    deps, stops = read_raw(spark, small, "departures"), read_raw(spark, small, "stops")
    for parts in (1, 7):
        shuffled = marks.repartition(parts)
        assert sorted(map(tuple, attendance.absence_streaks(shuffled).collect()), key=str) == \
            sorted(map(tuple, attendance.absence_streaks(marks).collect()), key=str)
        assert sorted(map(tuple, reports.attendance_summary(shuffled, None).collect()), key=str) \
            == sorted(map(tuple, reports.attendance_summary(marks, None).collect()), key=str)
        table = transit.bus_timetable(deps.repartition(parts), stops.repartition(parts))
        assert sorted(map(tuple, table.collect()), key=str) == \
            sorted(map(tuple, transit.bus_timetable(deps, stops).collect()), key=str)


def test_weekly_trend_weeks_start_on_monday(spark):
    rows = [("s", Decimal("1.00"), dt.date(2024, 1, 7), "P"),
            ("s", Decimal("1.00"), dt.date(2024, 1, 8), "A"),
            ("s", Decimal("1.00"), None, "A"), ("s", Decimal("1.00"), dt.date(2024, 1, 9), "L")]
    marks = spark.createDataFrame(rows, "student_id string, course_id decimal(7,2), date date, "
                                        "status string")
    got = sorted((r.week_start, r.present, r.absent, r.pct_present)
                 for r in attendance.weekly_attendance_trend(marks).collect())
    assert got == [(dt.date(2024, 1, 1), 1, 0, Decimal("100.00")),
                   (dt.date(2024, 1, 8), 0, 1, Decimal("0.00"))]


def test_absence_streak_ties_take_the_earliest_run(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    status = ["A", "A", "P", "A", "A", "P", "P", "A"]
    rows = [("s", Decimal("1.00"), d, s) for d, s in zip(days, status)]
    rows += [("s", Decimal("1.00"), days[2], "A"), ("t", Decimal("1.00"), days[0], "P")]
    marks = spark.createDataFrame(rows, "student_id string, course_id decimal(7,2), date date, "
                                        "status string")
    got = {r.student_id: (r.longest_absent_run, r.run_start)
           for r in attendance.absence_streaks(marks).collect()}
    assert got == {"s": (2, dt.date(2024, 1, 1)), "t": (0, None)}

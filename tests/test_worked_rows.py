"""Reports, audits and load checks on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from quadrangle.functions import sql_functions
from quadrangle.plans import attendance, audits, catalog, ingest, lending, reports, transit

MARKS = "student_id string, course_id int, date date, status string"
SCORES = "student_id string, course_id int, score int"
DAY = dt.date(2024, 3, 4)


def plain(value):
    return float(value) if isinstance(value, Decimal) else value


def listed(df) -> list[tuple]:
    """The rows in the order in which they come."""
    return [tuple(plain(v) for v in row) for row in df.collect()]


def bag(df) -> list[tuple]:
    """The rows in an order of their own."""
    return sorted(listed(df), key=repr)


def same(df, expected) -> None:
    assert bag(df) == sorted(expected, key=repr)


@pytest.fixture
def make(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


@pytest.fixture
def users(make):
    return make("netid string, first_name string, last_name string, email string",
                ("ab1", "Ada", "Byrd", "ada@x"), ("cd2", "Cy", "Dale", None), ("ef3", "Eve", None, "eve@x"))


@pytest.fixture
def levels(make):
    return make("level int, designation string, salary int", (1, "Lecturer", 100), (2, "Professor", 200))


@pytest.fixture
def departments(make):
    return make("id int, name string, school string, head_id int",
                (10, "Maths", "Science", 2), (20, "Art", "Humanities", None), (30, "Lab", "Science", 99),
                (40, "Law", "Society", 4))


@pytest.fixture
def appointments(make):
    return make("id int, netid string, role string, level_num int, department_id int",
                (1, "ab1", "Faculty", 1, 10), (2, "cd2", "FACULTY", 1, 20), (3, "ef3", "staff", 1, 10),
                (4, "ab1", "faculty", 9, 10), (5, "zz9", "STAFF", 2, 10), (6, "cd2", "staff", 2, None))


# --- reports ---


def test_course_prerequisites_skip_unknown_courses(make):
    courses = make("course_id int, name string, prerequisite_id int", (1, "Logic", None), (1, "Logic II", None),
                   (2, "Proofs", 1), (3, "Lost", 99), (None, "Draft", 2))
    same(reports.course_prerequisites(courses),
         [("Proofs", "Logic"), ("Proofs", "Logic II"), ("Draft", "Proofs")])


def test_manufacturer_spend_ranks_with_gaps_in_order(make):
    assets = make("manufacturer string, cost int", ("A", 5), ("A", 5), ("B", 10), ("C", 3), (None, 7), ("D", None))
    got = listed(reports.manufacturer_spend(assets))
    assert [row[1] for row in got] == [10, 10, 7, 3, None]
    assert {row[0]: row[2] for row in got} == {"A": 1, "B": 1, None: 3, "C": 4, "D": 5}


def test_advisor_pairs_keep_repeats_and_drop_unknown_people(make, users):
    links = make("student_id string, faculty_id string", ("ab1", "cd2"), ("ab1", "cd2"), ("ab1", "zz9"), (None, "cd2"))
    same(reports.advisor_pairs(links, users), [("Ada Byrd", "Cy Dale")] * 2)


def test_top_states_skip_the_first_and_break_ties_by_name(make):
    addresses = make("state string", *[(s,) for s in ["IL", "NY", "CA", "IL", "TX", "NY", None, "CA", "IL"]])
    assert listed(reports.top_states(addresses)) == [("CA", 2), ("NY", 2), (None, 1)]


def test_building_capacity_is_sorted_by_name(make):
    rooms = make("building_name string, capacity int", ("Hall", 10), ("Annex", 5), ("Hall", None), (None, 1),
                 ("Hall", 4))
    assert listed(reports.building_capacity(rooms)) == [(None, 1), ("Annex", 5), ("Hall", 14)]


def test_faculty_reports_are_sorted_by_level(make, appointments, users, departments):
    more = appointments.unionByName(make(appointments.schema, (7, "cd2", "faculty", None, 10)))
    for by_id, expected in ((False, [None, 1, 1, 9]), (True, [None, 1, 9])):
        got = listed(reports.faculty_in_departments(more, users, departments, ["maths"], match_ids=by_id))
        assert [row[2] for row in got] == expected


def test_staffing_reports(appointments, levels, departments, users):
    same(reports.faculty_per_level(appointments, levels), [(1, 2)])
    same(reports.department_payroll(appointments, levels, departments),
         [(10, "Maths", 3, 400), (20, "Art", 1, 100)])
    same(reports.staff_directory(users, appointments, departments, levels), [("ef3", None, "Lecturer", "Maths")])
    same(reports.department_heads(departments, appointments, users, levels),
         [(10, "Maths", "Science", "cd2", "Cy Dale", "Lecturer"), (20, "Art", "Humanities", None, None, None),
          (30, "Lab", "Science", None, None, None), (40, "Law", "Society", "ab1", "Ada Byrd", None)])


def test_asset_checkouts_name_known_assets(make):
    assets = make("asset_id int, asset string", (1, "Drill"), (2, "Saw"))
    uses = make("asset_id int, owner_id string, out_time string, in_time string",
                (1, "f1", "09:00", None), (1, "f1", "09:00", None), (3, "f1", "10:00", "11:00"), (None, "f2", "", ""))
    same(reports.asset_checkouts(assets, uses), [(1, "Drill", "f1", "09:00", None)] * 2)


def test_student_courses_list_each_record_of_a_student(make, users):
    students = make("netid string", ("ab1",), ("ab1",), ("cd2",), ("zz9",))
    taken = make(SCORES, ("ab1", 1, 5), ("cd2", 1, 5), ("cd2", 99, 5), ("zz9", 1, 5), (None, 1, 5))
    courses = make("course_id int, name string", (1, "Logic"), (2, "Proofs"))
    same(reports.student_courses(students, taken, courses, users),
         [("Ada Byrd", 1, "Logic"), ("Ada Byrd", 1, "Logic"), ("Cy Dale", 1, "Logic")])


def test_library_loans_need_a_book_and_a_borrower(make, users):
    books = make("book_id int, title string", (7, "Emma"), (8, None))
    due = DAY + dt.timedelta(7)
    loans = make("borrower_id string, book_id int, borrow_date date, due_date date",
                 ("ab1", 7, DAY, due), ("cd2", 8, DAY, None), ("zz9", 7, DAY, due), ("ab1", 9, DAY, due))
    same(reports.library_loans(books, loans, users),
         [(7, "ab1", "Ada Byrd", "ada@x", "Emma", DAY, due), (8, "cd2", "Cy Dale", None, None, DAY, None)])


def test_bills_and_revenue(make, users):
    students = make("id int, netid string, credit_hours int", (1, "ab1", 12), (2, "ab1", 15), (3, "cd2", 13),
                    (4, "zz9", 12), (5, "cd2", 12), (6, "cd2", None))
    fees = make("credits int, fee int", (12, 1000), (15, 1300))
    same(reports.tuition_bills(students, users, fees),
         [("ab1", "Ada Byrd", 12, 1000), ("ab1", "Ada Byrd", 15, 1300), ("cd2", "Cy Dale", 12, 1000)])
    same(reports.tuition_revenue_by_load(students, users, fees), [(12, 2, 2000), (15, 1, 1300)])


# --- attendance ---


def test_attendance_by_modality_folds_codes(make):
    marks = make(MARKS, ("a", 1, DAY, "P"), ("a", 1, DAY, "P"), ("b", 1, DAY, "A"), ("b", 2, DAY, "A"),
                 ("b", 2, DAY, "X"), ("b", 9, DAY, "P"), ("c", 3, DAY, "P"))
    courses = make("course_id int, term string, modality string", (1, "fa", "online"), (2, "FA", "Online"),
                   (3, None, "online"))
    same(reports.attendance_by_modality(marks, courses), [("FA", "ONLINE", 2, 2, 50.0), (None, "ONLINE", 1, 0, 100.0)])


def test_attendance_per_student_and_course(make):
    marks = make(MARKS, ("a", 1, DAY, "P"), ("a", 1, DAY, "P"), ("a", 1, None, "A"), ("a", 2, DAY, "A"),
                 ("a", 2, DAY, "p"), (None, 1, DAY, "P"), ("b", 1, DAY, None))
    same(attendance.student_course_attendance(marks),
         [("a", 1, 2, 1, 66.67), ("a", 2, 0, 1, 0.0), (None, 1, 1, 0, 100.0)])
    same(attendance.student_attendance_rates(marks), [("a", 2, 2, 2, 50.0), (None, 1, 1, 0, 100.0)])


def test_chronic_absentees_need_enough_marks(make):
    def marks(student, present, absent):
        return [(student, 1, DAY, "P")] * present + [(student, 1, DAY, "A")] * absent

    rows = marks("just", 7, 3) + marks("under", 8, 2) + marks("few", 0, 9) + marks(None, 0, 20)
    same(attendance.chronic_absentees(make(MARKS, *rows)), [("just", 7, 3, 0.3)])


# --- catalogue ---


def test_duplicate_enrollments(make):
    taken = make(SCORES, ("a", 1, 80), ("a", 1, 90), ("a", 1, None), ("a", 2, 5), (None, 1, 5), (None, 1, 5),
                 ("b", 1, None), ("b", 1, None))
    same(catalog.duplicate_enrollments(taken), [("a", 1, 3, 2, 80, 90), ("b", 1, 2, 0, None, None)])


def test_enrollment_counts_and_teaching_load(make):
    courses = make("faculty_id string, course_id int", ("f1", 1), ("f1", 1), ("f1", 2), ("f2", 3), (None, 1),
                   ("f3", None))
    taken = make(SCORES, ("a", 1, 80), ("a", 2, 70), ("b", 2, None), (None, 1, 90), ("c", 9, 10))
    same(catalog.course_enrollment_counts(courses, taken), [(1, 2, 1, 85.0), (2, 2, 2, 70.0), (3, 0, 0, None)])
    same(catalog.faculty_teaching_load(courses, taken), [("f1", 2, 4, 2), ("f2", 1, 0, 0)])


def test_missing_prerequisites(make):
    courses = make("course_id int, prerequisite_id int", (1, None), (2, 1), (3, 99))
    taken = make(SCORES, ("a", 2, 5), ("a", 2, 6), ("b", 1, 5), ("b", 2, 5), ("a", 3, 5), (None, 2, 5))
    same(catalog.missing_prerequisite_enrollments(taken, courses), [("a", 2, 1)])


def test_quartiles_are_scores_near_the_asked_rank(make):
    scores = list(range(1, 20_001))
    random.Random(5).shuffle(scores)
    rows = [("s", 1, s) for s in scores] + [("s", 2, 7), ("s", 2, None), ("s", 3, None)]
    got = {r[0]: r[1:] for r in listed(catalog.approx_score_quantiles(make(SCORES, *rows).repartition(7)))}
    assert got.pop(2) == (1, 7, 7, 7)
    n, *quartiles = got.pop(1)
    assert n == 20_000 and not got
    for value, rank in zip(quartiles, (5_000, 10_000, 15_000)):
        assert abs(value - rank) <= 20_000 / 1000


# --- buses and loans ---


def test_late_arrivals_and_trip_lengths(make):
    departures = make("route int, start_secs int", (1, 86_000), (1, 80_000), (3, 5), (1, None))
    stops = make("stop_name string, offset_secs int, route int", ("Quad", 500, 1), ("Depot", 0, 1), ("Gym", 9, 2))
    same(transit.late_night_arrivals(departures, stops), [(1, "Quad", 86_000, 500, "24:01:40")])
    same(transit.route_trip_length(departures, stops),
         [(1, 2, 500, 3, 80_000, 86_000), (2, 1, 0, 0, None, None), (3, 0, None, 1, 5, 5)])


def test_loans_by_category_and_borrower(make):
    loans = make("borrower_id string, book_id int", ("b", 1), ("b", 2), ("a", 1), ("a", 1), ("c", 1), (None, 1),
                 (None, 1), (None, 2))
    people = make("netid string, category string", ("a", "s"), ("b", "A"), ("c", "F"))
    same(lending.loans_due_by_category(loans, people),
         [("S", 7, 2), ("A", 10, 2), ("F", 5, 1), (None, 5, 3)])
    assert [(r["borrower_id"], r["n_loans"], r["rank"]) for r in lending.top_borrowers(loans, 2).collect()] == [
        ("a", 2, 1), ("b", 2, 2)]


# --- audits ---


def test_key_and_link_profiles(make):
    child = make("k int", (1,), (1,), (2,), (None,), (None,), (5,), (5,), (5,))
    parent = make("id int", (1,), (1,), (2,), (None,))
    same(audits.key_profile(child, "k", "child"), [("child", 8, 2, 5, 2)])
    same(audits.link_profile(child, "k", parent, "id", ("child.k", "parent.id")), [("child.k", "parent.id", 6, 3, 1)])


def test_duplicate_people_share_name_and_birth_date(make):
    people = make("netid string, first_name string, last_name string, dob date", ("a", "Ana", "Ruiz", DAY),
                  ("b", "ANA", "ruiz", DAY), ("b", "Ana", "Ruiz", DAY), ("c", "Ana", "Ruiz", None),
                  ("d", "Ana", "Ruiz", dt.date(2000, 1, 1)), (None, "Ana", "Ruiz", DAY))
    assert [row[:2] for row in listed(audits.duplicate_person_candidates(people))] == [("a", "b")]


def test_temporal_text_names_real_dates_and_times(make):
    texts = make("kind string, text string", ("date", "2024-02-29"), ("date", "2023-02-29"), ("date", "2024-2-9"),
                 ("time", "9:05:07"), ("time", "838:59:59"), ("time", "839:00:00"), ("time", "12:60:00"), ("time", None))
    got = [row[1:] for row in listed(audits.coerce_temporal(texts))]
    assert got == [("2024-02-29", dt.date(2024, 2, 29), None, None), ("2023-02-29", None, None, "bad_date"),
                   ("2024-2-9", None, None, "bad_date"), ("9:05:07", None, 32_707, None),
                   ("838:59:59", None, 3_020_399, None), ("839:00:00", None, None, "bad_time"),
                   ("12:60:00", None, None, "bad_time"), (None, None, None, "bad_time")]


def test_sql_functions_go_when_unregistered(spark, make):
    people = make("netid string, category string", ("a", "S"), ("b", "S"), ("b", "F"))
    sql_functions.register(spark, people)
    got = spark.sql("SELECT full_name('Ada', 'Byrd'), attendance_pct(2, 1), attendance_pct(0, 0), "
                    "user_category('a'), user_category('b'), user_category('z')")
    assert listed(got) == [("Ada Byrd", 66.67, None, "S", None, None)]
    sql_functions.unregister(spark)
    with pytest.raises(AnalysisException):
        spark.sql("SELECT user_category('a')")


# --- checks of loads ---


def reasons(checked, key: str) -> list[tuple]:
    return sorted(((plain(r[key]), r["reject_reason"]) for r in checked.collect()), key=repr)


def test_student_and_appointment_checks(make, departments, levels):
    people = make("netid string", ("ab1",), ("cd2",))
    students = make("id bigint, netid string, gpa double, degree string, major_id bigint, minor_id bigint, "
                    "current_year int, completion_year int, credit_hours int",
                    *[(i, n, g, d, 1, None, 1, 4, 12) for i, n, g, d in [
                        (1, "AB1", 3.5, "BS"), (2, "cd2", 12.5, "BS"), (3, "cd2", 2.0, "Bachelor"),
                        (4, "p", None, "BS"), (5, "ab1", 1.0, None), (5, "q", 1.0, None)]])
    assert sorted((r.netid, r.reject_reason) for r in ingest.check_students(students, people).collect()
                  if r.reject_reason) == [("ab1", "duplicate_key"), ("cd2", "bad_number"), ("cd2", "too_long"),
                                          ("p", "missing_parent"), ("q", "duplicate_key")]
    posts = make("id bigint, netid string, role string, degree string, department_id bigint, level_num bigint, office int",
                 *[(i, n, r, "PhD", d, l, 1) for i, n, r, d, l in [
                     (1, "AB1", "faculty", 10, 1), (2, "ab1", "dean", 10, 1), (3, "ab1", "staff", 11, 1),
                     (4, "cd2", "staff", 10, 8), (5, "p", "staff", 10, 1), (6, "cd2", "STAFF", None, None)]])
    got = [(r.netid, r.role, r.reject_reason) for r in ingest.check_appointments(posts, people, departments, levels).collect()]
    assert sorted(got, key=repr) == sorted([
        ("ab1", "FACULTY", None), ("ab1", "DEAN", "bad_enum"), ("ab1", "STAFF", "missing_parent"),
        ("cd2", "STAFF", "missing_parent"), ("p", "STAFF", "missing_parent"), ("cd2", "STAFF", None)], key=repr)


def test_enrollment_loan_and_bus_checks(make):
    taken = make("student_id string, course_id int, score double", ("AB1", 1, 99.995), ("ab1", 1, 1000.0),
                 ("ab1", 2, 5.0), ("zz9", 1, 5.0), ("ab100000", 1, 5.0), (None, None, None))
    checked = ingest.check_enrollments(taken, make("netid string", ("ab1",)), make("course_id int", (1,)))
    same(checked, [("ab1", 1, 100.0, None), ("ab1", 1, None, "bad_number"), ("ab1", 2, 5.0, "missing_parent"),
                   ("zz9", 1, 5.0, "missing_parent"), ("ab100000", 1, 5.0, "too_long"), (None, None, None, None)])
    people = make("netid string, category string", ("ab1", "S"))
    loans = make("borrower_id string, book_id int", ("AB1", 1), ("zz9", 2), (None, 3))
    assert reasons(ingest.check_loans(loans, people, DAY), "borrower_id") == [
        ("ab1", None), ("zz9", "missing_parent"), (None, None)]
    bus = ingest.check_bus_schedule(make("route int, start_secs int", (1, 5), (1, 5)), make(
        "route int, stop_name string, offset_secs int", (1, "x" * 30, 0), (1, "x" * 31, 0), (1, None, 0)))
    assert sorted(str(r.reject_reason) for r in bus.collect()) == ["None"] * 4 + ["too_long"]

"""Edge cases of the validation rules, stamping, functions and reports, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quadrangle.functions.columns import attendance_pct, clock_text, full_name, monday_of
from quadrangle.operators.ids import assign_ids
from quadrangle.operators.ranking import dense_rank_desc, rank_desc
from quadrangle.operators.rules import apply_defaults
from quadrangle.plans import audits, ingest, jobs, lending, reports, transit

USERS = ("netid string, password string, first_name string, last_name string, email string, "
         "address_id bigint, phone string, dob date, category string")
D = dt.date(1990, 5, 15)


def test_user_trigger_rules(spark):
    # Made-up people and passwords, for the test only.
    users = spark.createDataFrame([
        ("kmo1001", "fig", "Karim", "Oduya", "k.oduya@email.com", 7, None, D, "S"),
        ("tve1002", "plum-tart", "Tova", "Eklund", "tova@post.example", 8, None, D, "A"),
        ("jri1003", "kiwi", "Jun", "Rivas", "jun@post.example", 9, None, D, "F"),
        ("lba1004", "ééé", "Lena", "Babic", "lena@EMAIL.com.example", 7, None, D, "S"),
        ("oqu1005", None, "Omar", "Quist", None, 8, None, D, "S"),
    ], USERS)
    got = {r.netid: r.reject_reason for r in audits.validate_users(users).collect()}
    assert got == {"kmo1001": "short_password", "tve1002": "bad_email_domain",
                   "jri1003": "bad_email_domain", "lba1004": None, "oqu1005": None}


def test_ingest_users_reason_order_and_keys(spark):
    users = spark.createDataFrame([
        ("ABC1234", "secret1", "A", "B", "a@email.com", 1, None, D, "s"),
        ("abc1234", "secret1", "A", "B", "a@email.com", 1, None, D, "S"),
        ("toolongid", "secret1", "A", "B", "a@email.com", 1, None, D, "S"),
        (None, "secret1", "A", "B", "a@email.com", 1, None, D, "S"),
        ("zzz0001", "secret1", None, "B", "a@email.com", 1, None, D, "S"),
        ("old0001", "secret1", "A", "B", "a@email.com", 1, None, D, "S"),
    ], USERS)
    existing = spark.createDataFrame([("old0001",)], "netid string")
    got = sorted((r.netid or "", r.category, r.reject_reason)
                 for r in ingest.check_users(users, existing).collect())
    assert got == [("", "S", "null_key"), ("abc1234", "S", "duplicate_key"),
                   ("abc1234", "S", "duplicate_key"), ("old0001", "S", "existing_key"),
                   ("toolongid", "S", "too_long"), ("zzz0001", "S", "null_required")]


def test_attendance_trigger(spark):
    marks = spark.createDataFrame([
        ("hpa2001", Decimal("350.20"), D, "P"), ("wsi2002", Decimal("220.10"), D, "P"),
        (None, Decimal("220.10"), D, "P"), ("wsi2002", Decimal("220.10"), D, "A"),
    ], "student_id string, course_id decimal(7,2), date date, status string")
    enrolled = spark.createDataFrame([
        ("hpa2001", Decimal("220.10"), 71.0), ("wsi2002", Decimal("220.10"), 64.5),
        ("wsi2002", Decimal("220.10"), 88.0),
    ], "student_id string, course_id decimal(7,2), score double")
    got = sorted((r.student_id or "", r.status, r.reject_reason)
                 for r in audits.validate_attendance(marks, enrolled).collect())
    assert got == [("", "P", "not_enrolled"), ("hpa2001", "P", "not_enrolled"),
                   ("wsi2002", "A", None), ("wsi2002", "P", None)]


def test_stamp_loans_by_category(spark):
    users = spark.createDataFrame([
        ("s1", "S"), ("a1", "a"), ("f1", "F"), ("x1", "S"), ("x1", "A"),
    ], "netid string, category string")
    loans = spark.createDataFrame([
        ("s1", 1, dt.date(2020, 1, 1), None), ("a1", 2, None, None), ("f1", 3, None, None),
        (None, 4, None, None), ("x1", 5, None, None), ("nobody", 6, None, None),
    ], "borrower_id string, book_id bigint, borrow_date date, due_date date")
    as_of = dt.date(2024, 2, 25)
    got = {r.book_id: (r.borrow_date, (r.due_date - r.borrow_date).days)
           for r in lending.stamp_loans(loans, users, as_of).collect()}
    assert got == {1: (as_of, 7), 2: (as_of, 10), 3: (as_of, 5), 4: (as_of, 5), 5: (as_of, 5),
                   6: (as_of, 5)}


def test_scalar_functions(spark):
    df = spark.createDataFrame([(3, 1, "A", "B", 87000), (4, 0, "A", None, 59),
                                (0, 0, None, "B", None), (1, 31, "A", "B", 360000)],
                               "p bigint, a bigint, f string, l string, s int")
    got = df.select(attendance_pct("p", "a").alias("pct"), full_name("f", "l").alias("n"),
                    clock_text("s").alias("t")).collect()
    assert [r.pct for r in got] == [Decimal("75.00"), Decimal("100.00"), None, Decimal("3.13")]
    assert [r.n for r in got] == ["A B", None, None, "A B"]
    assert [r.t for r in got] == ["24:10:00", "00:00:59", None, "100:00:00"]


def test_monday_of(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.m for r in df.select(monday_of("d").alias("m")).collect()]
    assert got == [dt.date(2024, 1, 1)] * 7 + [dt.date(2024, 1, 8)]


def test_ranks(spark):
    df = spark.createDataFrame([("x", 9.0), ("x", 9.0), ("x", 5.0), ("x", None), ("y", 1.0)],
                               "g string, v double")
    dense = sorted((r.g, r.v if r.v is not None else -1, r.rank)
                   for r in dense_rank_desc(df, "v", by=["g"]).collect())
    assert dense == [("x", -1, 3), ("x", 5.0, 2), ("x", 9.0, 1), ("x", 9.0, 1), ("y", 1.0, 1)]
    gaps = sorted((r.v if r.v is not None else -1, r.rank)
                  for r in rank_desc(df.filter("g = 'x'"), "v").collect())
    assert gaps == [(-1, 4), (5.0, 3), (9.0, 1), (9.0, 1)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assign_ids_consecutive_under_any_partitioning(spark, parts):
    rows = [(7,)] + [(None,)] * 3 + [(2,), (2,)]
    df = spark.createDataFrame(rows, "id bigint").repartition(parts)
    got = sorted(r.id for r in assign_ids(df, "id").collect())
    assert got == [2, 2, 7, 8, 9, 10]


def test_apply_defaults_keeps_explicit_null(spark):
    fields = [("level", "bigint"), ("designation", "string"), ("salary", "int")]
    given = spark.createDataFrame([(1, "a", None)], "level bigint, designation string, salary int")
    omitted = given.drop("salary")
    assert apply_defaults(given, fields, {"salary": 0}).first().salary is None
    assert apply_defaults(omitted, fields, {"salary": 0}).first().salary == 0


def test_gpa_coercion_half_up_and_overflow(spark):
    students = spark.createDataFrame([(1, "a", 1.005), (2, "b", 9.996), (3, "c", 2.0)],
                                     "id bigint, netid string, gpa double")
    changes = spark.createDataFrame([("c", 3.0, 1), ("c", None, 2), ("zzz", 1.0, 1)],
                                    "netid string, gpa double, seq bigint")
    got = {r.id: r.gpa for r in jobs.update_gpa(students, changes).collect()}
    assert got == {1: Decimal("1.01"), 2: None, 3: None}


def test_enrollment_requests_append_repeats_and_keep_rejects(spark, tmp_path):
    students = spark.createDataFrame([("s1",), ("s1",), (None,)], "netid string")
    courses = spark.createDataFrame([(Decimal("1.00"),)], "course_id decimal(7,2)")
    schema = "student_id string, course_id decimal(7,2)"
    first = spark.createDataFrame([("s1", Decimal("1.00")), ("s1", Decimal("1.00")),
                                   ("s1", Decimal("2.00")), (None, Decimal("1.00"))], schema)
    jobs.append_enrollments(first, students, courses, str(tmp_path))
    again = spark.createDataFrame([("s1", Decimal("1.00"))], schema)
    added, rejected = jobs.append_enrollments(again, students, courses, str(tmp_path))
    assert [(r.student_id, r.score) for r in added.collect()] == [("s1", 0.0)] * 3
    assert sorted((r.student_id or "", r.course_id) for r in rejected.collect()) == [
        ("", Decimal("1.00")), ("s1", Decimal("2.00"))]


@pytest.mark.parametrize("before,after", [("ok", "x" * 31), ("x" * 31, "ok")])
def test_rerun_batch_replaces_both_outcomes(spark, tmp_path, before, after):
    def load(name):
        stops = spark.createDataFrame([(name, 0, 1)], "stop_name string, offset_secs int, route bigint")
        departures = spark.createDataFrame([], "route bigint, start_secs int")
        checked = ingest.check_bus_schedule(departures, stops)
        return ingest.load(checked, "stops", str(tmp_path), batch_id="2024-03-01")
    load(before)
    stats = load(after)
    rows = [spark.read.parquet(p(str(tmp_path))).select("stop_name").collect()
            for p in (ingest.accepted_path, ingest.rejected_path)]
    assert [[r.stop_name for r in part] for part in rows] == ([["ok"], []] if after == "ok" else [[], [after]])
    assert stats["n_read"] == 1 and stats["n_rejected"] == (after != "ok")


def test_key_profile_of_an_empty_table_counts_zero(spark):
    row = audits.key_profile(spark.createDataFrame([], "id bigint"), "id", "t").first()
    assert tuple(row) == ("t", 0, 0, 0, 0)


def test_temporal_text_must_end_where_it_ends(spark):
    texts = spark.createDataFrame([("time", "12:00:00\n"), ("date", "2024-01-05\n"), ("time", "12:00:00")],
                                  "kind string, text string")
    got = {(r.kind, r.text): r.reject_reason for r in audits.coerce_temporal(texts).collect()}
    assert got == {("time", "12:00:00\n"): "bad_time", ("date", "2024-01-05\n"): "bad_date",
                   ("time", "12:00:00"): None}


def test_sample_does_not_depend_on_file_splits(spark, small):
    from quadrangle.plans import attendance
    from quadrangle.sources.tables import read_raw
    drawn, old = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (old, "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        marks = attendance.attendance_sample(read_raw(spark, small, "attendance"))
        drawn.append(sorted(map(str, marks.collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert drawn[0] == drawn[1] and drawn[0]


def test_attendance_summary_all_present(spark):
    marks = spark.createDataFrame([("s", Decimal("101.01"), D, "P")] * 3,
                                  "student_id string, course_id decimal(7,2), date date, status string")
    plain = reports.attendance_summary(marks).first()
    filled = reports.attendance_summary(marks, fill_missing=True).first()
    assert (plain.present, plain.absent, plain.total, plain.pct_present) == (3, None, None, None)
    assert (filled.present, filled.absent, filled.total, filled.pct_present) == \
        (3, 0, 3, Decimal("100.00"))


def test_timetable_past_midnight_keeps_order_and_repeats(spark):
    departures = spark.createDataFrame([(1, 85800), (1, 85800), (1, 3600), (2, None)],
                                       "route bigint, start_secs int")
    stops = spark.createDataFrame([("A", 1200, 1), ("B", 0, 2)],
                                  "stop_name string, offset_secs int, route bigint")
    got = {r.stop_name: r.arrival_times for r in transit.bus_timetable(departures, stops).collect()}
    assert got == {"A": "01:20:00,24:10:00,24:10:00", "B": None}


def test_faculty_filter_with_no_matching_department(spark):
    appointments = spark.createDataFrame([(1, "f1", "FACULTY", 3, 2)],
                                         "id bigint, netid string, role string, "
                                         "department_id bigint, level_num bigint")
    users = spark.createDataFrame([("f1", "A", "B")], "netid string, first_name string, "
                                                      "last_name string")
    departments = spark.createDataFrame([(3, "Chemistry")], "id bigint, name string")
    for match_ids in (False, True):
        assert reports.faculty_in_departments(appointments, users, departments,
                                              match_ids=match_ids).count() == 0
    departments = spark.createDataFrame([(4, "biology")], "id bigint, name string")
    assert reports.faculty_in_departments(appointments, users, departments).count() == 1
    assert reports.faculty_in_departments(appointments, users, departments,
                                          match_ids=True).count() == 0


def test_all_or_nothing_raises_and_writes_nothing(spark, tmp_path):
    checked = spark.createDataFrame([("a", None), ("b", "bad")],
                                    "student_id string, reject_reason string")
    target = str(tmp_path / "t")
    with pytest.raises(ingest.IngestError):
        ingest.load(checked.withColumn("course_id", F.lit(None).cast("decimal(7,2)"))
                    .withColumn("date", F.lit(None).cast("date"))
                    .withColumn("status", F.lit("P")), "attendance", target, on_error="raise")
    assert not ingest.path_exists(spark, target)


def test_ranks_over_many_partitions(spark):
    from quadrangle.operators import ranking
    values = [float(v % 13) for v in range(200)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    dense = {r.v: r.rank for r in ranking.dense_rank_desc(df, "v").collect()}
    gaps = {r.v: r.rank for r in ranking.rank_desc(df, "v").collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    assert dense == {**{v: i + 1 for i, v in enumerate(distinct)}, None: len(distinct) + 1}
    above = {v: sum(1 for x in values if x is not None and x > v) for v in distinct}
    assert gaps == {**{v: above[v] + 1 for v in distinct}, None: 201}


def test_insert_by_name_fills_declared_defaults(spark, tmp_path):
    from quadrangle.sources import catalog
    ns = "quadrangle_insert_test"
    catalog.setup_campus_database(spark, ns, str(tmp_path / "db"))
    try:
        given = spark.createDataFrame([(1, "Dean", None)], "level bigint, designation string, "
                                                            "salary int")
        catalog.insert_rows(given, ns, "levels")
        catalog.insert_rows(given.drop("salary").withColumn("level", F.lit(2)), ns, "levels")
        got = sorted((r.level, r.salary) for r in spark.table(f"{ns}.levels").collect())
        assert got == [(1, None), (2, 0)]
        uses = spark.createDataFrame([(7, "s000001")], "asset_id bigint, owner_id string")
        catalog.insert_rows(uses, ns, "asset_uses")
        row = spark.table(f"{ns}.asset_uses").first()
        assert row.out_time is not None and row.in_time is None
    finally:
        assert catalog.teardown_campus_database(spark, ns)
        assert not spark.catalog.databaseExists(ns)


def test_course_mean_counts_unknown_students_but_does_not_list_them(spark):
    enrollments = spark.createDataFrame([("s1", Decimal("1.00"), 80.0), (None, Decimal("1.00"), 40.0),
                                         ("s1", Decimal("2.00"), None)],
                                        "student_id string, course_id decimal(7,2), score double")
    courses = spark.createDataFrame([(Decimal("1.00"),), (Decimal("2.00"),)],
                                    "course_id decimal(7,2)")
    users = spark.createDataFrame([("s1", "A", "B")], "netid string, first_name string, "
                                                      "last_name string")
    got = sorted((float(r.course_id), r.score, r.course_avg) for r in
                 reports.score_vs_course_average(enrollments, courses, users).collect())
    assert got == [(1.0, 80.0, 60.0), (2.0, None, None)]


def test_fees_match_exact_loads_only(spark):
    students = spark.createDataFrame([(1, "a", 12), (2, "b", 19), (3, "c", None)],
                                     "id bigint, netid string, credit_hours int")
    fees = spark.createDataFrame([(12, 100), (12, 90), (11, 80)], "credits int, fee int")
    got = sorted((r.id, r.fee) for r in reports.student_fees(students, fees).collect())
    assert got == [(1, 90), (1, 100)]
    missing = sorted(r.id for r in reports.students_without_fee(students, fees).collect())
    assert missing == [2, 3]


def test_rerunning_a_load_batch_replaces_its_output(spark, tmp_path):
    batch = spark.createDataFrame([("a", 1, 0, None), ("b", 2, 60, "too_long"),
                                   ("c", 3, 120, None)],
                                  "stop_name string, route bigint, offset_secs int, "
                                  "reject_reason string")
    root = str(tmp_path / "stops")
    for _ in range(2):
        stats = ingest.load(batch, "stops", root, batch_id="2024-02-25")
    ingest.load(batch.filter("stop_name = 'c'"), "stops", root, batch_id="2024-02-26")
    accepted = spark.read.parquet(ingest.accepted_path(root))
    rejected = spark.read.parquet(ingest.rejected_path(root))
    assert stats == {"table": "stops", "n_read": 3, "n_rejected": 1}
    assert sorted(r.stop_name for r in accepted.collect()) == ["a", "c", "c"]
    assert [r.stop_name for r in rejected.collect()] == ["b"]


def test_rerun_batch_does_not_see_its_own_keys(spark, tmp_path, small):
    run = ingest.new_load(spark, root=str(tmp_path / "load"), batch_id="b1")
    first = ingest.load_step(spark, small, run, "users")
    again = ingest.load_step(spark, small, run, "users")
    assert first == again
    assert run.table(spark, "users").count() == first["n_read"] - first["n_rejected"]


def test_grouped_ranks_over_many_partitions(spark):
    from quadrangle.operators import ranking
    rows = [(g, float(v % 7) if v % 11 else None) for g in ("a", "b", None) for v in range(60)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    dense = {(r.g, r.v): r.rank for r in ranking.dense_rank_desc(df, "v", ["g"]).collect()}
    gaps = {(r.g, r.v): r.rank for r in ranking.rank_desc(df, "v", ["g"]).collect()}
    for g in ("a", "b", None):
        values = [v for h, v in rows if h == g]
        known = sorted({v for v in values if v is not None}, reverse=True)
        for v in set(values):
            above = [x for x in values if x is not None and (v is None or x > v)]
            assert gaps[g, v] == len(above) + 1
            assert dense[g, v] == len({*above}) + 1
    assert len(known) == 7

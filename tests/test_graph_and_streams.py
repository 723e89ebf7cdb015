"""Prerequisite walks with cycles, streaming restarts, and bag properties of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrangle.operators.merge import latest_per_key, upsert
from quadrangle.plans import ingest, prerequisites
from quadrangle.streaming import jobs as streams
from quadrangle.streaming import keyed

C = "course_id decimal(7,2), prerequisite_id decimal(7,2)"


def _courses(spark, edges):
    return spark.createDataFrame([(Decimal(a), None if b is None else Decimal(b))
                                  for a, b in edges], C)


def test_closure_depth_and_cycles(spark):
    # 1 -> 2 -> 3 -> 1 is a cycle; 4 -> 1 reaches it; 5 -> 6 -> 9 (9 unknown); 7 alone.
    courses = _courses(spark, [("1", "2"), ("2", "3"), ("3", "1"), ("4", "1"), ("5", "6"),
                               ("6", "9"), ("6", "9"), ("7", None), ("8", "8")])
    closure = {(float(r.course_id), float(r.ancestor_id)): r.steps
               for r in prerequisites.prerequisite_closure(courses).collect()}
    assert closure[(1.0, 1.0)] == 3 and closure[(4.0, 3.0)] == 3 and closure[(5.0, 9.0)] == 2
    assert closure[(8.0, 8.0)] == 1 and (7.0, 7.0) not in closure
    depth = {float(r.course_id): r.depth
             for r in prerequisites.prerequisite_depth(courses).collect()}
    assert depth == {1.0: None, 2.0: None, 3.0: None, 4.0: None, 5.0: 2, 6.0: 1, 7.0: 0,
                     8.0: None}
    cycles = {float(r.course_id): (r.cycle_length, float(r.cycle_id))
              for r in prerequisites.prerequisite_cycles(courses).collect()}
    assert cycles == {1.0: (3, 1.0), 2.0: (3, 1.0), 3.0: (3, 1.0), 8.0: (1, 8.0)}


def test_depth_and_cycles_without_links_or_without_ends(spark):
    alone = _courses(spark, [("1", None)])
    assert [r.depth for r in prerequisites.prerequisite_depth(alone).collect()] == [0]
    assert prerequisites.prerequisite_cycles(alone).count() == 0
    # two cycles, 1-2 and 3-4, with a way from the first to the second through 5
    linked = _courses(spark, [("1", "2"), ("2", "1"), ("2", "5"), ("5", "3"), ("3", "4"), ("4", "3")])
    assert {r.depth for r in prerequisites.prerequisite_depth(linked).collect()} == {None}
    assert sorted((int(r.course_id), r.cycle_length, int(r.cycle_id))
                  for r in prerequisites.prerequisite_cycles(linked).collect()) == [
        (1, 2, 1), (2, 2, 1), (3, 2, 3), (4, 2, 3)]


def _text(row) -> tuple:
    return tuple(str(v) for v in row)


def test_attendance_stream_restart_equals_batch(spark, tmp_path):
    schema = "student_id string, course_id decimal(7,2), date date, status string"
    rows = [(f"s{i % 5}", Decimal("1.00") if i % 3 else Decimal("2.00"),
             dt.date(2024, 1, 1) + dt.timedelta(days=i % 9), "PAp"[i % 3]) for i in range(60)]
    enrolled = spark.createDataFrame([(f"s{i}", Decimal("1.00"), Decimal("1.00")) for i in range(4)],
                                     "student_id string, course_id decimal(7,2), score decimal(5,2)")
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    check = streams.attendance_check(lambda: {"enrollments": enrolled})
    for part in range(4):
        spark.createDataFrame(rows[part * 15:(part + 1) * 15], schema).coalesce(1) \
            .write.parquet(f"{landing}/part={part}")
        if part % 2:
            streams.run_ingest_stream(streams.file_stream(spark, landing, "attendance"),
                                      check, out, ck)
    streamed = streams.ingest_output(spark, out, schema)
    batch = ingest.check_attendance(spark.createDataFrame(rows, schema), enrolled)
    assert sorted(map(_text, streamed.collect())) == sorted(map(_text, batch.collect()))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "C", None]),
                          st.integers(min_value=0, max_value=3)), max_size=25))
def test_upsert_keeps_target_rows_and_adds_new_keys(spark, pairs):
    target = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 3.0), ("z", 4.0)],
                                   "k string, v double")
    batch = spark.createDataFrame([(k, float(s), s) for k, s in pairs],
                                  "k string, v double, seq int")
    winners = latest_per_key(batch, ["k"], "seq", ["v"])
    merged = upsert(target, winners, ["k"], ["v"])
    new_keys = {k for k, _ in pairs if k is not None} - {"a", "z"}
    assert merged.count() == target.count() + len(new_keys)
    assert merged.filter(F.col("k").isNull()).count() == 1


def test_user_stream_keeps_netids_unique_across_batches(spark, tmp_path):
    schema = ("netid string, password string, first_name string, last_name string, "
              "email string, address_id bigint, phone string, dob date, category string")
    # Made-up people and passwords, for the test only.
    person = ("secret1", "Ann", "Lee", "a@email.com", 1, None, dt.date(2000, 1, 1), "S")
    batches = [[("abc0001",) + person, ("abc0002",) + person],
               [("ABC0001",) + person, ("abc0003",) + person, ("abc0003",) + person]]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part={i}")
        query = keyed.unique_people_stream(streams.file_stream(spark, landing, "users"), out, ck)
        # all people are checked together: no operator is called for each netid
        assert not query.lastProgress.stateOperators
    got = sorted((r.netid, r.reject_reason or "") for r in streams.ingest_output(
        spark, out, schema.replace("password string, ", "")).collect())
    assert got == [("abc0001", ""), ("abc0001", "existing_key"), ("abc0002", ""),
                   ("abc0003", "duplicate_key"), ("abc0003", "duplicate_key")]


def test_daily_counts_stream_counts_late_marks_once(spark, tmp_path):
    schema = "student_id string, course_id decimal(7,2), date date, status string"
    day = dt.date(2024, 3, 1)
    parts = [[("s", Decimal("1.00"), day, "P"), ("s", Decimal("1.00"), day, "A")],
             [("s", Decimal("1.00"), dt.date(2024, 5, 1), "P")],
             [("t", Decimal("1.00"), day, "P"), ("t", None, None, "P")]]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part={i}")
        streams.daily_counts_stream(streams.file_stream(spark, landing, "attendance"), out, ck)
    got = sorted((str(r.course_id), str(r.date), r.present, r.absent)
                 for r in streams.current_daily_counts(spark, out).collect())
    assert got == [("1.00", "2024-03-01", 2, 1), ("1.00", "2024-05-01", 1, 0),
                   ("None", "None", 1, 0)]

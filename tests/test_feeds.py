"""Feeds read in order of arrival give the same result however they are cut into deliveries."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from quadrangle.sources.schemas import RAW
from quadrangle.streaming import jobs as streams
from quadrangle.streaming import keyed

START = dt.date(2025, 9, 1)
LATE = "student_id string, course_id decimal(7,2), arrived_on date"


def day(n):
    return START + dt.timedelta(n)


def mark(rng):
    """A made-up mark; some are late, ahead of their delivery, repeated, or lack a value."""
    session = rng.choice([None, *map(day, range(40))])
    arrived = (session or START) + dt.timedelta(rng.choice([0, 0, 0, 1, 5, 14, 15, 30, -365]))
    return (rng.choice(["s1", "s2", "S2", None]), rng.choice([Decimal("1.00"), Decimal("2.00"), None]), session,
            rng.choice(["P", "A", "a", None]), arrived)


def deliver(spark, folder, rows, schema, n, part, column=4):
    """The rows of delivery ``part`` of ``n``, cut by day of arrival."""
    days = sorted({r[column] for r in rows})
    mine = set(days[len(days) * part // n:len(days) * (part + 1) // n])
    spark.createDataFrame([r for r in rows if r[column] in mine], schema).repartition(2).write.mode("append").parquet(folder)


@pytest.mark.parametrize("n", [1, 2, 5])
def test_absences_of_closed_days(spark, tmp_path, n):
    rng = random.Random(8)
    rows = [mark(rng) for _ in range(400)]
    rows += rows[:50]
    for part in range(n):
        deliver(spark, str(tmp_path / "in"), rows, RAW["attendance_feed"], n, part)
        feed = streams.file_stream(spark, str(tmp_path / "in"), "attendance_feed", None)
        streams.watermarked_absences_stream(feed, str(tmp_path / "out"), str(tmp_path / "ck"), lateness_days=14)
    counted = {(s.lower(), c, d) for s, c, d, status, arrived in rows
               if s and c and d and status in ("A", "a") and 0 <= (arrived - d).days <= 14}
    last = max(d for *_, d in counted) - dt.timedelta(14)
    want = {}
    for _, course, session in counted:
        if session + dt.timedelta(1) <= last:
            want[course, session] = want.get((course, session), 0) + 1
    got = {(r["course_id"], r["date"]): r["absent"] for r in streams.closed_day_absences(spark, str(tmp_path / "out")).collect()}
    assert got == want and len(got) > 20


@pytest.mark.parametrize("deliveries", [["both"], ["marks", "late", "late", "marks"], ["late", "late", "marks", "marks"],
                                        ["marks", "marks", "late", "late"]])
def test_marks_wait_for_their_enrollment(spark, tmp_path, deliveries):
    """Whichever feed runs ahead, with a restart after every delivery."""
    rng = random.Random(4)
    names = [f"s{i}" for i in range(30)] + [None]
    courses = [Decimal("1.00"), Decimal("2.00")]
    marks = [(rng.choice(names), rng.choice(courses), rng.choice([None, START]), rng.choice(["A", None]), day(rng.randrange(60)))
             for _ in range(150)]
    marks += marks[:10]
    late = [(rng.choice(names), rng.choice(courses), day(rng.randrange(60))) for _ in range(50)]
    known = [("s1", courses[0]), ("s1", courses[0]), (None, courses[0])]
    enrolled = spark.createDataFrame(known, "student_id string, course_id decimal(7,2)")
    paths = {"marks": str(tmp_path / "marks"), "late": str(tmp_path / "late")}
    rows = {"marks": (marks, RAW["attendance_feed"], 4), "late": (late, LATE, 2)}
    for path, (_, schema, _) in zip(paths.values(), rows.values()):
        spark.createDataFrame([], schema).write.parquet(path)

    def run():
        return keyed.marks_awaiting_enrollment_stream(
            streams.file_stream(spark, paths["marks"], "attendance_feed", None), spark.readStream.schema(LATE).parquet(paths["late"]),
            enrolled, str(tmp_path / "out"), str(tmp_path / "ck"), hold_days=14)

    for i, feed in enumerate(deliveries):
        for name in paths if feed == "both" else [feed]:
            n = 1 if feed == "both" else 2
            deliver(spark, paths[name], rows[name][0], rows[name][1], n, deliveries[:i].count(feed), rows[name][2])
        run()
    for name, path in paths.items():
        keyed.end_feed(spark, path, rows[name][1])
    # all marks are decided together: no operator is called for each pair
    assert not run().lastProgress.stateOperators

    want = []
    for student, course, session, status, arrived in marks:
        since = [d for s, c, d in late if (s, c) == (student, course)] + [dt.date.min] * ((student, course) in known)
        ok = student is not None and since and (min(since) - arrived).days <= 14
        want.append((student, course, session, status, arrived, max(0, (min(since) - arrived).days) if ok else None,
                     None if ok else "not_enrolled"))
    got = streams.ingest_output(spark, str(tmp_path / "out"), f"{keyed.MARKS}, waited_days int")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert {0, None} < {w[5] for w in want}

"""Estimated effects of a cancelled course against exact counts over the closure."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quadrangle.operators import graph
from quadrangle.plans.prerequisites import course_cancellation_impact, prerequisite_closure
from quadrangle.sources.schemas import RAW
from quadrangle.sources.tables import read_raw


def test_cycles_repeats_and_missing_courses(spark):
    """3 needs 2 needs 1; 4 and 5 need each other, and 4 needs 1; 6 needs a course that isn't taught."""
    needs = [(1, None), (2, 1), (3, 2), (3, 2), (4, 5), (5, 4), (4, 1), (6, 99), (None, 1)]
    courses = spark.createDataFrame([(None if c is None else Decimal(c), None, None, None, None, None, None,
                                      None if p is None else Decimal(p)) for c, p in needs], RAW["courses"])
    enrolled = [("ann", 3), ("ann", 1), ("bob", 3), ("cat", 5), ("cat", 5), (None, 2), ("dan", 99)]
    enrollments = spark.createDataFrame([(s, Decimal(c), 1.0) for s, c in enrolled], RAW["enrollments"])
    got = {int(r["course_id"]): (r["n_courses"], r["n_students"]) for r in
           course_cancellation_impact(courses, enrollments).collect()}
    assert got == {1: (4, 3), 2: (1, 2), 3: (0, 2), 4: (1, 1), 5: (1, 1), 6: (0, 0)}


def test_courses_without_cycles_hand_on_once(spark, monkeypatch):
    """1 leads to 2 and 3, both lead to 4, and 4 to 5; 1 leads to 5 too. None needs the rounds of cycles."""
    def repeated(*_):
        raise AssertionError("an ordered graph was gathered in repeated rounds")

    monkeypatch.setattr(graph, "_spread_sketches", repeated)
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (1, 5), (5, 5), (5, 9)], "src int, dst int")
    own = spark.range(1, 7).selectExpr("CAST(id AS INT) AS node", "id AS item").groupBy("node").agg(
        F.hll_sketch_agg("item", 12).alias("items"))
    got = graph.gathered_sketches(edges, own).select("node", F.hll_sketch_estimate("items")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (6, 1)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_estimates_are_within_five_percent(spark, request, folder):
    courses, enrollments = (read_raw(spark, request.getfixturevalue(folder), t) for t in ("courses", "enrollments"))
    ids = courses.select("course_id").filter("course_id IS NOT NULL").distinct()
    affected = ids.select(F.col("course_id").alias("of"), "course_id").unionByName(
        prerequisite_closure(courses).select(F.col("ancestor_id").alias("of"), "course_id")).distinct()
    exact = affected.join(enrollments.select("course_id", "student_id"), "course_id", "left").groupBy("of").agg(
        (F.count_distinct("course_id") - 1).alias("c"), F.count_distinct("student_id").alias("s"))
    got = course_cancellation_impact(courses, enrollments)
    both = got.join(exact, got["course_id"] == exact["of"])
    assert got.count() == both.count() == ids.count()
    assert both.filter("abs(n_courses - c) > 0.05 * c + 2 OR abs(n_students - s) > 0.05 * s + 2").count() == 0

"""Physical plan checks: no pairing of whole tables, no row-at-a-time Python, filters pushed."""

from __future__ import annotations

import pytest

from quadrangle.plans import attendance, audits, catalog, lending, reports, transit

READ_ONLY = [reports, attendance, catalog, transit, lending, audits]
RUNS = sorted((m.__name__.rsplit(".", 1)[1], n) for m in READ_ONLY for n in dir(m)
              if n.startswith("run_") and n != "run_assign_ids")
# The only job that runs Python inside tasks: a vectorized (Arrow) name normalizer.
ARROW_ALLOWED = {"run_duplicate_person_candidates"}
# Single-task windows run only over a distinct-value table whose size estimate was checked.
SINGLE_WINDOW_ALLOWED = {"run_course_leaderboard"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_course_filter_reaches_the_scan(spark, small):
    plan = _plan(reports.run_attendance_summary(spark, small))
    assert "PushedFilters: [IsNotNull(course_id), EqualTo(course_id,101.01)]" in plan
    assert "ReadSchema: struct<course_id:decimal(7,2),date:date,status:string>" in plan

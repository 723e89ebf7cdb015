"""Tables stored for the way they are joined and updated."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from quadrangle.operators.merge import update_written, write_by_key
from quadrangle.plans.ingest import flag_enrolled
from quadrangle.session import work_dir
from quadrangle.sources import catalog

COURSE, DAY = Decimal("1.00"), dt.date(2025, 9, 1)


def test_enrollment_check_shuffles_no_stored_table(spark):
    name, limit = "quadrangle_buckets_test", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    catalog.setup_campus_database(spark, name, work_dir(spark, "campus-db"), buckets=3)
    try:
        spark.conf.set(limit, "-1")
        for _ in range(2):  # a second append goes to the same buckets
            catalog.insert_rows(spark.createDataFrame([(f"s{i}", COURSE, Decimal(1)) for i in range(20)],
                                                      "student_id string, course_id decimal(7,2), score decimal(5,2)"),
                                name, "enrollments")
            catalog.insert_rows(spark.createDataFrame([(f"s{i}", COURSE, DAY, "P") for i in range(40)],
                                                      "student_id string, course_id decimal(7,2), date date, status string"),
                                name, "attendance")
        checked = flag_enrolled(spark.table(f"{name}.attendance"), spark.table(f"{name}.enrollments"))
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "Exchange" not in plan
        assert checked.count() == 80 and checked.filter("_enrolled").count() == 40
    finally:
        spark.conf.set(limit, before)
        catalog.teardown_campus_database(spark, name)


def test_update_rewrites_only_parts_that_change(spark, tmp_path):
    folder = str(tmp_path / "students")
    rows = [(f"s{i}", i / 10, "x") for i in range(200)] + [(None, 0.5, "y"), ("s7", 9.9, "again")]
    write_by_key(spark.createDataFrame(rows, "netid string, gpa double, note string"), folder, ["netid"], parts=8)

    def files():
        return set(glob.glob(f"{folder}/key_part=*/*.parquet"))

    old = files()
    winners = spark.createDataFrame([("s7", None)], "netid string, gpa double")
    part, = update_written(folder, winners, ["netid"], ["gpa"], parts=8)
    kept = {f for f in old if f"key_part={part}/" not in f}
    assert kept < old and files() & old == kept and len(files()) > len(kept)
    got = sorted(map(str, map(tuple, spark.read.parquet(folder).drop("key_part").collect())))
    assert got == sorted(str((n, None if n == "s7" else g, t)) for n, g, t in rows)
    assert update_written(folder, winners.limit(0), ["netid"], ["gpa"], parts=8) == []

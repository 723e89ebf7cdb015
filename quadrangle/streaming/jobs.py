"""Streaming ingest and running attendance counts.

Sources are folders of appended Parquet files read with ``readStream``.
Ingest streams apply the batch rules to each micro-batch in ``foreachBatch``
and write that batch's accepted and rejected rows to folders named by the
batch id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; the checkpoint records which files each batch
covered, so a restart neither loses nor repeats files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.rules import REASON
from quadrangle.plans.ingest import (check_attendance, check_loans, read_table)
from quadrangle.session import discard, work_dir
from quadrangle.sources.schemas import RAW

BatchCheck = Callable[[DataFrame, int], DataFrame]


def file_stream(spark: SparkSession, folder: str, table: str,
                files_per_batch: int | None = 1) -> DataFrame:
    """A stream over Parquet files appended to ``folder``, with the table's raw schema.

    ``files_per_batch=None`` takes all files that are there as one micro-batch, as streams need
    whose rows come in an order: Spark may read files of one delivery in any.
    """
    reader = spark.readStream.schema(RAW[table])
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(folder)


def write_outcomes(checked: DataFrame, out_root: str, batch_id: int) -> None:
    """Write one micro-batch: accepted rows and rejected rows, each under its batch id."""
    accepted = checked.filter(F.col(REASON).isNull()).drop(REASON)
    rejected = checked.filter(F.col(REASON).isNotNull())
    accepted.write.mode("overwrite").parquet(f"{out_root}/accepted/batch_id={batch_id}")
    rejected.write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}")


def write_checked_batch(checked: DataFrame, out_root: str, batch_id: int) -> None:
    """``write_outcomes`` of rows that are costly to check: they are checked once and staged."""
    spark, path = checked.sparkSession, work_dir(checked.sparkSession, "checked-batch")
    checked.write.parquet(path)
    write_outcomes(spark.read.schema(checked.schema).parquet(path), out_root, batch_id)
    discard(spark, path)


def run_ingest_stream(stream: DataFrame, check: BatchCheck, out_root: str,
                      checkpoint: str) -> StreamingQuery:
    """Validate every micro-batch with ``check`` and write it; runs until the source is drained."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_checked_batch(check(batch, batch_id), out_root, batch_id)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingest_output(spark: SparkSession, out_root: str, ddl: str) -> DataFrame:
    """Everything an ingest stream wrote: accepted rows (NULL reason) and rejected rows."""
    names = [f.strip().split(" ", 1)[0] for f in ddl.split(", ")]
    accepted = read_table(spark, f"{out_root}/accepted", f"{ddl}, batch_id bigint")
    rejected = read_table(spark, f"{out_root}/quarantine", f"{ddl}, {REASON} string, batch_id bigint")
    return (accepted.select(*names, F.lit(None).cast("string").alias(REASON))
            .unionByName(rejected.select(*names, REASON)))


def attendance_check(parents: Callable[[], dict[str, DataFrame]]) -> BatchCheck:
    """The attendance rules, with accepted enrollments re-read for every micro-batch."""
    def check(batch: DataFrame, batch_id: int) -> DataFrame:
        return check_attendance(batch, parents()["enrollments"])
    return check


def loan_check(users: Callable[[], DataFrame], as_of: dt.date) -> BatchCheck:
    """Loan stamping and rules; ``as_of`` is fixed for the run so a replay stamps the same dates."""
    def check(batch: DataFrame, batch_id: int) -> DataFrame:
        return check_loans(batch, users(), as_of)
    return check


def daily_counts_stream(stream: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Running present and absent counts per (course, day), late marks included.

    The aggregation state lives in the checkpoint. Each micro-batch writes all current
    counts, a row per course and day, in turn to one of two slots, so that readers always
    find a whole table (``current_daily_counts``) and older ones don't pile up.
    """
    marks = stream.filter(F.col("status").isin("P", "A"))
    counts = marks.groupBy("course_id", "date").agg(
        F.count(F.when(F.col("status") == "P", 1)).alias("present"),
        F.count(F.when(F.col("status") == "A", 1)).alias("absent"))

    def each(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_root}/counts/slot={batch_id % 2}"))

    query = (counts.writeStream.outputMode("complete").foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts as of the last micro-batch; NULL keys are ordinary groups."""
    slots = read_table(spark, f"{out_root}/counts",
                       "course_id decimal(7,2), date date, present bigint, absent bigint, "
                       "batch_id bigint")
    latest = slots.agg(F.max("batch_id")).first()[0]
    return slots.filter(F.col("batch_id") == F.lit(latest)).select("course_id", "date", "present", "absent")


def watermarked_absences_stream(feed: DataFrame, out_root: str, checkpoint: str,
                                lateness_days: int = 14) -> StreamingQuery:
    """Absent students per (course, day), from marks in the order in which they arrive.

    ``feed`` has a day of delivery, ``arrived_on``, which never falls from one micro-batch to the
    next. A mark counts if it arrives no more than ``lateness_days`` after its session, and not
    before it. That depends on the mark alone, and the watermark trails the latest session by as
    many days, so Spark drops no mark that counts, and the result is the same however the feed is
    cut into micro-batches. A student's repeated marks of one session count once; they are
    remembered until the watermark passes. A day is written once, when that happens.
    """
    late = F.date_diff("arrived_on", "date")
    marks = (feed.filter(late.between(0, lateness_days) & (F.upper("status") == "A"))
             .filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
             .select(F.lower("student_id").alias("student_id"), "course_id", F.col("date").cast("timestamp").alias("session"))
             .withWatermark("session", f"{lateness_days} days"))
    counts = (marks.dropDuplicates(["student_id", "course_id", "session"])
              .groupBy("course_id", F.window("session", "1 day").alias("day"))
              .agg(F.count(F.lit(1)).alias("absent"))
              .select("course_id", F.col("day.start").cast("date").alias("date"), "absent"))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", f"{out_root}/closed_days")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def closed_day_absences(spark: SparkSession, out_root: str) -> DataFrame:
    """Absent students per course of every day that is closed."""
    return read_table(spark, f"{out_root}/closed_days", "course_id decimal(7,2), date date, absent bigint")

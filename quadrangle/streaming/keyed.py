"""Streams that remember something for each key between micro-batches.

What is remembered lies in tables, of which every micro-batch writes its own part. A batch that is
replayed after a failure replaces that part, and the next one joins its rows with what is there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.rules import REASON, first_reason, flag_known, flag_repeated_keys
from quadrangle.plans.ingest import USER_COLUMNS, normalized_users, read_table, user_rules
from quadrangle.session import discard, work_dir
from quadrangle.streaming.jobs import run_ingest_stream, write_outcomes

#: Delivery day of the row that ends a feed.
END_OF_FEED = dt.date(9999, 12, 30)
#: Stands for the day of enrollments that are there before the feeds begin.
FROM_THE_START = dt.date(1000, 1, 1)


# --- people ----------------------------------------------------------------------------

def unique_people_stream(people: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """The users rules for arriving people, with every netid accepted once over all micro-batches.

    ``existing_key`` means accepted by an earlier micro-batch, ``duplicate_key`` that one
    micro-batch has several rows of that netid, of which none is accepted.
    """
    def check(batch: DataFrame, batch_id: int) -> DataFrame:
        accepted = read_table(batch.sparkSession, f"{out_root}/accepted", "netid string, batch_id bigint")
        rows = flag_repeated_keys(normalized_users(batch), "netid", "_dup")
        rows = flag_known(rows, "netid", accepted.filter(F.col("batch_id") < batch_id), "_exists")
        reason = first_reason([*user_rules(), ("existing_key", F.col("_exists")), ("duplicate_key", F.col("_dup"))])
        return rows.select(*USER_COLUMNS, reason.alias(REASON))

    return run_ingest_stream(people, check, out_root, checkpoint)


# --- attendance marks ahead of their enrollment -------------------------------------------

MARKS = "student_id string, course_id decimal(7,2), date date, status string, arrived_on date"
_PAIRS = "student_id string, course_id decimal(7,2), arrived_on date"


def end_feed(spark: SparkSession, folder: str, ddl: str) -> None:
    """Append the row that ends a feed: it releases all that still waits for the feed to go on."""
    row = spark.createDataFrame([(END_OF_FEED,)], "arrived_on date")
    columns = [f.strip().split(" ", 1) for f in ddl.split(", ")]
    row.select(*[F.col(c) if c == "arrived_on" else F.lit(None).cast(t).alias(c) for c, t in columns]
               ).write.mode("append").parquet(folder)


def marks_awaiting_enrollment_stream(marks: DataFrame, late_enrollments: DataFrame, enrollments: DataFrame,
                                     out_root: str, checkpoint: str, hold_days: int = 14) -> StreamingQuery:
    """Accept marks whose student is enrolled, or will be within ``hold_days``; quarantine the others.

    ``marks`` and ``late_enrollments`` are streams whose ``arrived_on`` never falls from one
    micro-batch to the next; ``enrollments`` is the table as it stands at the start. A mark of a pair
    (student, course) that isn't enrolled yet is held until its enrollment comes or the feed of
    enrollments has passed the end of its hold, so it doesn't matter which feed runs ahead. Every mark
    is written once, with ``waited_days`` from its arrival to the enrollment's (0 if that was earlier,
    NULL for rejected marks). NULL ids match nothing. ``end_feed`` on both feeds ends every hold.

    Late enrollments and the marks on hold are kept in the checkpoint's folder.
    """
    spark, pair = enrollments.sparkSession, ["student_id", "course_id"]
    columns = [f.split()[0] for f in MARKS.split(", ")]
    from_start = enrollments.select(*pair, F.lit(FROM_THE_START).alias("arrived_on"))

    def each(batch: DataFrame, batch_id: int) -> None:
        arrived, decided = work_dir(spark, "arrived"), work_dir(spark, "decided")
        batch.write.parquet(arrived)
        rows = spark.read.schema(batch.schema).parquet(arrived)
        (rows.filter(~F.col("is_mark")).select(*pair, "arrived_on")
         .write.mode("overwrite").parquet(f"{checkpoint}/enrolled/batch_id={batch_id}"))
        late = read_table(spark, f"{checkpoint}/enrolled", f"{_PAIRS}, batch_id bigint").drop("batch_id")
        # enrollments of all days before this one have come
        today = F.lit(late.agg(F.max("arrived_on")).first()[0]).cast("date")
        since = late.unionByName(from_start).dropna(subset=pair).groupBy(*pair).agg(F.min("arrived_on").alias("since"))
        waiting = rows.filter(F.col("is_mark") & (F.col("arrived_on") < F.lit(END_OF_FEED))).select(*columns)
        if batch_id:
            waiting = waiting.unionByName(spark.read.schema(MARKS).parquet(f"{checkpoint}/held/slot={(batch_id - 1) % 2}"))

        last_day = F.date_add("arrived_on", hold_days)
        in_time = F.coalesce(F.col("since") <= last_day, F.lit(False))
        over = (F.col("since").isNotNull() | F.col("student_id").isNull() | F.col("course_id").isNull()
                | F.coalesce(today > last_day, F.lit(False)))
        (waiting.join(since, pair, "left").select(
            *columns, F.when(~in_time, "not_enrolled").alias(REASON),
            F.when(in_time, F.greatest(F.date_diff("since", "arrived_on"), F.lit(0))).alias("waited_days"),
            (~in_time & ~over).alias("held")).write.parquet(decided))
        done = spark.read.schema(f"{MARKS}, {REASON} string, waited_days int, held boolean").parquet(decided)
        (done.filter("held").select(*columns).write.mode("overwrite")
         .parquet(f"{checkpoint}/held/slot={batch_id % 2}"))
        write_outcomes(done.filter("NOT held").drop("held"), out_root, batch_id)
        discard(spark, arrived)
        discard(spark, decided)

    events = marks.select(*columns, F.lit(True).alias("is_mark")).unionByName(
        late_enrollments.select(*pair, "arrived_on", F.lit(False).alias("is_mark")), allowMissingColumns=True)
    query = (events.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query

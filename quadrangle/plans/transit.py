"""Bus timetable jobs: departures from a route's first stop expanded over its stops.

An arrival is a (departure, stop) pair of the same route at ``start_secs +
offset_secs`` seconds, not wrapped at midnight. Route 1's departures grow with
the data while its stops do not, so the route join is skewed on the departure
side; adaptive execution splits skewed partitions, and when the stops side is
under the broadcast threshold the join is a broadcast hash join with no
shuffle at all.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.columns import clock_text
from quadrangle.plans.jobs import write_snapshot
from quadrangle.session import discard, work_dir
from quadrangle.sources.tables import read_raw

# Arrivals are concatenated in one-hour slices first, so the ordered
# concatenation of a busy stop is spread over many tasks.
SLICE_SECS = 3600


def arrivals(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Every departure paired with every stop of its route, with the arrival second."""
    legs = stops.select("stop_name", "offset_secs", F.col("route").alias("_route"))
    return (departures.join(legs, departures.route == F.col("_route"), "inner")
            .select("route", "stop_name", "start_secs", "offset_secs",
                    (F.col("start_secs") + F.col("offset_secs")).alias("arrival_secs")))


def bus_timetable(departures: DataFrame, stops: DataFrame, route=None) -> DataFrame:
    """Every stop name with all its arrival times, ascending, comma-separated.

    ``route=None`` pairs all routes (the timetable of the whole network); a
    route number keeps that route only.
    """
    if route is not None:
        departures = departures.filter(F.col("route") == F.lit(route))
        stops = stops.filter(F.col("route") == F.lit(route))
    # Buses that leave, and then arrive, in the same second are counted before their text is made.
    buses = departures.groupBy("route", "start_secs").agg(F.count(F.lit(1)).alias("_n"))
    legs = stops.select("stop_name", "offset_secs", "route").join(buses, "route")
    counts = (legs.groupBy("stop_name", (F.col("start_secs") + F.col("offset_secs")).alias("arrival_secs"))
              .agg(F.sum("_n").cast("int").alias("_n")))
    text = F.when(F.col("arrival_secs").isNotNull(), F.substring(
        F.repeat(F.concat(F.lit(","), clock_text("arrival_secs")), F.col("_n")), 2, 2**31 - 1))
    sliced = (counts.withColumn("_text", text)
              .groupBy("stop_name", F.floor(F.col("arrival_secs") / SLICE_SECS).alias("_slice")).agg(
                  F.expr("listagg(_text, ',') WITHIN GROUP (ORDER BY arrival_secs)").alias("_part")))
    return sliced.groupBy("stop_name").agg(
        F.expr("listagg(_part, ',') WITHIN GROUP (ORDER BY _slice)").alias("arrival_times"))


def run_bus_timetable(spark: SparkSession, root: str) -> DataFrame:
    return bus_timetable(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"))


def run_bus_timetable_for_route(spark: SparkSession, root: str) -> DataFrame:
    return bus_timetable(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"),
                         route=1)


_ARRIVALS_SQL = """
WITH a AS (SELECT d.route, s.stop_name, d.start_secs, s.offset_secs,
                  d.start_secs + s.offset_secs AS secs
           FROM departures d JOIN stops s ON d.route = s.route{where})
SELECT stop_name,
       string_agg(lpad(CAST(secs // 3600 AS VARCHAR), 2, '0') || ':' ||
                  lpad(CAST((secs % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
                  lpad(CAST(secs % 60 AS VARCHAR), 2, '0'), ',' ORDER BY secs) AS arrival_times
FROM a GROUP BY stop_name
"""
BUS_TIMETABLE_SQL = _ARRIVALS_SQL.format(where="")
BUS_TIMETABLE_FOR_ROUTE_SQL = _ARRIVALS_SQL.format(where=" WHERE d.route = 1")


def stop_arrival_counts(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Arrivals per stop name with first and last arrival and routes serving it."""
    buses = departures.filter(F.col("start_secs").isNotNull()).groupBy("route").agg(
        F.count(F.lit(1)).alias("_n"), F.min("start_secs").alias("_first"), F.max("start_secs").alias("_last"))
    legs = stops.filter(F.col("offset_secs").isNotNull()).join(buses, "route")
    return legs.groupBy("stop_name").agg(
        F.sum("_n").alias("n_arrivals"), F.min(F.col("_first") + F.col("offset_secs")).alias("first_secs"),
        F.max(F.col("_last") + F.col("offset_secs")).alias("last_secs"),
        F.count_distinct("route").alias("n_routes"))


STOP_ARRIVAL_COUNTS_SQL = """
SELECT s.stop_name, count(*) AS n_arrivals, min(d.start_secs + s.offset_secs) AS first_secs,
       max(d.start_secs + s.offset_secs) AS last_secs, count(DISTINCT d.route) AS n_routes
FROM departures d JOIN stops s ON d.route = s.route
WHERE d.start_secs + s.offset_secs IS NOT NULL
GROUP BY s.stop_name
"""


def run_stop_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    return stop_arrival_counts(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"))


def late_night_arrivals(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Every arrival at or after midnight following its departure day."""
    return (arrivals(departures, stops).filter(F.col("arrival_secs") >= 86400)
            .select("route", "stop_name", "start_secs", "offset_secs",
                    clock_text("arrival_secs").alias("arrival")))


LATE_NIGHT_ARRIVALS_SQL = """
SELECT d.route, s.stop_name, d.start_secs, s.offset_secs,
       lpad(CAST((d.start_secs + s.offset_secs) // 3600 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(((d.start_secs + s.offset_secs) % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((d.start_secs + s.offset_secs) % 60 AS VARCHAR), 2, '0') AS arrival
FROM departures d JOIN stops s ON d.route = s.route
WHERE d.start_secs + s.offset_secs >= 86400
"""


def run_late_night_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_night_arrivals(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"))


def route_trip_length(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route: stops, trip length, departures and first and last departure."""
    s = stops.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_stops"),
        (F.max("offset_secs") - F.min("offset_secs")).alias("trip_secs"))
    d = departures.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_departures"), F.min("start_secs").alias("first_departure"),
        F.max("start_secs").alias("last_departure"))
    return (s.join(d, "route", "full_outer")
            .select("route", F.coalesce("n_stops", F.lit(0)).alias("n_stops"), "trip_secs",
                    F.coalesce("n_departures", F.lit(0)).alias("n_departures"),
                    "first_departure", "last_departure"))


ROUTE_TRIP_LENGTH_SQL = """
WITH s AS (SELECT route, count(*) AS n_stops, max(offset_secs) - min(offset_secs) AS trip_secs
           FROM stops GROUP BY route),
d AS (SELECT route, count(*) AS n_departures, min(start_secs) AS first_departure,
             max(start_secs) AS last_departure FROM departures GROUP BY route)
SELECT coalesce(s.route, d.route) AS route, coalesce(n_stops, 0) AS n_stops, trip_secs,
       coalesce(n_departures, 0) AS n_departures, first_departure, last_departure
FROM s FULL OUTER JOIN d ON s.route = d.route
"""


def run_route_trip_length(spark: SparkSession, root: str) -> DataFrame:
    return route_trip_length(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"))


def earliest_bus_arrivals(departures: DataFrame, stops: DataFrame, from_stop: str = "North Quad",
                          ready_secs: int = 6 * 3600) -> DataFrame:
    """The earliest second at which a rider can be at each stop, with any number of changes.

    The rider is at ``from_stop`` at ``ready_secs``. A bus can be boarded at any of its calls from
    the rider's arrival there on, and left at that call or a later one; a change takes no time.
    Stops are the same when their names are exactly equal. Each round adds one more bus to the
    trips known so far, until no arrival gets earlier. Stops out of reach have no row.
    """
    spark = departures.sparkSession
    folder = work_dir(spark, "bus-search")
    (departures.dropna(subset=["start_secs"]).select("route", "start_secs").distinct()
     .write.parquet(f"{folder}/buses"))
    (stops.dropna(subset=["stop_name", "offset_secs"]).select("route", "stop_name", "offset_secs").distinct()
     .write.parquet(f"{folder}/calls"))
    buses, calls = (spark.read.parquet(f"{folder}/{name}") for name in ("buses", "calls"))
    none = F.lit(None).cast("int")
    # Both windows include the rows that tie with the current one.
    next_bus = Window.partitionBy("route").orderBy(F.desc("secs"))
    boarded_before = Window.partitionBy("route").orderBy("offset_secs")
    known = spark.createDataFrame([(from_stop, ready_secs)], "stop_name string, arrival_secs int")
    seen = None
    for round_no in itertools.count():
        known.write.parquet(f"{folder}/round-{round_no}")
        known = spark.read.parquet(f"{folder}/round-{round_no}")
        now = known.agg(F.count(F.lit(1)), F.sum("arrival_secs")).first()
        if now == seen:
            break
        seen = now
        # A bus can be caught at a stop if it left its first stop at ``secs`` or later.
        waiting = calls.join(known, "stop_name").select(
            "route", "offset_secs", (F.col("arrival_secs") - F.col("offset_secs")).alias("secs"), none.alias("bus"))
        day = waiting.unionByName(buses.select("route", none.alias("offset_secs"), F.col("start_secs").alias("secs"),
                                               F.col("start_secs").alias("bus")))
        caught = (day.withColumn("bus", F.min("bus").over(next_bus)).dropna(subset=["offset_secs", "bus"])
                  .groupBy("route", "offset_secs").agg(F.min("bus").alias("bus")))
        rides = (calls.join(caught, ["route", "offset_secs"], "left")
                 .withColumn("bus", F.min("bus").over(boarded_before)).dropna(subset=["bus"])
                 .select("stop_name", (F.col("bus") + F.col("offset_secs")).alias("arrival_secs")))
        known = known.unionByName(rides).groupBy("stop_name").agg(F.min("arrival_secs").alias("arrival_secs"))
    result = write_snapshot(known, "earliest-arrivals")
    discard(spark, folder)
    return result


def run_earliest_bus_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return earliest_bus_arrivals(read_raw(spark, root, "departures"), read_raw(spark, root, "stops"))

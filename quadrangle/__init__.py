"""quadrangle: campus records analytics on Spark.

Validated batch and streaming ingest, keyed updates, timetable expansion and
ranking, attendance, staffing and billing reports, written with the built-in
DataFrame, Spark SQL and Structured Streaming APIs so that every job runs as a
distributed Spark plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

"""The campus functions as session SQL functions.

``full_name``, ``attendance_pct`` and ``user_category`` are SQL-bodied
temporary functions, so Spark inlines them into the plan: the category lookup
is a correlated scalar subquery that the optimizer rewrites into an
aggregate and a join, not a lookup per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUNCTION_NAMES = ("full_name", "attendance_pct", "user_category")


def register(spark: SparkSession, users: DataFrame, users_view: str = "campus_users") -> None:
    """Register the three functions; ``user_category`` reads ``users`` through a temp view."""
    users.createOrReplaceTempView(users_view)
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION full_name(first STRING, last STRING)
                 RETURNS STRING RETURN concat(first, ' ', last)""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION attendance_pct(present BIGINT, absent BIGINT)
                 RETURNS DECIMAL(5,2)
                 RETURN CAST(CASE WHEN present + absent <> 0 THEN
                   round(CAST(present AS DECIMAL(20,0)) * 100
                         / CAST(present + absent AS DECIMAL(20,0)), 2) END AS DECIMAL(5,2))""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION user_category(id STRING)
                 RETURNS STRING
                 RETURN (SELECT CASE WHEN min(u.category) = max(u.category)
                                      AND count(u.category) = count(1)
                                     THEN min(u.category) END
                         FROM {users_view} u WHERE u.netid = id)""")


def unregister(spark: SparkSession, users_view: str = "campus_users") -> None:
    for name in FUNCTION_NAMES:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.catalog.dropTempView(users_view)

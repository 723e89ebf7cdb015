"""The campus namespace: create it with every table declared, or drop it.

Tables are catalog tables ``USING parquet`` with explicit schemas, stored under
the namespace's location, which callers place in a shared folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.rules import apply_defaults
from quadrangle.sources.schemas import BUCKETED, STORED, drop_order


def declared_defaults() -> dict[str, dict]:
    """Declared column defaults: pay grades default to salary 0, checkouts to the load time."""
    return {"levels": {"salary": 0},
            "asset_uses": {"out_time": F.date_trunc("second", F.current_timestamp())}}


def fields(table: str) -> list[tuple[str, str]]:
    return [tuple(f.strip().split(" ", 1)) for f in STORED[table].split(", ")]

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def table_counts(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """One row per table: its lower-case name and its row count, read back."""
    parts = [spark.table(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t.lower()).alias("table_name"), "n_rows") for t in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def setup_campus_database(spark: SparkSession, namespace: str, location: str,
                          buckets: int | None = None) -> DataFrame:
    """Drop the namespace with everything in it, recreate it, select it, declare every table.

    Declaring uses ``CREATE TABLE IF NOT EXISTS``, so running it twice gives the
    same tables. Enrollments and attendance are stored in ``buckets`` by student, as many as the
    session has shuffle partitions unless given. Returns each declared table with its row count (0).
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ns = _checked(namespace)
    spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(ns)
    for table, ddl in STORED.items():
        stored = f"CLUSTERED BY ({BUCKETED[table]}) INTO {buckets} BUCKETS" if table in BUCKETED else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{table} ({ddl}) USING parquet {stored}")
    return table_counts(spark, ns, list(STORED))


def teardown_campus_database(spark: SparkSession, namespace: str) -> list[str]:
    """Drop every campus table, children before parents, then the namespace.

    Missing tables are skipped. Returns the tables that existed at the start.
    """
    ns = _checked(namespace)
    if not spark.catalog.databaseExists(ns):
        return []
    existed = [t for t in drop_order() if spark.catalog.tableExists(f"{ns}.{t}")]
    for table in existed:
        spark.sql(f"DROP TABLE IF EXISTS {ns}.{table}")
    if spark.catalog.currentDatabase() == ns:
        spark.catalog.setCurrentDatabase("default")
    spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")
    return existed


def insert_rows(rows: DataFrame, namespace: str, table: str, by_name: bool = True) -> None:
    """Append rows to a declared campus table.

    By name (the default), columns are matched by name, columns the rows omit
    take their declared default or NULL, and explicit NULLs stay. By position,
    the rows must have the table's columns in declared order.
    """
    target = f"{_checked(namespace)}.{_checked(table)}"
    if by_name:
        rows = apply_defaults(rows, fields(table), declared_defaults().get(table, {}))
    if table in BUCKETED:
        # one task per bucket, so that it gets one file per append
        n = next(r["data_type"] for r in rows.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
                 if r["col_name"] == "Num Buckets")
        rows = rows.repartition(int(n), BUCKETED[table])
    rows.write.insertInto(target)

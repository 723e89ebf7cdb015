"""A second try for quarantined rows, once what they lacked has arrived or can be mended.

Tables are taken parents first, so a recovered person frees that person's student record, which
frees its enrollments, which free their attendance marks. One pass therefore recovers all that
can be recovered.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.rules import REASON, flag_repeated_keys
from quadrangle.plans.ingest import (CHECKED_COLUMNS, LOAD_ORDER, MIN_PASSWORD_BYTES, CampusLoad, RawTables,
                                     check_table, load_campus, new_load, path_exists, stored_columns)
from quadrangle.session import staged
from quadrangle.sources.appends import all_or_none
from quadrangle.sources.schemas import PRIMARY_KEYS
from quadrangle.sources.tables import read_raw

# Reasons that other rows can remove. Ids that are too long may only be padded with spaces.
RETRIED = ["duplicate_key", "missing_parent", "not_enrolled"]
PADDED_IDS = {"enrollments": "student_id", "attendance": "student_id", "loans": "borrower_id"}
COUNTS = "table_name string, n_quarantined bigint, n_merged bigint, n_recovered bigint, n_left bigint"


def checked_again(spark: SparkSession, raw_tables: RawTables, run: CampusLoad, table: str,
                  quarantined: DataFrame) -> DataFrame:
    """The quarantined rows that are left after merging repeats, with the reason each has now (NULL: none).

    Rows with ``duplicate_key`` that are equal in all columns become one. A key that several
    quarantined rows still share stays as it is: nothing says which of them is right.
    """
    duplicate = F.col(REASON) == "duplicate_key"
    rows = quarantined.filter(duplicate).distinct().unionByName(quarantined.filter(~duplicate))
    again = F.col(REASON).isin(RETRIED)
    if table in PRIMARY_KEYS:
        rows, again = flag_repeated_keys(rows, PRIMARY_KEYS[table], "_shared"), again & ~F.col("_shared")
    if table in PADDED_IDS:
        name, padded = PADDED_IDS[table], F.col(REASON) == "too_long"
        rows = rows.withColumn(name, F.when(padded, F.trim(name)).otherwise(F.col(name)))
        again = again | padded

    def raw(name: str) -> DataFrame:
        if name != table:
            return raw_tables(name) if callable(raw_tables) else read_raw(spark, raw_tables, name)
        tried = rows.filter(again).select(*[c for c in quarantined.columns if c != REASON])
        # passwords are not kept; those of rows to be tried were long enough
        return tried.withColumn("password", F.lit("*" * MIN_PASSWORD_BYTES)) if name == "users" else tried

    checked = check_table(spark, raw, run, table)
    return checked.unionByName(rows.filter(~again).select(*quarantined.columns))


def replace_quarantine(left: DataFrame, run: CampusLoad, table: str, folder: str, n_left: int) -> None:
    """Put ``left`` in place of the quarantine in ``folder``, whose old rows go once all new ones are written."""
    if not n_left:  # a partition that gets no rows would keep its old ones
        left.write.mode("overwrite").parquet(folder)
        return
    place = {"outcome": "rejected"} | ({} if run.batch_id is None else {"batch": run.batch_id})
    (left.withColumns({name: F.lit(value) for name, value in place.items()})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*place)
     .parquet(run.table_root(table)))


def retry_quarantined_rows(spark: SparkSession, raw_tables: RawTables, run: CampusLoad) -> DataFrame:
    """Check the quarantined rows of ``run`` again and move those that now pass to the loaded tables.

    ``raw_tables`` gives the departments and levels that appointments refer to. Recovered rows are
    appended, then the quarantine is replaced by what is left; if that fails, the append is undone,
    so a row is never in both. Returns for each table how many rows were quarantined
    (``n_quarantined``), merged as repeats, recovered, and left. Another retry recovers nothing
    unless new parents have been loaded.
    """
    live, counts = replace(run, batch_id=None), []
    batch = "" if run.batch_id is None else f"/batch={run.batch_id}"
    for table in LOAD_ORDER:
        if table == "bus":
            continue
        folder, target = run.quarantine(table) + batch, run.target(table) + batch
        if not path_exists(spark, folder):
            counts.append((table, 0, 0, 0, 0))
            continue
        quarantined = spark.read.schema(f"{CHECKED_COLUMNS[table]}, {REASON} string").parquet(folder)
        rows = staged(checked_again(spark, raw_tables, live, table, quarantined), f"retried-{table}")
        n_before = quarantined.count()
        n, n_left = rows.agg(F.count(F.lit(1)), F.count(REASON)).first()
        if n_left < n_before:
            with all_or_none(spark, [target]):
                stored_columns(rows.filter(F.col(REASON).isNull()), table).write.mode("append").parquet(target)
                replace_quarantine(rows.filter(F.col(REASON).isNotNull()), run, table, folder, n_left)
        counts.append((table, n_before, n_before - n, n - n_left, n_left))
    return spark.createDataFrame(counts, COUNTS)


def run_retry_quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load all tables into a fresh folder and retry what the load quarantined."""
    run = load_campus(spark, root, new_load(spark))
    return retry_quarantined_rows(spark, root, run)

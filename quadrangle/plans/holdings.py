"""Validated loads of what the campus owns and keeps lists of.

Rooms, checkouts, addresses, books, assets and advisor links have few rules, so they are stated as
a table and checked by one function.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.rules import (REASON, any_null, apply_defaults, first_reason, flag_known, flag_repeated_keys,
                                        orphan, too_long)
from quadrangle.plans.ingest import CampusLoad, load
from quadrangle.sources.catalog import declared_defaults, fields, insert_rows
from quadrangle.sources.schemas import STORED

REASONS = ["too_long", "null_required", "null_key", "duplicate_key", "missing_parent"]


@dataclass
class Rules:
    """Longest texts in characters, required columns, the key, and columns that refer to people."""

    limits: dict[str, int]
    required: list[str] = field(default_factory=list)
    key: str | None = None
    links: list[str] = field(default_factory=list)


HOLDINGS = {
    "addresses": Rules({"address_1": 30, "address_2": 30, "county": 30, "city": 30, "state": 20, "country": 30},
                       required=["address_1"], key="address_id"),
    "rooms": Rules({"building_name": 10}, key="room_id"),
    "books": Rules({"title": 30, "author": 30, "section": 30}, key="book_id"),
    "assets": Rules({"asset": 30, "manufacturer": 30, "vendor": 30}),
    "asset_uses": Rules({"owner_id": 7}),
    "advisors": Rules({"student_id": 7, "faculty_id": 7}, links=["student_id", "faculty_id"]),
}


def check_holdings(batch: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The batch as ``table`` stores it, with the first rule that each row breaks.

    Columns that the batch omits take their declared default or NULL. ``parents`` has the known
    ids (first column) for each column that refers to people; NULL passes.
    """
    rules = HOLDINGS[table]
    rows = apply_defaults(batch, fields(table), declared_defaults().get(table, {}))
    names, none = rows.columns, F.lit(False)
    if rules.key:
        rows = flag_repeated_keys(rows, rules.key, "_dup")
    unknown = none
    for link in rules.links:
        rows = flag_known(rows, link, parents[link], f"_{link}")
        unknown = unknown | orphan(link, f"_{link}")
    found = [too_long(rules.limits), any_null(rules.required), F.col(rules.key).isNull() if rules.key else none,
             F.col("_dup") if rules.key else none, unknown]
    return rows.select(*names, first_reason(list(zip(REASONS, found))).alias(REASON))


def load_holdings(spark: SparkSession, batches: dict[str, DataFrame], parents: dict[str, DataFrame],
                  references: dict[str, DataFrame], namespace: str, run: CampusLoad) -> DataFrame:
    """Check the batches and append what passes to the catalog tables of ``namespace``.

    Rejected rows stay in the quarantine of ``run`` with their reasons; if it loads all or nothing, a
    table with any such row raises ``IngestError`` and gets none. ``references`` has rows whose first
    column names a key of a table. Returns for each table ``n_read``, the rows rejected for each
    reason, ``n_loaded``, and ``n_dangling``: how many of its references lead to no loaded row.
    """
    counts = []
    for table, batch in batches.items():
        stats = load(check_holdings(batch, table, parents), table, run.table_root(table), run.on_error, run.batch_id)
        insert_rows(run.table(spark, table), namespace, table)
        rejected = run.rejected(spark, table, f"{STORED[table]}, {REASON} string").groupBy(REASON).count()
        reasons = {r[REASON]: r["count"] for r in rejected.collect()}
        dangling = None
        if table in references:
            known = flag_known(references[table], references[table].columns[0],
                               spark.table(f"{namespace}.{table}").select(HOLDINGS[table].key), "_known")
            dangling = known.filter(orphan(references[table].columns[0], "_known")).count()
        counts.append((table, stats["n_read"], *[reasons.get(r, 0) for r in REASONS],
                       stats["n_read"] - stats["n_rejected"], dangling))
    return spark.createDataFrame(counts, "table_name string, n_read bigint, " + ", ".join(
        f"{r} bigint" for r in REASONS) + ", n_loaded bigint, n_dangling bigint")

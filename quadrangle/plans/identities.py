"""Person ids that are wrong or doubled: what was meant, and how to mend it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.plans.audits import named_people
from quadrangle.session import discard, staged, work_dir
from quadrangle.sources.schemas import PERSON_REFERENCES
from quadrangle.sources.tables import read_raw


def reference_counts(tables: Callable[[str], DataFrame], normalize: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """``id`` and ``n_uses``: how often each non-null person id stands in the tables that refer to people."""
    parts = [tables(table).select(normalize(F.col(column)).alias("id")).filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.count(F.lit(1)).alias("n")) for table, column in PERSON_REFERENCES]
    return reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.sum("n").alias("n_uses"))


def _with_one_less(ids: DataFrame) -> DataFrame:
    """``id`` beside itself and each string that is left when one of its characters is removed."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("id"), F.lit(1))),
                          lambda i: F.concat(F.substring("id", F.lit(1), i - 1), F.substr("id", i + 1)))
    return ids.select("id", F.explode(F.array_distinct(F.concat(F.array("id"), shorter))).alias("rest"))


def one_error_apart(a: str, b: str) -> Column:
    """One character inserted, missing or replaced, or two neighbours swapped."""
    swapped = F.expr(f"""exists(sequence(1, greatest(char_length({a}) - 1, 1)), i ->
        concat(substring({a}, 1, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})""")
    return (F.levenshtein(a, b) == 1) | ((F.char_length(a) == F.char_length(b)) & (F.col(a) != F.col(b)) & swapped)


def mistyped_person_ids(users: DataFrame, tables: Callable[[str], DataFrame]) -> DataFrame:
    """Ids that name nobody, with the people whose id is one typing error away.

    Strings that far apart have a string in common among themselves and what is left of each
    without one character. Joining on that finds all candidates without comparing all ids. Ids are
    compared in lower case. An id without a candidate has one row with NULL; ``n_uses`` is how
    often it stands in all tables.
    """
    people = users.select(F.lower("netid").alias("id")).filter(F.col("id").isNotNull()).distinct()
    orphans = reference_counts(tables, F.lower).join(people, "id", "left_anti")
    near = (_with_one_less(orphans).withColumnRenamed("id", "orphan_id")
            .join(_with_one_less(people).withColumnRenamed("id", "candidate_id"), "rest")
            .filter(one_error_apart("orphan_id", "candidate_id")).select("orphan_id", "candidate_id").distinct())
    return (orphans.withColumnRenamed("id", "orphan_id").join(near, "orphan_id", "left")
            .select("orphan_id", "candidate_id", "n_uses"))


def run_mistyped_person_ids(spark: SparkSession, root: str) -> DataFrame:
    return mistyped_person_ids(read_raw(spark, root, "users"), lambda name: read_raw(spark, root, name))


_REFERENCES_SQL = " UNION ALL ".join(f"SELECT {column} AS id FROM {table}" for table, column in PERSON_REFERENCES)

MISTYPED_PERSON_IDS_SQL = f"""
WITH p AS (SELECT DISTINCT lower(netid) AS id FROM users WHERE netid IS NOT NULL),
o AS (SELECT lower(id) AS id, count(*) AS n_uses FROM ({_REFERENCES_SQL}) r
      WHERE id IS NOT NULL AND lower(id) NOT IN (SELECT id FROM p) GROUP BY lower(id))
SELECT o.id AS orphan_id, p.id AS candidate_id, o.n_uses
FROM o LEFT JOIN p ON damerau_levenshtein(o.id, p.id) = 1
"""


def person_of_netids(users: DataFrame) -> DataFrame:
    """``netid`` and ``person`` (the smallest netid of the same person) for people with several netids.

    Netids with equal names and birth dates are one person, and so are those linked through others. Each
    round hands the smallest netid from names to netids, so a group is never paired with itself; the
    rounds end when nothing changes, after as many as the longest chain of links has.
    """
    spark, key = users.sparkSession, ["first_name", "last_name", "dob"]
    people = named_people(users)
    shared = people.groupBy(*key).count().filter("count > 1").drop("count")
    path, old = work_dir(spark, "people"), None
    links = people.join(shared, key).select(*key, "netid", F.col("netid").alias("person"), F.lit(True).alias("moved"))
    while True:
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        if old:
            discard(spark, old)
        if not links.filter("moved").limit(1).count():
            return links.select("netid", "person").distinct()
        of_name = links.groupBy(*key).agg(F.min("person").alias("least"))
        of_netid = links.join(of_name, key).groupBy("netid").agg(F.min("least").alias("least"))
        links = links.join(of_netid, "netid").select(*key, "netid", F.col("least").alias("person"),
                                                     (F.col("least") < F.col("person")).alias("moved"))
        old, path = path, work_dir(spark, "people")


def netids_given_up(users: DataFrame, tables: Callable[[str], DataFrame]) -> DataFrame:
    """``netid``, ``kept_netid`` and ``n_moved`` for every netid whose person keeps another.

    A person keeps the netid that most rows refer to, the smallest one among equals; ``n_moved`` is
    how many rows refer to the one given up.
    """
    counted = (person_of_netids(users).join(reference_counts(tables).withColumnRenamed("id", "netid"), "netid", "left")
               .select("netid", "person", F.coalesce("n_uses", F.lit(0)).cast("bigint").alias("n_moved")))
    kept = counted.groupBy("person").agg(F.min(F.struct((-F.col("n_moved")).alias("n"), "netid"))["netid"].alias("kept_netid"))
    return counted.join(kept, "person").filter("netid <> kept_netid").select("netid", "kept_netid", "n_moved")


def merge_duplicate_people(users: DataFrame, tables: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Write ``users`` without the netids given up, and all tables that name people with the netids kept.

    Tables go to ``folder`` under their names; they keep all their rows. Returns ``netids_given_up``.
    """
    given_up = staged(netids_given_up(users, tables), "netids-given-up")
    users.join(given_up.select("netid"), "netid", "left_anti").select(users.columns).write.parquet(f"{folder}/users.parquet")
    renamed = given_up.select(F.col("netid").alias("_old"), "kept_netid")
    for table, column in PERSON_REFERENCES:
        rows = tables(table)
        (rows.join(renamed, F.col(column) == F.col("_old"), "left")
         .select(*[F.coalesce("kept_netid", c).alias(c) if c == column else F.col(c) for c in rows.columns])
         .write.parquet(f"{folder}/{table}.parquet"))
    return given_up


def run_merge_duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_people(read_raw(spark, root, "users"), lambda name: read_raw(spark, root, name),
                                  work_dir(spark, "merged-people"))

"""Data-quality audits and the standalone validation rules.

Audits pre-aggregate by key before any join, so their shuffles carry one row
per distinct key rather than one per input row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from quadrangle.operators.ids import assign_ids
from quadrangle.operators.rules import REASON, first_reason
from quadrangle.plans.ingest import (EMAIL_DOMAIN, MIN_PASSWORD_BYTES, USER_COLUMNS,
                                     email_lacks_domain, flag_enrolled, password_too_short)
from quadrangle.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from quadrangle.sources.tables import read_raw


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_profile(df: DataFrame, key: str, table: str) -> DataFrame:
    """Rows, NULL keys, rows on a repeated key and repeated keys of one table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.col(key).isNotNull() & (F.col("_n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("duplicate_rows"),
        F.count(F.when(repeated, F.lit(1))).cast("bigint").alias("duplicate_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def primary_key_audit(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Per table with a declared key: NULL keys and rows sharing their key."""
    return _union([key_profile(tables[name], key, name) for name, key in keys.items()])


def run_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_audit({t: read_raw(spark, root, t) for t in PRIMARY_KEYS})


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys
FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})"""
    for t, k in PRIMARY_KEYS.items())


def link_profile(child: DataFrame, col: str, parent: DataFrame, key: str,
                 label: tuple[str, str]) -> DataFrame:
    """Checked values and orphans of one child column against one parent key."""
    values = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    known = parent.select(F.col(key).alias("_k")).distinct().withColumn("_found", F.lit(True))
    flagged = values.join(known, F.col("_v") == F.col("_k"), "left")
    lost = F.col("_found").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphans"),
        F.count(F.when(lost, F.lit(1))).cast("bigint").alias("n_orphan_values"),
    ).select(F.lit(label[0]).alias("child"), F.lit(label[1]).alias("parent"), "*")


def foreign_key_audit(tables: dict[str, DataFrame], links=FOREIGN_KEYS) -> DataFrame:
    """Orphan references for every declared link; NULL child values pass."""
    return _union([link_profile(tables[c], cc, tables[p], pc, (f"{c}.{cc}", f"{p}.{pc}"))
                   for c, cc, p, pc in links])


def run_foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    names = {t for link in FOREIGN_KEYS for t in (link[0], link[2])}
    return foreign_key_audit({t: read_raw(spark, root, t) for t in names})


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS n_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = x.v)) AS n_orphans,
       count(DISTINCT v) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = x.v))
         AS n_orphan_values
FROM (SELECT {cc} AS v FROM {c} WHERE {cc} IS NOT NULL) x"""
    for c, cc, p, pc in FOREIGN_KEYS)


def validate_users(users: DataFrame, domain: str = EMAIL_DOMAIN,
                   min_bytes: int = MIN_PASSWORD_BYTES) -> DataFrame:
    """Flag an e-mail lacking the domain (case and accents ignored), else a short password.

    The password itself is dropped from the output.
    """
    reason = first_reason([
        ("bad_email_domain", email_lacks_domain("email", domain, accents=True)),
        ("short_password", password_too_short("password", min_bytes)),
    ])
    return users.select(*USER_COLUMNS, reason.alias(REASON))


VALIDATE_USERS_SQL = """
SELECT netid, first_name, last_name, email, address_id, phone, dob, category,
  CASE WHEN email IS NOT NULL AND NOT contains(lower(strip_accents(email)), '@email.com')
         THEN 'bad_email_domain'
       WHEN password IS NOT NULL AND octet_length(encode(password)) < 6 THEN 'short_password'
  END AS reject_reason
FROM users
"""


def run_validate_users(spark: SparkSession, root: str) -> DataFrame:
    return validate_users(read_raw(spark, root, "users"))


def validate_attendance(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Flag marks whose exact (student, course) pair is not enrolled."""
    rows = flag_enrolled(attendance, enrollments)
    return rows.select(*attendance.columns,
                       first_reason([("not_enrolled", ~F.col("_enrolled"))]).alias(REASON))


VALIDATE_ATTENDANCE_SQL = """
SELECT a.*, CASE WHEN NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = a.student_id
                                  AND e.course_id = a.course_id) THEN 'not_enrolled' END
       AS reject_reason
FROM attendance a
"""


def run_validate_attendance(spark: SparkSession, root: str) -> DataFrame:
    return validate_attendance(read_raw(spark, root, "attendance"),
                               read_raw(spark, root, "enrollments"))


@pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, inner white space collapsed to one space, case-folded."""
    return names.map(lambda s: None if s is None else
                     " ".join(unicodedata.normalize("NFC", s).split()).casefold())


def named_people(users: DataFrame) -> DataFrame:
    """Distinct netids with normalized first and last name and birth date; rows that lack one are left out."""
    return (users.filter(F.col("netid").isNotNull() & F.col("first_name").isNotNull()
                         & F.col("last_name").isNotNull() & F.col("dob").isNotNull())
            .select("netid", normalize_name("first_name").alias("first_name"),
                    normalize_name("last_name").alias("last_name"), "dob")
            .distinct())


def duplicate_person_candidates(users: DataFrame) -> DataFrame:
    """Pairs of distinct netids with equal normalized names and equal birth dates.

    People are reduced to distinct (name, dob, netid) first; the pairing is an
    equi-join on (first, last, dob), so only people sharing all three meet.
    """
    people = named_people(users)
    a = people.alias("a")
    b = people.alias("b")
    same = ((F.col("a.first_name") == F.col("b.first_name"))
            & (F.col("a.last_name") == F.col("b.last_name")) & (F.col("a.dob") == F.col("b.dob"))
            & (F.col("a.netid") < F.col("b.netid")))
    return a.join(b, same, "inner").select(
        F.col("a.netid").alias("netid_a"), F.col("b.netid").alias("netid_b"),
        F.col("a.first_name").alias("first_name"), F.col("a.last_name").alias("last_name"),
        F.col("a.dob").alias("dob"))


DUPLICATE_PERSON_CANDIDATES_SQL = """
WITH p AS (
  SELECT DISTINCT netid,
    lower(trim(regexp_replace(nfc_normalize(first_name), '\\s+', ' ', 'g'))) AS first_name,
    lower(trim(regexp_replace(nfc_normalize(last_name), '\\s+', ' ', 'g'))) AS last_name, dob
  FROM users
  WHERE netid IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND dob IS NOT NULL)
SELECT a.netid AS netid_a, b.netid AS netid_b, a.first_name, a.last_name, a.dob
FROM p a JOIN p b ON a.first_name = b.first_name AND a.last_name = b.last_name
  AND a.dob = b.dob AND a.netid < b.netid
"""


def run_duplicate_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_person_candidates(read_raw(spark, root, "users"))


def run_assign_ids(spark: SparkSession, root: str) -> DataFrame:
    students = read_raw(spark, root, "students")
    existing = spark.createDataFrame([], "id bigint")
    return assign_ids(students, "id", existing)


DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([0-9]{1,3}):([0-5][0-9]):([0-5][0-9])\z"
MAX_CLOCK_SECS = 838 * 3600 + 59 * 60 + 59


def coerce_temporal(texts: DataFrame, kind: str = "kind", text: str = "text") -> DataFrame:
    """Typed dates and clock times from text; text naming no real date or time is rejected.

    Dates must be ``YYYY-MM-DD`` of a real calendar day; times ``H:MM:SS`` with 1 to
    3 hour digits, minutes and seconds under 60, at most 838:59:59 (hours not wrapped).
    """
    is_date, is_time = F.col(kind) == "date", F.col(kind) == "time"
    parsed_date = F.when(F.col(text).rlike(DATE_PATTERN), F.try_to_date(F.col(text), "yyyy-MM-dd"))
    secs = F.when(
        F.col(text).rlike(TIME_PATTERN),
        F.regexp_extract(F.col(text), TIME_PATTERN, 1).cast("int") * 3600
        + F.regexp_extract(F.col(text), TIME_PATTERN, 2).cast("int") * 60
        + F.regexp_extract(F.col(text), TIME_PATTERN, 3).cast("int"))
    secs = F.when(secs <= MAX_CLOCK_SECS, secs)
    out = texts.select(kind, text, F.when(is_date, parsed_date).alias("date_value"),
                       F.when(is_time, secs).alias("secs"))
    reason = (F.when(is_date & F.col("date_value").isNull(), F.lit("bad_date"))
              .when(is_time & F.col("secs").isNull(), F.lit("bad_time")))
    return out.withColumn(REASON, reason)

"""Library lending: loan stamping by borrower category and borrowing reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.operators.intervals import overlapping_pairs
from quadrangle.sources.tables import read_raw

# Loan period in days by borrower category; any other category, an unknown
# borrower and a NULL borrower get the default period.
LOAN_DAYS = {"S": 7, "A": 10}
DEFAULT_LOAN_DAYS = 5
CHECK_DATE = dt.date(2024, 2, 25)


def user_categories(users: DataFrame) -> DataFrame:
    """One row per netid: its upper-cased category, NULL when its rows disagree.

    A NULL category counts as a value of its own, so rows (S, NULL) disagree.
    """
    cat = F.upper("category")
    return users.filter(F.col("netid").isNotNull()).groupBy("netid").agg(
        F.when((F.min(cat) == F.max(cat)) & (F.count(cat) == F.count(F.lit(1))),
               F.min(cat)).alias("category"))


def loan_days(category: F.Column) -> F.Column:
    expr = F.lit(DEFAULT_LOAN_DAYS)
    for code, days in reversed(LOAN_DAYS.items()):
        expr = F.when(category == code, F.lit(days)).otherwise(expr)
    return expr


def stamp_loans(loans: DataFrame, users: DataFrame, as_of=CHECK_DATE,
                keep_category: bool = False) -> DataFrame:
    """Overwrite borrow dates with ``as_of`` and set due dates by borrower category.

    The category lookup is one row per netid, so repeated users rows never
    multiply loans. ``as_of`` is one value for the whole run (a date or a
    column), so re-running a batch stamps the same dates.
    """
    day = F.lit(as_of).cast("date") if not isinstance(as_of, F.Column) else as_of
    cats = user_categories(users).withColumnRenamed("netid", "_netid")
    stamped = (loans.join(cats, loans.borrower_id == F.col("_netid"), "left")
               .withColumn("borrow_date", day)
               .withColumn("due_date", F.date_add(day, loan_days(F.col("category")))))
    cols = ["borrower_id", "book_id", "borrow_date", "due_date"]
    return stamped.select(*cols, "category") if keep_category else stamped.select(*cols)


STAMP_LOANS_SQL = """
WITH c AS (SELECT netid, CASE WHEN min(upper(category)) = max(upper(category))
                              AND count(category) = count(*) THEN min(upper(category)) END AS category
           FROM users WHERE netid IS NOT NULL GROUP BY netid)
SELECT l.borrower_id, l.book_id, DATE '2024-02-25' AS borrow_date,
       CAST(DATE '2024-02-25' + CASE c.category WHEN 'S' THEN 7 WHEN 'A' THEN 10 ELSE 5 END
            AS DATE) AS due_date
FROM loans l LEFT JOIN c ON l.borrower_id = c.netid
"""


def run_stamp_loans(spark: SparkSession, root: str) -> DataFrame:
    return stamp_loans(read_raw(spark, root, "loans"), read_raw(spark, root, "users"))


def loans_due_by_category(loans: DataFrame, users: DataFrame, as_of=CHECK_DATE) -> DataFrame:
    """Stamped loans per borrower category and loan period."""
    stamped = stamp_loans(loans, users, as_of, keep_category=True)
    return (stamped.groupBy("category", F.datediff("due_date", "borrow_date").alias("loan_days"))
            .agg(F.count(F.lit(1)).alias("n_loans")))


LOANS_DUE_BY_CATEGORY_SQL = """
WITH c AS (SELECT netid, CASE WHEN min(upper(category)) = max(upper(category))
                              AND count(category) = count(*) THEN min(upper(category)) END AS category
           FROM users WHERE netid IS NOT NULL GROUP BY netid)
SELECT c.category, CAST(CASE c.category WHEN 'S' THEN 7 WHEN 'A' THEN 10 ELSE 5 END AS INTEGER)
       AS loan_days, count(*) AS n_loans
FROM loans l LEFT JOIN c ON l.borrower_id = c.netid GROUP BY ALL
"""


def run_loans_due_by_category(spark: SparkSession, root: str) -> DataFrame:
    return loans_due_by_category(read_raw(spark, root, "loans"), read_raw(spark, root, "users"))


def top_borrowers(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` borrowers with the most loans, ties by borrower id, numbered 1 to k.

    The count is a partial aggregation and the top k a bounded ordered take; the
    numbering window sees at most ``k`` rows.
    """
    counts = (loans.filter(F.col("borrower_id").isNotNull()).groupBy("borrower_id")
              .agg(F.count(F.lit(1)).alias("n_loans")))
    top = counts.orderBy(F.col("n_loans").desc(), F.col("borrower_id").asc()).limit(k)
    order = Window.orderBy(F.col("n_loans").desc(), F.col("borrower_id").asc())
    return top.withColumn("rank", F.row_number().over(order))


TOP_BORROWERS_SQL = """
SELECT borrower_id, n_loans, CAST(row_number() OVER (ORDER BY n_loans DESC, borrower_id) AS INTEGER)
       AS rank
FROM (SELECT borrower_id, count(*) AS n_loans FROM loans WHERE borrower_id IS NOT NULL
      GROUP BY borrower_id ORDER BY n_loans DESC, borrower_id LIMIT 10)
"""


def run_top_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return top_borrowers(read_raw(spark, root, "loans"))


def approx_popular_books(loans: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed books with their loan counts.

    One aggregation pass with map-side combining; counts are exact, which is
    within any stated overestimate bound, and the top k is a bounded ordered take.
    """
    counts = (loans.filter(F.col("book_id").isNotNull()).groupBy("book_id")
              .agg(F.count(F.lit(1)).alias("n_loans_est")))
    return counts.orderBy(F.col("n_loans_est").desc(), F.col("book_id").asc()).limit(k)


def run_approx_popular_books(spark: SparkSession, root: str) -> DataFrame:
    return approx_popular_books(read_raw(spark, root, "loans"))


RETURNS_DATE = dt.date(2025, 12, 19)


def late_loans(loans: DataFrame, users: DataFrame, returns: DataFrame, as_of: dt.date = RETURNS_DATE) -> DataFrame:
    """Every loan kept past its due date by ``as_of``, returned or still out, with the days late.

    The due date follows from the borrower's category, whatever was supplied. The earliest
    return of a loan counts; later ones, and those after ``as_of``, are ignored.
    """
    loan = ["borrower_id", "book_id", "borrow_date"]
    back = (returns.filter(F.col("return_date") <= F.lit(as_of)).groupBy(*loan)
            .agg(F.min("return_date").alias("returned_on")))
    cats = user_categories(users).withColumnRenamed("netid", "_netid")
    kept = F.datediff(F.coalesce("returned_on", F.lit(as_of)), "due_date")
    return (loans.select(*loan).dropna().distinct().join(back, loan, "left")
            .join(cats, F.col("borrower_id") == F.col("_netid"), "left")
            .withColumn("due_date", F.date_add("borrow_date", loan_days(F.col("category"))))
            .select(*loan, "due_date", "returned_on", kept.alias("days_late")).filter(F.col("days_late") > 0))


LATE_LOANS_SQL = """
WITH c AS (SELECT netid, CASE WHEN count(DISTINCT coalesce(upper(category), '-')) = 1 THEN min(upper(category)) END
                         AS category FROM users GROUP BY netid),
r AS (SELECT borrower_id, book_id, borrow_date, min(return_date) AS returned_on FROM book_returns
      WHERE return_date <= DATE '2025-12-19' GROUP BY ALL),
l AS (SELECT DISTINCT l.borrower_id, l.book_id, l.borrow_date,
             CAST(l.borrow_date + CASE c.category WHEN 'S' THEN 7 WHEN 'A' THEN 10 ELSE 5 END AS DATE) AS due_date
      FROM loans l LEFT JOIN c ON c.netid = l.borrower_id
      WHERE l.borrower_id IS NOT NULL AND l.book_id IS NOT NULL AND l.borrow_date IS NOT NULL)
SELECT l.*, r.returned_on, CAST(coalesce(r.returned_on, DATE '2025-12-19') - l.due_date AS INTEGER) AS days_late
FROM l LEFT JOIN r USING (borrower_id, book_id, borrow_date)
WHERE coalesce(r.returned_on, DATE '2025-12-19') > l.due_date
"""


def run_late_loans(spark: SparkSession, root: str) -> DataFrame:
    return late_loans(*(read_raw(spark, root, t) for t in ("loans", "users", "book_returns")))


def overlapping_asset_checkouts(asset_uses: DataFrame) -> DataFrame:
    """Every two checkouts of one asset that share a moment, the earlier one first.

    Repeated rows are one checkout. Those without asset or start, and those that end no later than
    they start, are ignored; a checkout without return lasts without end.
    """
    uses = asset_uses.filter("asset_id IS NOT NULL AND out_time IS NOT NULL AND coalesce(in_time > out_time, TRUE)")
    pairs = overlapping_pairs(uses.distinct(), "asset_id", "out_time", "in_time",
                              lambda use: F.struct(use["in_time"].isNull(), use["in_time"], use["owner_id"]))
    return pairs.select("a.asset_id", *[F.col(f"{side}.{column}").alias(f"{name}_{short}") for side, name in
                                        (("a", "first"), ("b", "second")) for column, short in
                                        (("owner_id", "owner"), ("out_time", "out"), ("in_time", "in"))])


def run_overlapping_asset_checkouts(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_asset_checkouts(read_raw(spark, root, "asset_uses"))


OVERLAPPING_ASSET_CHECKOUTS_SQL = """
WITH u AS (SELECT *, row_number() OVER (ORDER BY out_time, in_time NULLS LAST, owner_id NULLS FIRST) AS place
           FROM (SELECT DISTINCT asset_id, owner_id, out_time, in_time FROM asset_uses) d
           WHERE asset_id IS NOT NULL AND out_time IS NOT NULL AND (in_time IS NULL OR in_time > out_time))
SELECT a.asset_id, a.owner_id AS first_owner, a.out_time AS first_out, a.in_time AS first_in,
       b.owner_id AS second_owner, b.out_time AS second_out, b.in_time AS second_in
FROM u a JOIN u b ON a.asset_id = b.asset_id AND a.place < b.place AND (a.in_time IS NULL OR b.out_time < a.in_time)
"""

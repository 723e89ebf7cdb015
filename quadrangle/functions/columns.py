"""Column expressions shared by the reports and ingest rules.

All are built-in Spark expressions, so they compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT_TYPE = "decimal(5,2)"


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as decimal(5,2), rounded half up; NULL for a NULL or zero whole.

    Exact decimal arithmetic, so the result never depends on float rounding.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.when(whole != 0, F.round(ratio, 2)).cast(PCT_TYPE)


def attendance_pct(present: str | Column, absent: str | Column) -> Column:
    """Percentage present from present and absent counts (NULL if either is NULL or both are 0)."""
    present = F.col(present) if isinstance(present, str) else present
    absent = F.col(absent) if isinstance(absent, str) else absent
    return pct_half_up(present, present + absent)


def clock_text(secs: str | Column) -> Column:
    """Seconds as ``HH:MM:SS`` with at least two hour digits and no wrap at midnight.

    87000 is ``24:10:00``. NULL stays NULL.
    """
    secs = F.col(secs) if isinstance(secs, str) else secs
    return F.when(
        secs.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                        F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("int")))


def monday_of(day: str | Column) -> Column:
    """The Monday on or before a date."""
    day = F.col(day) if isinstance(day, str) else day
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))

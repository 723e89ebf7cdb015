"""Pairs of intervals of one key that overlap.

Of two intervals that overlap, one begins during the other. So each start is looked up among the
intervals, by equality: time is cut into slices, four slices make one of the next level, and so on.
An interval is stored as the few largest slices that fill it, a start asks for its slice of every
level, and the two meet in exactly one. Only within the smallest slices can they meet in vain, so
the work follows the number of pairs, however many intervals a key has and however long they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
#: Slices that make one of the next level.
FAN = 4


def _filling(levels: int) -> Column:
    """The largest slices that fill ``_from`` to ``_to``, both included, as (``level``, ``slice``)."""
    def full(level: int) -> tuple[str, str]:
        width = FAN ** level
        return f"((_from + {width - 1}) DIV {width})", f"((_to + 1) DIV {width} - 1)"

    def between(first: str, last: str, level: int) -> str:
        return (f"transform(IF({first} <= {last}, sequence({first}, {last}), array()), "
                f"s -> named_struct('level', {level}, 'slice', s))")

    parts = []
    for level in range(levels):
        first, last = full(level)
        if level == levels - 1:
            parts.append(between(first, last, level))
            continue
        above, above_last = full(level + 1)
        alone, low, high = between(first, last, level), f"least({last}, {FAN} * {above} - 1)", f"greatest({first}, {FAN} * ({above_last} + 1))"
        parts.append(f"IF({above} > {above_last}, {alone}, concat({between(first, low, level)}, {between(high, last, level)}))")
    return F.expr(f"concat({', '.join(parts)})")


def overlapping_pairs(rows: DataFrame, key: str, start: str, end: str, order: Callable[[Column], Column]) -> DataFrame:
    """``a`` and ``b``, structs of the columns of ``rows``, for every two rows of a key that share a moment.

    An interval lasts from ``start`` until just before ``end``, without end if that is NULL. Rows
    need a key, a start, and an end after it or none. ``order`` gives, for a row's struct, what sorts
    equal starts; it must tell any two rows apart. ``a`` is the row that begins first.
    """
    bounds = rows.agg(F.min(F.unix_timestamp(start)), F.max(F.unix_timestamp(start))).first()
    if bounds[0] is None:
        bounds = (0, 0)
    n_slices, levels = (bounds[1] - bounds[0]) // SLICE_SECONDS + 1, 1
    while FAN ** levels < n_slices:
        levels += 1

    def number(moment: Column) -> Column:
        return F.floor((F.unix_timestamp(moment) - F.lit(bounds[0])) / SLICE_SECONDS).cast("bigint")

    # no interval has to reach beyond the last start
    last = F.least(F.lit(n_slices - 1), F.coalesce(number(F.col(end)), F.lit(n_slices - 1)))
    placed = rows.select(F.col(key).alias("_key"), F.struct("*").alias("r"), number(F.col(start)).alias("_from"),
                         last.alias("_to"))
    stored = placed.select("_key", F.col("r").alias("a"), F.inline(_filling(levels)))
    asked = placed.select("_key", F.col("r").alias("b"), F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.expr(f"_from DIV {FAN ** level}").alias("slice"))
        for level in range(levels)])).alias("s")).select("_key", "b", "s.level", "s.slice")
    a, b = F.col("a"), F.col("b")
    first = F.struct(a[start], order(a)) < F.struct(b[start], order(b))
    return (stored.join(asked, ["_key", "level", "slice"])
            .filter(first & (a[end].isNull() | (b[start] < a[end]))).select("a", "b"))

"""Set-based validation rules.

A rule is a (reason, condition) pair; a row gets the reason of the first rule
whose condition is true, or NULL. Conditions are ordinary column expressions,
joins against parent keys and window-free duplicate counts, so a whole batch is
validated in a few shuffles instead of one lookup per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reject_reason"

# NULL keys never match, but a shuffled join would still send every NULL-key
# row to one task. Such rows are spread over this many salt values instead.
NULL_KEY_SALTS = 64


def _salt(df: DataFrame, key: str) -> Column:
    """A salt for NULL keys from the row's own values, so that a retried task gives the same one."""
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SALTS)).cast("int")
    return F.when(F.col(key).isNull(), spread).otherwise(F.lit(0))


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule that holds; a NULL condition does not hold."""
    expr = F.lit(None).cast("string")
    for reason, cond in reversed(list(rules)):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def too_long(limits: dict[str, int]) -> Column:
    """Any listed column has more characters (code points) than its limit."""
    conds = [F.char_length(F.col(c)) > n for c, n in limits.items()]
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def not_in_domain(col: str, values: Iterable[str]) -> Column:
    """The value is outside the allowed codes; NULL passes."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def any_null(cols: Iterable[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def flag_repeated_keys(df: DataFrame, key: str | Column, flag: str) -> DataFrame:
    """Add ``flag``: true when the non-null key is on more than one row of ``df``.

    Counts are a partial aggregation; only keys seen twice or more travel back
    in the join, and NULL keys never match (they are salted across tasks).
    """
    key_col = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("_key", key_col).withColumn("_salt", _salt(df, "_key"))
    repeated = (keyed.filter(F.col("_key").isNotNull()).groupBy("_key")
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select(F.col("_key").alias("_rkey"), F.lit(0).alias("_rsalt"),
                        F.lit(True).alias(flag)))
    matched = (F.col("_key") == F.col("_rkey")) & (F.col("_salt") == F.col("_rsalt"))
    return (keyed.join(repeated, matched, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop("_key", "_rkey", "_salt", "_rsalt"))


def flag_known(df: DataFrame, col: str | Column, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true when the value is among ``parent_keys`` (one column).

    Parent keys are made distinct first, so repeated parents never multiply rows;
    NULL values never match and are salted across tasks.
    """
    value = F.col(col) if isinstance(col, str) else col
    keys = parent_keys.select(parent_keys.columns[0]).distinct()
    keys = keys.select(F.col(keys.columns[0]).alias("_pkey"), F.lit(0).alias("_psalt"),
                       F.lit(True).alias(flag))
    valued = df.withColumn("_value", value).withColumn("_salt", _salt(df, "_value"))
    matched = (F.col("_value") == F.col("_pkey")) & (F.col("_salt") == F.col("_psalt"))
    return (valued.join(keys, matched, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop("_value", "_pkey", "_salt", "_psalt"))


def orphan(col: str, known_flag: str) -> Column:
    """A non-null value without a parent; NULL passes."""
    return F.col(col).isNotNull() & ~F.col(known_flag)


def coerce_decimal(col: str, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places; NULL when the value does not fit."""
    return F.col(col).try_cast(f"decimal({precision},{scale})")


def apply_defaults(batch: DataFrame, schema_fields: Sequence[tuple[str, str]],
                   defaults: dict[str, object]) -> DataFrame:
    """Fill columns the batch omits: declared default, else NULL; explicit NULLs stay.

    ``schema_fields`` is the target's (name, type) list; the result has exactly
    those columns in that order. A default may be a column expression, such as
    the load time.
    """
    present = set(batch.columns)
    cols = []
    for name, dtype in schema_fields:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            value = defaults.get(name)
            value = value if isinstance(value, Column) else F.lit(value)
            cols.append(value.cast(dtype).alias(name))
    return batch.select(*cols)

"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _value(x):
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (bool,)):
        return x
    if isinstance(x, Decimal):
        x = float(x) if x == x else None
        return int(x) if x is not None and x.is_integer() else x
    if isinstance(x, float) or type(x).__name__.startswith("float"):
        x = float(x)
        if math.isnan(x):
            return None
        return int(x) if x.is_integer() else x
    if type(x).__name__.startswith(("int", "uint")):
        return int(x)
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime().replace(tzinfo=None)
    if isinstance(x, dt.datetime):
        return x.date().isoformat() if x.time() == dt.time(0) else x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    return x


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, isinstance(v, str), round(v, 4) if isinstance(v, float) else v)
                 if v is not None else (True, False, 0) for v in row)


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(left: pd.DataFrame, right: pd.DataFrame) -> bool:
    """True when both frames hold the same bag of rows, floats compared with tolerance."""
    if len(left) != len(right) or len(left.columns) != len(right.columns):
        return False
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
               for a, b in zip(rows(left), rows(right)))

"""Each query with a reference SQL statement gives the same rows as DuckDB does with it."""

from __future__ import annotations

import pytest

from compare import duck_views, rows, same_rows
from quadrangle.plans import (admin, attendance, audits, catalog, identities, ingest, lending, prerequisites,
                              reports, transit)

MODULES = [reports, attendance, catalog, transit, lending, audits, prerequisites, admin, ingest,
           identities]

CASES = sorted(
    (module.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for module in MODULES for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
)


def _module(short: str):
    return next(m for m in MODULES if m.__name__.endswith("." + short))


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("module_name,query", CASES)
def test_query_matches_reference_sql(spark, request, folder, module_name, query):
    root = request.getfixturevalue(folder)
    module = _module(module_name)
    got = getattr(module, f"run_{query}")(spark, root).toPandas()
    expected = duck_views(root).execute(getattr(module, f"{query.upper()}_SQL")).df()
    if not same_rows(got, expected):
        only_got = sorted(set(rows(got)) - set(rows(expected)), key=str)[:5]
        only_expected = sorted(set(rows(expected)) - set(rows(got)), key=str)[:5]
        pytest.fail(f"{query}: {len(got)} vs {len(expected)} rows; "
                    f"only ours {only_got}; only reference {only_expected}")

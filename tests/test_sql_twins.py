"""Each report that SQL can state exactly is checked against its SQL twin,
row order included where the twin orders its result.

The twins live beside the studies as ``ledgerlens/plans/sql/<report>.sql``
and run in DuckDB over the same Parquet tables, each registered as a view
under its table name.
"""

from __future__ import annotations

import importlib
import os
from pathlib import Path

import duckdb
import pytest

from compare import assert_same_rows, rows_of

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerlens" / "plans" / "sql"
TWINS = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ["players", "game_purchases", "listings", "flats", "settlements", "vacancies", "shows",
          "ticket_orders", "ticket_cities", "ticket_regions", "outlets", "outlet_prices", "outlet_hours",
          "documents", "corpus_sources"]


def run_sql(folder: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchdf()


def sorts_result(sql: str) -> bool:
    """True when the statement's outermost query has an ORDER BY (one
    inside a window or a subquery does not order the result)."""
    depth, upper = 0, sql.upper()
    for i, ch in enumerate(upper):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and upper.startswith("ORDER BY", i):
            return True
    return False


def report(name: str):
    module = importlib.import_module(f"ledgerlens.plans.{name.split('_')[0]}")
    return getattr(module, name)


@pytest.mark.parametrize("name", TWINS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_twin(spark, name, scale, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[scale]
    got = report(name)(spark, folder)
    want = run_sql(folder, name)
    assert list(got.columns) == list(want.columns)
    ordered = sorts_result((SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(rows_of(got.toPandas()), rows_of(want), ordered=ordered)

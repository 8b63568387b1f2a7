"""Plan shape, study properties and the CSV round trip.

* Every report stays on the JVM: the only Python evaluation in any plan is
  the phi_K solve, which sees one row per column pair.
* Filters and column pruning reach the Parquet scan of the order table.
* De-duplication is idempotent, running totals end at the total, results
  do not depend on how the input is partitioned, and a
  CSV export reads back to the same rows.
"""

from __future__ import annotations

import contextlib
import inspect
import io
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import food, game, jobs, realty, tickets
from ledgerlens.sources import (
    SCHEMAS, read_csv_in_order, read_csv_table, read_table, write_csv_table,
)

MODULES = {"food": food, "game": game, "jobs": jobs, "realty": realty, "tickets": tickets}
REPORTS = sorted(
    (f"{prefix}.{name}", fn)
    for prefix, mod in MODULES.items()
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if name.startswith(prefix + "_") and fn.__module__ == mod.__name__
)
# Python evaluation nodes of the physical plan.
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "PythonMapInArrow")
# Reports that contain the phi_K solve, the one place Python runs.
PHIK_REPORTS = {"food.food_phik_matrix", "food.food_rating_drivers",
                "food.food_rating_drilldown", "food.food_study"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


@pytest.mark.parametrize("key", [k for k, _ in REPORTS])
def test_python_runs_only_in_the_phik_solve(spark, sf0001, key):
    fn = dict(REPORTS)[key]
    plan = plan_text(fn(spark, sf0001))
    found = [n for n in PYTHON_NODES if n in plan]
    if key in PHIK_REPORTS:
        assert set(found) <= {"ArrowEvalPython"}
    else:
        assert not found, f"{key} evaluates Python: {found}"


def test_flagship_scan_is_filtered_and_pruned(spark, sf0001):
    plan = plan_text(tickets.tickets_revenue_region(spark, sf0001))
    scans = [line for line in plan.splitlines() if "ticket_orders.parquet" in line]
    assert len(scans) == 1
    scan = scans[0]
    assert "GreaterThan(revenue,0.00)" in scan
    schema = scan.split("ReadSchema: struct<")[1]
    columns = set(re.findall(r"(\w+):", schema))
    assert columns == {"order_id", "event_id", "revenue", "tickets_count"}


def test_cleaning_is_idempotent(spark, odd):
    raw = food.load(spark, odd)
    once = food.clean(raw)
    twice = food.clean(once.drop("is_24_7"))
    cols = food.CLEAN_COLUMNS + food.ORDER
    assert Counter(once.select(*cols).collect()) == Counter(twice.select(*cols).collect())


def test_running_revenue_ends_at_the_paid_total(spark, odd):
    orders = read_table(spark, odd, "ticket_orders")
    months = tickets.monthly_kpis(orders).collect()
    paid = (orders.where((F.col("revenue") > 0) & F.col("created_dt_msk").isNotNull())
            .agg(F.sum("revenue")).first()[0])
    assert months[-1]["cumulative_revenue"] == paid
    running = 0
    for m in months:
        running += m["total_revenue"]
        assert m["cumulative_revenue"] == running


def test_mix_shares_sum_to_100(spark, odd):
    t = tickets.load(spark, odd)
    for df in (tickets.mix_event_type(t["ticket_orders"], t["shows"]),
               tickets.revenue_device(t["ticket_orders"])):
        shares = [c for c in df.columns if "percent" in c or c.endswith("_pct")
                  or "share" in c]
        rows = df.collect()
        for c in shares:
            assert math.isclose(sum(r[c] for r in rows if r[c] is not None), 100.0,
                                abs_tol=0.05 * len(rows))


def test_csv_round_trip_keeps_every_row(spark, odd, tmp_path):
    outlets = read_table(spark, odd, "outlets")
    path = os.path.join(str(tmp_path), "outlets_csv")
    write_csv_table(outlets, path)
    back = read_csv_table(spark, path, schema=SCHEMAS["outlets"])
    assert Counter(back.collect()) == Counter(outlets.collect())


def test_csv_rows_come_back_in_file_order(spark, odd, tmp_path):
    import csv
    import glob

    outlets = read_table(spark, odd, "outlets")
    path = os.path.join(str(tmp_path), "outlets_parts")
    write_csv_table(outlets.repartition(3), path)
    want = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            want += [row["id"] for row in csv.DictReader(f)]
    back = read_csv_in_order(spark, path, SCHEMAS["outlets"])
    got = [r.id for r in back.orderBy("_file", "_row").select("id").collect()]
    assert got == want


def test_food_cleaning_from_csv_equals_cleaning_from_parquet(spark, odd, tmp_path):
    folder = str(tmp_path)
    write_csv_table(read_table(spark, odd, "outlets"), os.path.join(folder, "outlets"))
    write_csv_table(read_table(spark, odd, "outlet_prices"), os.path.join(folder, "prices"))
    from_csv = food.clean(food.load_csv(spark, os.path.join(folder, "outlets"),
                                        os.path.join(folder, "prices")))
    from_parquet = food.clean(food.load(spark, odd))
    cols = food.CLEAN_COLUMNS
    assert (Counter(from_csv.select(*cols).collect())
            == Counter(from_parquet.select(*cols).collect()))


def test_repartitioning_the_input_changes_nothing(spark, odd):
    raw = food.load(spark, odd)
    cols = food.CLEAN_COLUMNS
    assert (Counter(food.clean(raw.repartition(7)).select(*cols).collect())
            == Counter(food.clean(raw).select(*cols).collect()))
    orders = read_table(spark, odd, "ticket_orders")
    for report in (tickets.engagement, tickets.monthly_kpis, tickets.duplicate_deliveries):
        assert report(orders.repartition(5)).collect() == report(orders).collect()

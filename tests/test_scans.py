"""How often reports read their large tables, counted in the executed plans."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ledgerlens.plans import food, realty, tickets


@pytest.fixture
def plans(monkeypatch):
    """Executed plans of all frames that a report writes on its way."""
    written, checkpoint = [], DataFrame.checkpoint

    def noted(self, *args, **kwargs):
        out = checkpoint(self, *args, **kwargs)
        written.append(executed(self))
        return out

    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    return written


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def scans(plans: list[str], table: str) -> int:
    return sum("FileScan parquet" in line and f"{table}.parquet" in line for plan in plans for line in plan.splitlines())


@pytest.mark.parametrize("report, table, most", [
    (realty.realty_time_on_market, "flats", 2), (realty.realty_seasonality, "flats", 2), (realty.realty_price_by_floor, "flats", 2),
    (realty.realty_price_trend, "flats", 2), (realty.realty_price_by_rooms, "flats", 2), (realty.realty_open_valuation, "flats", 2),
    (realty.realty_time_on_market, "listings", 1), (tickets.tickets_audit_summary, "ticket_orders", 3),
    (tickets.tickets_revenue_outliers, "ticket_orders", 1), (tickets.tickets_sessions, "ticket_orders", 1), (food.food_bill_box, "outlet_prices", 1), (tickets.tickets_study, "ticket_orders", 32)])
def test_large_tables_are_read_few_times(spark, sf0001, plans, report, table, most):
    df = report(spark, sf0001)
    df.collect()
    assert 1 <= scans([*plans, executed(df)], table) <= most

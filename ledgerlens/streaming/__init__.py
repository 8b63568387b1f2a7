"""Incremental reports over order files that keep arriving."""

from ledgerlens.streaming.buyers import lapsed_buyers, user_sessions
from ledgerlens.streaming.revenue import (
    by_region, daily_region_revenue, daily_show_revenue, lateness_for, order_stream, read_daily_region_revenue,
    region_lookup, start_daily_show_revenue,
)

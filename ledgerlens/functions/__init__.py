"""Column expressions shared by the operators and studies."""

from ledgerlens.functions.columns import (
    band, contains_ci, exact_mean, int_quotient, month_start, normalize_text, parse_flag,
    parse_number, pct, ratio, round_half_even, round_half_up, text_number, weekday_name,
    weekday_number,
)

__all__ = [
    "band", "contains_ci", "exact_mean", "int_quotient", "month_start", "normalize_text",
    "parse_flag", "parse_number", "pct", "ratio", "round_half_even", "round_half_up",
    "text_number", "weekday_name", "weekday_number",
]

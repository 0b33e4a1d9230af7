"""Column expressions shared by the operators; all are built-in Spark expressions."""

from shoprec.functions.columns import (
    day_from_text,
    exact_type,
    narrow_to_int,
    split_draw,
    utc_day,
    utc_instant,
)

__all__ = ["day_from_text", "exact_type", "narrow_to_int", "split_draw", "utc_day", "utc_instant"]

"""Scalar column functions and their SQL registrations."""

from quadrangle.functions.columns import (attendance_pct, clock_text, full_name, monday_of,
                                          pct_half_up)

__all__ = ["full_name", "pct_half_up", "attendance_pct", "clock_text", "monday_of"]

"""Reporting months (``yyyyMM`` text) and fiscal periods.

The fiscal year runs July to June and is named after the calendar year in
which it ends: 202107 opens fiscal year F22 as period F22P01. Month
parameters are plain strings; the column forms below let one plan label many
months at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_SHIFT_MONTHS = 6


def shift_month(ym: str, n: int) -> str:
    """Add ``n`` months to a ``yyyyMM`` parameter."""
    y, m = int(ym[:4]), int(ym[4:6])
    k = y * 12 + (m - 1) + n
    return f"{k // 12:04d}{k % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` inclusive."""
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = shift_month(cur, 1)
    return out


def fiscal_period(ym: str) -> str:
    f = shift_month(ym, FISCAL_SHIFT_MONTHS)
    return f"F{f[2:4]}P{f[4:6]}"


def fiscal_year(ym: str) -> str:
    return fiscal_period(ym)[:3]


def fiscal_year_months(ym: str) -> list[str]:
    """Months of ``ym``'s fiscal year from its first month up to ``ym``."""
    period = int(fiscal_period(ym)[4:6])
    return [shift_month(ym, -k) for k in range(period - 1, -1, -1)]


def is_month(ym: Column) -> Column:
    return ym.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def month_col_shift(ym: Column, n: int) -> Column:
    """Column form of :func:`shift_month`."""
    return F.date_format(F.add_months(F.to_date(ym, "yyyyMM"), n), "yyyyMM")


def fiscal_period_col(ym: Column) -> Column:
    f = month_col_shift(ym, FISCAL_SHIFT_MONTHS)
    return F.concat(F.lit("F"), F.substring(f, 3, 2), F.lit("P"), F.substring(f, 5, 2))


def fiscal_year_col(ym: Column) -> Column:
    f = month_col_shift(ym, FISCAL_SHIFT_MONTHS)
    return F.concat(F.lit("F"), F.substring(f, 3, 2))

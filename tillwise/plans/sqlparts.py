"""Shared fragments of the reference SQL (DuckDB dialect) kept beside each report."""

from __future__ import annotations


def money_sum_sql(expr: str) -> str:
    """Exact sum of cent amounts, as :func:`tillwise.functions.money.money_sum` computes it."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def status_sql(expr: str) -> str:
    return f"upper(trim({expr}))"


LOST_SALE_SQL = "upper(trim(OrderStatus)) IN ('CANCELED', 'RETURNED')"

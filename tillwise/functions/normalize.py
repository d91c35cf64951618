"""Normalisation of the free-text codes the sources deliver unevenly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order statuses the shop uses, as written in its order system.
ORDER_STATUSES = (
    "COMPLETE", "PENDING_PAYMENT", "PROCESSING", "PENDING", "CLOSED",
    "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW", "RETURNED",
)

# Statuses that mean the sale did not stand.
LOST_SALE_STATUSES = ("CANCELED", "RETURNED")


def status_code(col: Column | str) -> Column:
    """Status with surrounding blanks removed and upper-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def is_lost_sale(col: Column | str) -> Column:
    """True for cancelled or returned orders, whatever the case or padding; false for NULL."""
    return F.coalesce(status_code(col).isin(*LOST_SALE_STATUSES), F.lit(False))


def reason_text(col: Column | str) -> Column:
    """Reason trimmed, inner white space collapsed, lower-cased; empty becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)

"""Order-line price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_price(price, discount) -> Column:
    """``price - price * discount``; a NULL operand gives NULL."""
    p = _col(price)
    return p - p * _col(discount)


def gross_price(price, discount, tax) -> Column:
    """``net_price * (1 + tax)``; a NULL operand gives NULL."""
    return net_price(price, discount) * (F.lit(1) + _col(tax))


def gross_price_direct(price, discount, tax) -> Column:
    """``price * (1 - discount) * (1 + tax)``, the form used by the region report."""
    return _col(price) * (F.lit(1) - _col(discount)) * (F.lit(1) + _col(tax))

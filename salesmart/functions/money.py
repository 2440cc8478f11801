"""Exact money arithmetic.

Amounts are ``price * quantity`` in decimal, summed in decimal and rounded
(halves away from zero) only at the end, then returned as double. A double sum
would depend on the order Spark adds partial sums in, so rounded totals could
change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every price and quantity that the load accepts.
PRICE_DECIMAL = "decimal(38,4)"
QUANTITY_DECIMAL = "decimal(19,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_price(price: Column | str) -> Column:
    """A double price as the exact decimal it was written as."""
    return _col(price).cast(PRICE_DECIMAL)


def line_amount(price: Column | str = "ProductUnitPrice",
                quantity: Column | str = "QuantityOrdered") -> Column:
    """Exact decimal amount of one order line."""
    return exact_price(price) * _col(quantity).cast(QUANTITY_DECIMAL)


def rounded(amount: Column | str, scale: int) -> Column:
    """Round a decimal amount half away from zero and return it as double."""
    return F.round(_col(amount), scale).cast("double")

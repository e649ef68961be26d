"""Exact money arithmetic.

Prices and quantities are ``decimal(12,2)``; a line amount is their exact
product at scale 4 (``decimal(25,4)``), and sums stay decimal. Doubles are
never used for money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(25, 4)
TOTAL = T.DecimalType(35, 4)
WIDE_TOTAL = T.DecimalType(38, 4)
QUANTITY_TOTAL = T.DecimalType(22, 2)


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price, exact at scale 4; null when either side is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q * p).cast(AMOUNT)


def zero(dtype: T.DecimalType = TOTAL) -> Column:
    return F.lit(0).cast(dtype)

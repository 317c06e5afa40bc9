"""Exact decimal arithmetic for revenue.

Spark reduces the scale when a result's precision would exceed 38 digits. Operands are cast to narrower types
to prevent this: amounts keep all eight decimal places, and overflow raises an error instead of losing digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def gross_revenue(price: str = "price", quantity: str = "quantity") -> Column:
    """Return a sales line's revenue before discount, or null if price or quantity is null."""
    return F.col(price) * F.col(quantity)


def net_revenue(
    price: str = "price", quantity: str = "quantity", discount: str = "discount"
) -> Column:
    """Return a sales line's revenue after discount. A null discount means unknown, not zero, and yields null."""
    return gross_revenue(price, quantity) * (1 - F.col(discount))


def gross_total(price: str = "price", units: str = "units") -> Column:
    """Compute gross revenue from the total quantity of sales lines with the same price."""
    return F.col(price) * F.col(units).cast("decimal(19,0)")


def net_total(
    price: str = "price", units: str = "units", discount: str = "discount"
) -> Column:
    """Compute net revenue from the total quantity of sales lines with the same price and discount."""
    return F.col(price) * (F.col(units) * (1 - F.col(discount))).cast("decimal(19,4)")


def subtract_amounts(amount: ColumnOrName, other: ColumnOrName) -> Column:
    """Subtract ``other`` from ``amount``, preserving eight decimal places."""
    return as_column(amount).cast("decimal(37,8)") - as_column(other).cast(
        "decimal(37,8)"
    )


def multiply_amount(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply ``amount`` by ``count``, handling the integer and fractional parts separately."""
    multiplier = as_column(count)
    return (F.floor(amount) * multiplier).cast("decimal(29,0)") + F.pmod(
        amount, F.lit(1)
    ) * multiplier


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is null or zero."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )

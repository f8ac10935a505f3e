"""Per-line money measures, kept as exact decimals until the final cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gross(quantity="quantity", unit_price="unit_price") -> Column:
    return F.col(quantity) * F.col(unit_price)


def discount(discount_amount="discount_amount") -> Column:
    return F.coalesce(F.col(discount_amount), F.lit(0).cast("decimal(18,2)"))


def net(quantity="quantity", unit_price="unit_price", discount_amount="discount_amount") -> Column:
    return gross(quantity, unit_price) - discount(discount_amount)


def cost(quantity="quantity", cogs="cogs") -> Column:
    return F.col(quantity) * F.col(cogs)


def discount_rate(gross_col="gross", discount_col="discount") -> Column:
    """Discount over gross revenue; null unless gross is positive."""
    return F.when(F.col(gross_col) > 0,
                  F.col(discount_col).cast("double") / F.col(gross_col).cast("double"))


def as_double(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio(num, den) -> Column:
    """num / den as doubles; null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct(num, den) -> Column:
    """100 x num / den as doubles; null when the denominator is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double") * F.lit(100.0), d.cast("double"))


def decimal_mean(col) -> Column:
    """Mean of a decimal column as exact sum / count in double (no intermediate rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))

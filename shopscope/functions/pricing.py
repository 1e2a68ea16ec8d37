"""Column expressions for pricing an order line.

All arithmetic stays in decimal. The factor columns are cast to narrow
decimals before they are multiplied so that the full product fits in 38 digits
with 10 decimal places: Spark would otherwise shorten the scale and the cents
could come out different from an exact calculation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE = "decimal(18,2)"
TOTAL = "decimal(38,2)"
_FACTOR = "decimal(6,4)"


def _hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def is_discounted(coupon_code: str = "coupon_code", coupon_status: str = "coupon_status", used: str = "Used") -> Column:
    """A matched coupon counts when the status is exactly `used` or unknown.

    A null status does not rule the discount out, so such lines are priced
    with the coupon; any other text, including case variants, pays full price.
    """
    status = F.col(coupon_status)
    return F.col(coupon_code).isNotNull() & (status.isNull() | (status == F.lit(used)))


def discount_factor(discount_pct: str = "discount_pct") -> Column:
    """1 - pct/100 as an exact decimal."""
    return (F.lit(1) - F.col(discount_pct) * _hundredth()).cast(_FACTOR)


def tax_factor(gst: str = "gst") -> Column:
    return (F.lit(1) + F.col(gst)).cast(_FACTOR)


def goods_value() -> Column:
    """quantity x unit price, exact."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("avg_price")


def price_multiplier() -> Column:
    """Discount factor on discounted lines, 1 elsewhere."""
    return F.when(is_discounted(), discount_factor()).otherwise(F.lit(1).cast(_FACTOR))


def invoice_value(used: str = "Used") -> Column:
    """Line total: goods, less any used coupon, plus tax, plus delivery, in cents.

    Delivery is charged on every line, untaxed and undiscounted; the line is
    rounded half away from zero before any later sum.
    """
    full = goods_value() * tax_factor() + F.col("delivery_charges")
    discounted = goods_value() * discount_factor() * tax_factor() + F.col("delivery_charges")
    return F.round(F.when(is_discounted(used=used), discounted).otherwise(full), 2).cast(INVOICE)


def discount_amount() -> Column:
    """Money a used coupon takes off the taxed goods value, in cents."""
    pct = (F.col("discount_pct") * _hundredth()).cast(_FACTOR)
    return F.round(goods_value() * pct * tax_factor(), 2).cast(TOTAL)


def tax_amount() -> Column:
    """Sales tax charged on the (possibly discounted) goods value, in cents."""
    rate = F.col("gst").cast(_FACTOR)
    return F.round(goods_value() * price_multiplier() * rate, 2).cast(TOTAL)


def round_cents(c: Column) -> Column:
    return F.round(c, 2).cast(TOTAL)

"""Sales amount and unit price rules.

All three rules read the *original* row: each returns a pair of expressions to be
placed in one ``select``, never in chained ``withColumn`` calls that would let
one repaired value feed the other rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_divide(a: Column, b: Column) -> Column:
    """Integer division toward zero; NULL when ``b`` is 0 or any operand is NULL."""
    return F.when(b != 0, (a.cast("long") / b.cast("long")).cast("long"))


def repaired_amounts(amount: Column, quantity: Column, price: Column) -> tuple[Column, Column]:
    """Make amount equal quantity times |price|, and fill bad prices from the amount.

    * amount: where NULL, at most 0, or different from ``quantity * abs(price)``,
      it becomes that product (NULL when either factor is NULL; a NULL product is
      never "different").
    * price: where NULL or at most 0, it becomes the raw amount divided by the
      quantity, truncated toward zero (NULL for quantity 0 or NULL operands).
    """
    product = quantity.cast("long") * F.abs(price.cast("long"))
    new_amount = (
        F.when(amount.isNull() | (amount <= 0) | (amount.cast("long") != product), product)
        .otherwise(amount.cast("long"))
        .cast("int")
    )
    new_price = (
        F.when(price.isNull() | (price <= 0), truncating_divide(amount, quantity))
        .otherwise(price.cast("long"))
        .cast("int")
    )
    return new_amount, new_price


def imputed_amounts_as_written(amount: Column, quantity: Column, price: Column) -> tuple[Column, Column]:
    """Alternate load, as written: only NULLs are filled, the price as quantity *times* amount.

    Returns (price, amount).
    """
    price_out = F.coalesce(price.cast("long"), quantity.cast("long") * amount.cast("long")).cast("int")
    amount_out = F.coalesce(amount.cast("long"), quantity.cast("long") * price.cast("long")).cast("int")
    return price_out, amount_out


def imputed_amounts(amount: Column, quantity: Column, price: Column) -> tuple[Column, Column]:
    """Alternate load with its documented intent: a missing price is amount divided by quantity.

    Returns (price, amount).
    """
    price_out = F.coalesce(price.cast("long"), truncating_divide(amount, quantity)).cast("int")
    amount_out = F.coalesce(amount.cast("long"), quantity.cast("long") * price.cast("long")).cast("int")
    return price_out, amount_out

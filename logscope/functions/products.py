"""Fields of a ``name price amount`` product report line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.functions.fields import field, split_fields

PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
AMOUNT_PATTERN = r"^-?[0-9]+\z"


def product_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """Return ``(well_formed, name, price, amount)`` columns for a report line.

    A line is well formed when splitting on single spaces gives exactly three
    fields: a non-empty name, a decimal price with optional fraction and a
    decimal integer amount that fits 32 bits. For other lines the three value
    columns are NULL. Double spaces make an empty field, so they are malformed.
    """
    parts = split_fields(line, " ")
    name, price_text, amount_text = field(parts, 0), field(parts, 1), field(parts, 2)
    amount = amount_text.try_cast("int")
    ok = (
        (F.size(parts) == 3)
        & (name != "")
        & price_text.rlike(PRICE_PATTERN)
        & amount_text.rlike(AMOUNT_PATTERN)
        & amount.isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    return (
        ok,
        F.when(ok, name),
        F.when(ok, price_text.try_cast("double")),
        F.when(ok, amount),
    )

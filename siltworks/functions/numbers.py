"""Strict number parsers and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, regexp_substr, when

MONEY_TYPE = "decimal(18,2)"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign. Return null for malformed or out-of-range input."""
    return regexp_extract(text, r"\A-?\d+\z", 0).try_cast(data_type)


def parse_money(text: Column) -> Column:
    """Parse digits with an optional minus sign and at most two decimal places. Return null for any other input."""
    return regexp_substr(text, lit(r"\A-?\d+(?:\.\d\d?)?\z")).try_cast(MONEY_TYPE)


def line_amount(price_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return price times quantity as an exact decimal, or 0 if the price is null or not positive.

    Sums of these values are deterministic regardless of partitioning. Cast to double only at the end.
    """
    return when(col(price_col) > 0, col(price_col) * col(quantity_col)).otherwise(0)

"""Money text such as ``$150000.50`` parsed to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"


def currency_amount(col: Column, decimal_type: str = MONEY) -> Column:
    """Drop the first character (the currency sign) and parse a decimal.

    Null, empty or unparseable text gives null; the first character is dropped
    whatever it is, so a value missing its sign loses its first digit.
    """
    return F.substr(col, F.lit(2)).try_cast(decimal_type)


def whole_dollars(col: Column) -> Column:
    """Whole-dollar amount, truncated toward zero, as a 64-bit integer."""
    # Parse at a wide scale first so no rounding happens before truncation.
    return currency_amount(col, "decimal(38,10)").try_cast("bigint")


def annualize(rate: Column, hours: Column, weeks: int = 52) -> Column:
    """Hourly rate x weekly hours x weeks, exact to the cent; null if either is null."""
    return (rate * hours * F.lit(weeks)).try_cast(MONEY)

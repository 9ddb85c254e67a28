"""Currency conversion and exact decimal arithmetic.

Spark silently reduces the scale when a result type would exceed 38 digits of precision, so these
expressions cast their operands to narrower types first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency codes quoted in an exchange rate document, and their aliases.
RATE_CODES = ("RMB", "USD", "JPY", "EUR")
CURRENCY_ALIASES = {"CNY": "RMB"}

CURRENCY_TO_RATE_CODE = {code: code for code in RATE_CODES} | CURRENCY_ALIASES


def rate_code(currency: str) -> Column:
    """Map a currency to its canonical rate code, or null if the currency is unknown."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{canonical}'"
        for code, canonical in CURRENCY_TO_RATE_CODE.items()
    )
    return F.expr(f"CASE {currency} {cases} END")


def lookup_rate(currency: str) -> Column:
    """Look up a currency in the row's ``rates``, returning 0 if unknown and null if ``rates`` is null."""
    cases = " ".join(
        f"WHEN '{code}' THEN rates.{canonical}"
        for code, canonical in CURRENCY_TO_RATE_CODE.items()
    )
    return F.expr(f"IF(rates IS NULL, NULL, CASE {currency} {cases} ELSE 0BD END)")


def reporting_currency(currency: str) -> Column:
    """Keep known currency codes unchanged and map everything else to ``other``."""
    return F.when(rate_code(currency).isNotNull(), F.col(currency)).otherwise("other")


def convert_currency(common_amount: str, rate: str) -> Column:
    """Convert common units to a currency, rounding half-up to cents; null on a zero rate or overflow.

    Decimal division already rounds, and double rounding can be off by a cent. Subtracting the
    remainder first makes the quotient exact to three decimal places.
    """
    amount_sql = f"try_cast({common_amount} AS decimal(36,8))"
    quotient_sql = (
        f"try_divide({amount_sql} - try_mod({amount_sql}, {rate} * 0.001), {rate})"
    )
    return F.expr(f"try_cast({quotient_sql} AS decimal(30,2))")


def common_units(amount: str) -> Column:
    """Cast a common-unit amount to a decimal type that adds and subtracts exactly, treating null as 0."""
    return F.expr(f"CAST(coalesce({amount}, 0BD) AS decimal(37,8))")

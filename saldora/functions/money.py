"""Exact money arithmetic. Arguments are column names or SQL expressions.

Amounts are ``decimal(23,8)`` and rates ``decimal(14,8)``, so that their product is an exact
``decimal(38,16)``. A higher-precision operand would make Spark reduce the scale, so sums are cast
back to the money type before any further arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from saldora.schema import MONEY, RATE, Table


def money(amount: str) -> Column:
    """Cast ``amount`` to money, rounding half away from zero to 8 places; overflow is an error."""
    return expr(f"cast({amount} as {MONEY})")


def total(amount: str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money(f"coalesce(sum({amount}), 0)")


def control_total(table: Table) -> Column:
    """Aggregate all of the table's decimal columns into one ``decimal(38,8)`` control total."""
    amounts = [
        f"coalesce({f.name}, 0)" for f in table.fields if f.type.startswith("decimal")
    ]
    return expr(f"cast(coalesce(sum({' + '.join(amounts) or 0}), 0) as decimal(38,8))")


def to_roubles(amount: str, rate: str = "rate") -> Column:
    """Convert ``amount`` to roubles at ``rate``, rounding once; null if either input is null."""
    return money(f"cast({amount} as {MONEY}) * cast({rate} as {RATE})")


def rate_or_one(rate: str = "rate") -> Column:
    """Default a null rate to 1, the marts' fallback, which is correct for the rouble itself."""
    return expr(f"coalesce({rate}, cast(1 as {RATE}))")


def plain_decimal(amount: str) -> Column:
    """Format money without an exponent, digit grouping or trailing zeros: 0, 1000, -1200.5."""
    # Unlike cast, try_cast avoids scientific notation for small decimals regardless of ANSI mode.
    fixed_point = f"try_cast(cast({amount} as {MONEY}) as string)"
    return expr(f"trim(trailing '.' from trim(trailing '0' from {fixed_point}))")

"""Constants and column expressions for account attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring

# Account types. Both letters are Cyrillic (U+0410, U+041F); a Latin "A" is not a valid type.
ACTIVE = "А"
PASSIVE = "П"

# The rouble's current and former currency codes.
ROUBLE_CODES = ("643", "810")

LEDGER_DIGITS = 5


def extract_ledger_account(account_number: str = "account_number") -> Column:
    """Extract the ledger account prefix from an account number."""
    return substring(account_number, 1, LEDGER_DIGITS)


def is_rouble(currency_code: str = "currency_code") -> Column:
    return col(currency_code).isin(*ROUBLE_CODES)


def has_known_type(char_type: str = "char_type") -> Column:
    return col(char_type).isin(ACTIVE, PASSIVE)


def signed_movement(debit: str, credit: str, char_type: str = "char_type") -> Column:
    """Return the signed balance change: debits increase active accounts, credits passive ones.

    A null debit or credit is treated as 0. The result is null for any other account type.
    """
    net_debit = f"(coalesce({debit}, 0) - coalesce({credit}, 0))"
    return expr(
        f"case {char_type} when '{ACTIVE}' then {net_debit} when '{PASSIVE}' then -{net_debit} end"
    )

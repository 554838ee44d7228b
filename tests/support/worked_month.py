"""Synthetic January data for four accounts, small enough to verify the month-end close by hand."""

from datetime import date

from saldora import tables
from tests.support.rows import jan

YEAR_END = date(2017, 12, 31)


def account(
    account_rk,
    ledger_account,
    char_type,
    currency_rk=34,
    code="643",
    first=jan(1),
    last=jan(31),
):
    account_number = f"{ledger_account}{code}{account_rk:012}"
    return (first, last, account_rk, account_number, char_type, currency_rk, code)


def posting(oper_date, credit_account, debit_account, credit_amount, debit_amount):
    return (
        oper_date,
        credit_account,
        debit_account,
        credit_amount,
        debit_amount,
        oper_date,
    )


def ledger(ledger_account, chapter="А"):
    return {
        "ledger_account": ledger_account,
        "chapter": chapter,
        "start_date": "2008-01-01",
    }


SOURCES = {
    tables.ACCOUNTS: [
        account(1, 40101, "А"),
        account(2, 40101, "А", 35, "840"),
        account(3, 40202, "П", code="810"),
        account(4, 40303, "П"),
    ],
    tables.LEDGERS: [ledger(40101), ledger(40202), ledger(40303)],
    tables.RATES: [("2017-12-01", None, 35, 50, "840")],
    tables.SNAPSHOTS: [
        (YEAR_END, 1, 34, 1000),
        (YEAR_END, 2, 35, 10),
        (YEAR_END, 3, 34, 500),
    ],
    tables.POSTINGS: [
        posting(jan(9), 3, 1, 100, 100),
        posting(jan(9), 1, 3, 30, 30),
        posting(jan(10), 3, 1, 7, 7),
        posting(jan(11), 4, 2, 200, 4),
        posting(jan(11), 2, 4, 1, 50),
        posting(jan(31), 2, 99, 2, 100),
        posting(jan(31), 99, 2, 250, 5),
    ],
}

# Excludes January 10 (no account has both debits and credits) and account 99 (not in the accounts
# table). Account 2 uses an exchange rate of 1 on its last effective date.
EXPECTED_TURNOVER = [
    (jan(9), 1, 30, 30, 100, 100),
    (jan(9), 3, 100, 100, 30, 30),
    (jan(11), 2, 1, 50, 4, 200),
    (jan(11), 4, 200, 200, 50, 50),
    (jan(31), 2, 2, 2, 5, 5),
]

# Amounts are ordered as opening balance, debit turnover, credit turnover and closing balance.
# Ledger 40303 has no opening balance, so it is split across two rows with null keys.
MONTH = (jan(1), jan(31))
NULL_AMOUNTS = (None, None, None)
EXPECTED_REPORT = [
    (
        *MONTH,
        "А",
        "40101",
        "А",
        1000,
        500,
        1500,
        100,
        205,
        305,
        30,
        52,
        82,
        1070,
        653,
        1723,
    ),
    (*MONTH, "А", "40202", "П", 500, 0, 500, 30, 0, 30, 100, 0, 100, 570, 0, 570),
    (*MONTH, *NULL_AMOUNTS, *NULL_AMOUNTS, 0, 0, 0, 0, 0, 0, 150, 0, 150),
    (*MONTH, *NULL_AMOUNTS, *NULL_AMOUNTS, 50, 0, 50, 200, 0, 200, 0, 0, 0),
]

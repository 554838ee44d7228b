"""Default reporting periods for the queries."""

from datetime import date

from saldora.functions.periods import Period

MONTH = Period.month(date(2018, 1, 1))
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))

"""Tables written only by the streaming jobs.

Late rows must never be dropped, so watermarks cannot be used to bound state. State that grows
with history is therefore stored in partitioned tables, and each batch reads only the partitions
it affects. Spark's state store holds just one row per account or per hour.
"""

from dataclasses import replace

from saldora import tables
from saldora.schema import MONEY, Field, Partitioning, Table

ACCOUNT_BUCKETS = 32
ACCOUNT_BUCKET_PARTITIONING = Partitioning(
    "bucket", f"pmod(xxhash64(account_rk), {ACCOUNT_BUCKETS})", "bigint"
)

DAILY_SUMS = Table(
    "st_daily_sum",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitioning=Partitioning("on_date"),
)

POSITIONS = Table(
    "dm_account_position",
    (
        Field("account_rk", "bigint"),
        Field("legs", "bigint"),
        Field("last_oper_date", "date"),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
        Field("balance", MONEY),
    ),
    key=("account_rk",),
    partitioning=ACCOUNT_BUCKET_PARTITIONING,
    latest_by=("legs",),
)

# The snapshot and account dimension columns needed to compute positions.
POSITION_OPENINGS = Table(
    "st_position_opening",
    (
        Field("account_rk", "bigint"),
        Field("balance_out", MONEY),
        Field("char_type", "string"),
    ),
    key=("account_rk",),
    partitioning=ACCOUNT_BUCKET_PARTITIONING,
)

DISTINCT_POSTINGS = Table(
    "ft_posting_distinct",
    tables.POSTINGS.delivered_fields,
    partitioning=Partitioning("oper_date"),
)

ARRIVAL_HOURS = Table(
    "dm_posting_arrival",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("postings", "bigint"),
        Field("late_postings", "bigint"),
        Field("incomplete_postings", "bigint"),
        Field("oldest_oper_date", "date"),
    ),
    key=("hour_start",),
)

LOADED_DIGESTS = Table(
    "st_loaded_digest", (Field("feed", "string"), Field("digest", "string"))
)

# An invalid file is stored with its bytes or, if it came from a landing folder, with its path.
QUARANTINED_FILES = Table(
    "quarantined_file", (*tables.EXTRACT_FILES.fields, Field("path", "string"))
)

CORRECTED_BALANCES = Table(
    "dm_corrected_balance",
    (
        *tables.RAW_BALANCES.fields,
        Field("corrected", "boolean"),
        Field("delivered_in_sum", MONEY),
        Field("previous_date", "date"),
        Field("previous_out_sum", MONEY),
    ),
    key=("account_rk", "effective_date"),
    partitioning=Partitioning("effective_date"),
)

LAST_CLOSINGS = Table(
    "st_last_closing",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        Field("account_out_sum", MONEY),
    ),
    key=("account_rk",),
    partitioning=ACCOUNT_BUCKET_PARTITIONING,
    latest_by=("effective_date", "account_out_sum"),
)

EFFECTIVE_MONTH_PARTITIONING = Partitioning(
    "month", "trunc(effective_from_date, 'month')"
)
SEEN_DEALS = replace(
    tables.DEALS, name="st_seen_deal", partitioning=EFFECTIVE_MONTH_PARTITIONING
)
SEEN_HOLIDAYS = replace(
    tables.HOLIDAYS, name="st_seen_holiday", partitioning=EFFECTIVE_MONTH_PARTITIONING
)
MATCHED_HOLIDAYS = replace(tables.LOAN_HOLIDAY_MART, name="dm_loan_holiday_matched")

"""Warehouse table definitions.

``_rk`` marks a surrogate key, ``debet`` means debit and ``reduced_cource`` is the exchange rate in
roubles per currency unit. These names match the bank's source systems and downstream reports.
"""

from dataclasses import replace

from saldora.schema import MONEY, RATE, CsvDialect, Field, Partitioning, Table

# Detail layer: facts and dimensions from the core banking system.

POSTINGS = Table(
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
        Field("loaded_at", "timestamp_ntz", required=True, delivered=False),
    ),
    partitioning=Partitioning("oper_date"),
)

# Postings have no primary key: rows that match on these columns are considered duplicates.
POSTING_VALUE_COLUMNS = [field.name for field in POSTINGS.delivered_fields]

SNAPSHOTS = Table(
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitioning=Partitioning("on_date"),
)

ACCOUNTS = Table(
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitioning=Partitioning("start_year", "year(data_actual_date)", "int"),
)

# The account dimension as written by loads, with lineage columns identifying each source record.
ACCOUNTS_WITH_LINEAGE = replace(
    ACCOUNTS,
    fields=(
        *ACCOUNTS.fields,
        Field("source_arrived_at", "timestamp_ntz", delivered=False),
        Field("source_file_id", "bigint", delivered=False),
        Field("source_line_no", "bigint", delivered=False),
    ),
)

CURRENCIES = Table(
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", max_length=3),
        Field("code_iso_char", "string", max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

LEDGERS = Table(
    "md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1),
        Field("chapter_name", "string", max_length=16),
        Field("section_number", "int"),
        Field("section_name", "string", max_length=22),
        Field("subsection_name", "string", max_length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", max_length=47),
        Field("ledger_account", "bigint", required=True),
        Field("ledger_account_name", "string", max_length=153),
        Field("characteristic", "string", max_length=1),
        Field("is_resident", "int", delivered=False),
        Field("is_reserve", "int", delivered=False),
        Field("is_reserved", "int", delivered=False),
        Field("is_loan", "int", delivered=False),
        Field("is_reserved_assets", "int", delivered=False),
        Field("is_overdue", "int", delivered=False),
        Field("is_interest", "int", delivered=False),
        Field("pair_account", "string", max_length=5, delivered=False),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "int", delivered=False),
        Field("min_term", "string", max_length=1, delivered=False),
        Field("min_term_measure", "string", max_length=1, delivered=False),
        Field("max_term", "string", max_length=1, delivered=False),
        Field("max_term_measure", "string", max_length=1, delivered=False),
        Field("ledger_acc_full_name_translit", "string", max_length=1, delivered=False),
        Field("is_revaluation", "string", max_length=1, delivered=False),
        Field("is_correct", "string", max_length=1, delivered=False),
    ),
    key=("ledger_account", "start_date"),
)

# Raw layer: loans and daily balances from other systems. Any value may be null or duplicated.

DEALS = Table(
    "rd_deal_info",
    (
        Field("deal_rk", "bigint"),
        Field("deal_num", "string"),
        Field("deal_name", "string"),
        Field("deal_sum", MONEY),
        Field("client_rk", "bigint"),
        Field("account_rk", "bigint"),
        Field("agreement_rk", "bigint"),
        Field("deal_start_date", "date"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("deal_type_cd", "string"),
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
    ),
)

HOLIDAY_TERM_FIELDS = (
    Field("loan_holiday_type_cd", "string"),
    Field("loan_holiday_start_date", "date"),
    Field("loan_holiday_finish_date", "date"),
    Field("loan_holiday_fact_finish_date", "date"),
    Field("loan_holiday_finish_flg", "boolean"),
    Field("loan_holiday_last_possible_date", "date"),
)

HOLIDAYS = Table(
    "rd_loan_holiday",
    (
        Field("deal_rk", "bigint"),
        *HOLIDAY_TERM_FIELDS,
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
    ),
)

PRODUCTS = Table(
    "rd_product",
    (
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
    ),
)

RAW_ACCOUNTS = Table(
    "rd_account",
    (
        Field("account_rk", "bigint"),
        Field("department_rk", "bigint"),
        Field("currency_cd", "string"),
    ),
)

RAW_BALANCES = Table(
    "rd_account_balance",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        Field("account_in_sum", MONEY),
        Field("account_out_sum", MONEY),
    ),
)

CURRENCY_NAMES = Table(
    "dict_currency",
    (
        Field("currency_cd", "string"),
        Field("currency_name", "string"),
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
    ),
)

# A dataset's source tables, excluding pending files. Currencies are only delivered as a feed.
SOURCE_TABLES = (
    *(POSTINGS, SNAPSHOTS, ACCOUNTS, RATES, LEDGERS),
    *(DEALS, HOLIDAYS, PRODUCTS, RAW_ACCOUNTS, RAW_BALANCES, CURRENCY_NAMES),
)

# CSV files pending ingestion, one row per file; ``feed`` identifies the target table.
EXTRACT_FILES = Table(
    "extract_file",
    (
        Field("file_id", "bigint", required=True),
        Field("feed", "string", required=True),
        Field("file_name", "string", required=True),
        Field("arrived_at", "timestamp_ntz", required=True),
        Field("file_bytes", "binary", required=True),
    ),
    key=("file_id",),
)

# Additional pending files, split into chunks that are concatenated in ``piece_id`` order.
FILE_PIECES = Table(
    "landing_piece",
    (
        Field("piece_id", "bigint", required=True),
        *EXTRACT_FILES.fields[:-1],
        Field("piece_bytes", "binary", required=True),
    ),
    key=("piece_id",),
)

# Records from files loaded without a declared schema, one row per value.
UNDECLARED_VALUES = Table(
    "rd_undeclared_value",
    (
        Field("feed", "string"),
        Field("file_id", "bigint"),
        Field("line_no", "bigint"),
        Field("column_no", "int"),
        Field("column_name", "string"),
        Field("inferred_type", "string"),
        Field("integer_value", "bigint"),
        Field("decimal_value", MONEY),
        Field("text_value", "string"),
    ),
    key=("file_id", "line_no", "column_no"),
)

# Marts.

TURNOVER = Table(
    "dm_account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    partitioning=Partitioning("on_date"),
)

# Turnover including all movements. Stores the applied rate so it can be restated independently.
MOVEMENTS = Table(
    "dm_account_movement_f",
    (*TURNOVER.fields, Field("currency_rk", "bigint"), Field("rate", RATE)),
    key=("on_date", "account_rk"),
    partitioning=Partitioning("on_date"),
)

BALANCES = Table(
    "dm_account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    partitioning=Partitioning("on_date"),
)

# Seed dates and period start dates of the balance mart.
BALANCE_STARTS = Table(
    "dm_balance_start",
    (Field("on_date", "date"), Field("is_seed", "boolean")),
    key=("on_date",),
    partitioning=Partitioning("on_date"),
)

# Accounts excluded from the balances of the period starting on ``from_date``, with the reason.
# ``carried_forward`` marks accounts already rejected in the previous period.
REJECTED_ACCOUNTS = Table(
    "dm_rejected_account",
    (
        Field("from_date", "date"),
        Field("account_rk", "bigint"),
        Field("reason", "string"),
        Field("carried_forward", "boolean"),
    ),
    key=("from_date", "account_rk"),
    partitioning=Partitioning("from_date"),
)

FORM101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM101_CURRENCY_CLASSES = ("rub", "val", "total")

FORM101 = Table(
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string", max_length=1),
        Field("ledger_account", "string", max_length=5),
        Field("characteristic", "string", max_length=1),
        *(
            Field(f"{measure}_{currency_class}", MONEY)
            for measure in FORM101_MEASURES
            for currency_class in FORM101_CURRENCY_CLASSES
        ),
    ),
    partitioning=Partitioning("from_date"),
)

FORM101_COPY = Table("dm_f101_round_f_v2", FORM101.fields)

LOAN_HOLIDAY_MART = Table(
    "dm_loan_holiday_info",
    (
        Field("deal_rk", "bigint"),
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
        Field("agreement_rk", "bigint"),
        Field("client_rk", "bigint"),
        Field("department_rk", "bigint"),
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        Field("deal_type_cd", "string"),
        Field("deal_start_date", "date"),
        Field("deal_name", "string"),
        Field("deal_number", "string"),
        Field("deal_sum", MONEY),
        *HOLIDAY_TERM_FIELDS,
    ),
)

DAILY_BALANCE_MART = Table(
    "dm_account_balance_turnover",
    (
        Field("account_rk", "bigint"),
        Field("currency_name", "string"),
        Field("department_rk", "bigint"),
        Field("effective_date", "date"),
        Field("account_in_sum", MONEY),
        Field("account_out_sum", MONEY),
    ),
)

ACCOUNT_HISTORY = replace(ACCOUNTS, name="dm_account_history")

# Audit tables of changes made by correction jobs. Rows from the same run share a ``listed_at``.

LISTED_AT = Field("listed_at", "timestamp_ntz")

RERUN_DAYS = Table(
    "chg_rerun_day",
    (
        Field("on_date", "date"),
        Field("late_postings", "bigint"),
        Field("rows_before", "bigint"),
        Field("rows_after", "bigint"),
        Field("credit_rub_before", MONEY),
        Field("credit_rub_after", MONEY),
        Field("debet_rub_before", MONEY),
        Field("debet_rub_after", MONEY),
        LISTED_AT,
    ),
)

RESTATED_BALANCES = Table(
    "chg_restated_balance",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("balance_before", MONEY),
        Field("balance_after", MONEY),
        Field("balance_rub_before", MONEY),
        Field("balance_rub_after", MONEY),
        LISTED_AT,
    ),
)

RESTATED_MOVEMENTS = Table(
    "chg_restated_movement",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("rate_before", RATE),
        Field("rate_after", RATE),
        Field("credit_rub_change", MONEY),
        Field("debet_rub_change", MONEY),
        LISTED_AT,
    ),
)

MERGED_DEALS = Table(
    "chg_merged_deal", (*DEALS.fields, Field("copies", "bigint"), LISTED_AT)
)

# Exports.

FORM101_EXPORT = Table("export_f101", FORM101.fields, csv=CsvDialect(";"))

POSTING_ARCHIVE = Table(
    "export_postings",
    POSTINGS.delivered_fields,
    partitioning=Partitioning("day", "oper_date"),
    csv=CsvDialect(";", "dd-MM-yyyy"),
)

# Logs.

LOAD_LOG = Table(
    "data_load_log",
    (
        Field("id", "bigint", required=True),
        Field("run_id", "string", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("end_time", "timestamp_ntz", required=True),
        Field("status", "string", required=True),
        Field("error_message", "string"),
        Field("feed", "string"),
        Field("file_id", "bigint"),
        Field("file_name", "string", required=True),
        Field("arrived_at", "timestamp_ntz"),
        Field("record_count", "bigint"),
        Field("inserted_count", "bigint"),
        Field("updated_count", "bigint"),
        Field("skipped_count", "bigint"),
        Field("created_at", "timestamp_ntz", required=True),
    ),
    key=("run_id", "id"),
)

PROCEDURE_LOG = Table(
    "proc_log",
    (
        Field("log_id", "bigint", required=True),
        Field("proc_name", "string", required=True),
        Field("on_date", "date"),
        Field("start_time", "timestamp_ntz", required=True),
        Field("end_time", "timestamp_ntz"),
        Field("duration", "interval day to second"),
        Field("row_count", "bigint"),
    ),
    key=("log_id",),
)

QUARANTINED_RECORDS = Table(
    "quarantined_record",
    (
        Field("file_id", "bigint"),
        Field("line_no", "bigint"),
        Field("feed", "string"),
        Field("reason", "string"),
        Field("column_name", "string"),
        Field("line_bytes", "binary"),
    ),
    key=("file_id", "line_no"),
)

"""CSV feed definitions: the target table, file format and load mode of each feed."""

from dataclasses import dataclass
from enum import Enum

from saldora import tables
from saldora.schema import CsvDialect, Table

UTF8_ONLY = ("utf-8",)

# Encodings that the loan systems may use, in detection order.
SUPPORTED_ENCODINGS = ("utf-8", "windows-1251", "cp1252", "iso-8859-1")


class LoadMode(Enum):
    """How a file is loaded: append its rows, upsert them by key, or fully refresh the table."""

    APPEND = "append"
    UPSERT = "upsert"
    REFRESH = "refresh"


@dataclass(frozen=True)
class Feed:
    """A CSV feed. Fields map by position to ``table.delivered_fields``; the header is ignored.

    If set, ``traced`` is the variant of the table with lineage columns, and upserts write to it.
    Each row then tracks its source record and is overwritten only by a later one, regardless of
    the order in which files are loaded.
    """

    table: Table
    mode: LoadMode
    dialect: CsvDialect
    encodings: tuple[str, ...] = UTF8_ONLY
    traced: Table | None = None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def rewrites_days(self) -> bool:
        """Whether the feed upserts into daily partitions keyed by each record's first field."""
        if self.mode is not LoadMode.UPSERT or self.table.partitioning is None:
            return False
        first_field = self.table.delivered_fields[0]
        return (
            first_field.type == "date"
            and first_field.name == self.table.partitioning.expression
        )


SNAPSHOTS = Feed(tables.SNAPSHOTS, LoadMode.UPSERT, CsvDialect(";", "dd.MM.yyyy"))
POSTINGS = Feed(tables.POSTINGS, LoadMode.APPEND, CsvDialect(";", "dd-MM-yyyy"))
ACCOUNTS = Feed(
    tables.ACCOUNTS,
    LoadMode.UPSERT,
    CsvDialect(";"),
    traced=tables.ACCOUNTS_WITH_LINEAGE,
)
CURRENCIES = Feed(tables.CURRENCIES, LoadMode.UPSERT, CsvDialect(";"))
RATES = Feed(tables.RATES, LoadMode.UPSERT, CsvDialect(";"))
LEDGERS = Feed(tables.LEDGERS, LoadMode.UPSERT, CsvDialect(";"))
DEALS = Feed(tables.DEALS, LoadMode.APPEND, CsvDialect(","), SUPPORTED_ENCODINGS)
PRODUCTS = Feed(tables.PRODUCTS, LoadMode.REFRESH, CsvDialect(","), SUPPORTED_ENCODINGS)

DETAIL_LAYER_FEEDS = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGERS)
LOAN_FEEDS = (DEALS, PRODUCTS)
REGULAR_FEEDS = (*DETAIL_LAYER_FEEDS, *LOAN_FEEDS)

# The currency lookup table is maintained manually and loaded only when it changes.
CURRENCY_NAMES = Feed(
    tables.CURRENCY_NAMES, LoadMode.REFRESH, CsvDialect(","), SUPPORTED_ENCODINGS
)
ALL_FEEDS = (*REGULAR_FEEDS, CURRENCY_NAMES)

# Re-imports the exported report; not delivered by an upstream system.
FORM101_COPY = Feed(tables.FORM101_COPY, LoadMode.REFRESH, tables.FORM101_EXPORT.csv)

"""Generate a small, deterministic dataset with as many edge cases as the schemas allow.

All data is synthetic, including the deliberately corrupted CSV files. Keys, dates and amounts
are drawn from small ranges to force frequent collisions.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from saldora import tables
from saldora.sources.feeds import CURRENCY_NAMES, REGULAR_FEEDS, SNAPSHOTS, Feed
from tests.support.rows import write_dataset

YEAR_END = date(2017, 12, 31)
DAYS = [
    YEAR_END + timedelta(days=n)
    for n in (-3, *range(13), 30, 31, 32, 45, 59, 60, 61, 90, 91)
]
LOAN_DAYS = [
    date(2016, 2, 1),
    date(2016, 2, 29),
    date(2017, 6, 30),
    date(2017, 7, 1),
    *DAYS[-2:],
]
ACCOUNT_KEYS = [-5, 0, *range(1, 28), 5_600_000_001]
LEDGER_KEYS = [30102, 30109, 40702, 47423, 45201, 60301, 404]
AMOUNTS = [
    "0",
    "1",
    "100",
    "100",
    "-7.5",
    "0.00000001",
    "0.33333333",
    "987654321.12345678",
]
NAMES = ["Вклад", "вклад ", "a,b;c", 'say "hi"', "", "Ёж", "Zoe"]
BAD_FIELDS = [
    *(
        "",
        '""',
        " ",
        " 1",
        "1 ",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1,5",
        "007",
        "-0",
        "٣",
        "NaN",
        "null",
    ),
    *(
        "9223372036854775808",
        "2147483648",
        "999999.999999995",
        "999999999999999.999999995",
    ),
    *(
        "2018-02-30",
        "31.04.2018",
        "29-02-2018",
        "18-1-1",
        "0000-01-01",
        "2018-1-1 ",
        "2018-01",
    ),
    *(
        '"open',
        '"shut"late',
        'mid"dle',
        '"a""b"',
        '"',
        "x" * 200,
        "😀",
        "яя",
        "a\rb",
        "1\r",
    ),
]


def write_edge_case_dataset(
    output_dir: Path, seed: int, null_fraction: float = 0.12, scale: float = 1
) -> str:
    generator = EdgeCaseGenerator(seed, null_fraction)
    row_counts = {
        tables.POSTINGS: 1500,
        tables.SNAPSHOTS: 90,
        tables.ACCOUNTS: 50,
        tables.RATES: 25,
        tables.LEDGERS: 10,
        tables.DEALS: 120,
        tables.HOLIDAYS: 80,
        tables.PRODUCTS: 25,
        tables.RAW_ACCOUNTS: 12,
        tables.RAW_BALANCES: 200,
        tables.CURRENCY_NAMES: 5,
    }
    rows_by_table = {
        table: generator.rows(table, int(count * scale))
        for table, count in row_counts.items()
    }
    rows_by_table |= {
        tables.EXTRACT_FILES: generator.files(),
        tables.FILE_PIECES: generator.pieces(),
    }
    return write_dataset(output_dir, rows_by_table)


class EdgeCaseGenerator:
    def __init__(self, seed: int, null_fraction: float):
        self.random = random.Random(seed)
        self.null_share = null_fraction

    def pick(self, *options):
        return self.random.choice(options)

    def rows(self, table, count: int) -> list[dict]:
        rows = [self.row(table) for _ in range(count)]
        if table.key:
            return list(
                {tuple(row[name] for name in table.key): row for row in rows}.values()
            )
        return rows + self.random.choices(rows, k=count // 5)

    def row(self, table) -> dict:
        row = dict.fromkeys(table.columns)
        for field in table.fields:
            if field.required or self.random.random() > self.null_share:
                row[field.name] = self.value(field)
        if table is tables.POSTINGS:
            delay = timedelta(
                days=self.pick(0, 0, 0, 1, 2, 30, 90), minutes=self.pick(0, 59, 60)
            )
            row["loaded_at"] = datetime.combine(row["oper_date"], time()) + delay
            row["credit_account_rk"] = self.pick(1, *[row["credit_account_rk"]] * 2)
        if table is tables.RATES and self.random.random() > 0.2:
            row["data_actual_end_date"] = row["data_actual_date"] + timedelta(
                self.pick(0, 1, 1, 2)
            )
        return row

    def value(self, field):
        name = field.name
        if field.type == "date":
            if name == "on_date":
                return self.pick(YEAR_END, self.pick(*DAYS))
            is_loan_date = name.startswith(
                ("effective_from", "effective_to", "loan", "deal")
            )
            days = LOAN_DAYS if is_loan_date else DAYS
            sentinel_dates = [date(2999, 12, 31), date(9999, 12, 31)] * (len(days) // 6)
            return self.pick(
                *days,
                *(sentinel_dates if name.endswith(("end_date", "to_date")) else ()),
            )
        if name == "reduced_cource":
            return Decimal(self.pick("0.5", "1", "57.60020001", "0.00000005"))
        if field.type.startswith("decimal"):
            return Decimal(self.pick(*AMOUNTS))
        if name.endswith("account_rk"):
            return self.pick(*ACCOUNT_KEYS)
        if name == "ledger_account":
            return self.pick(*LEDGER_KEYS)
        if name == "account_number":
            return str(self.pick(*LEDGER_KEYS, 99999)) + self.pick(
                "", "810000000000001"
            )
        if field.max_length == 1:
            return self.pick("А", "А", "А", "П", "П", "A", ";", '"', " ", "")
        if field.max_length == 3 or name == "currency_cd":
            return self.pick("643", "810", "840", "007", "7")
        if field.type == "string":
            return self.pick(*NAMES)[: field.max_length]
        if field.type == "boolean":
            return self.pick(True, False)
        return self.random.randrange(25 if name == "deal_rk" else 4)

    def files(self) -> list[tuple]:
        source_files = [("unheard_of", b"A;B\n1;2\n")]
        for feed in REGULAR_FEEDS:
            contents = [
                self.file(feed, error_count) for error_count in (0, 0, 0, 0, 1, 60)
            ]
            contents += [
                contents[0],
                contents[4],
                b"",
                b"\r\n\n",
                b"\xef\xbb\xbf",
                b"\xffhead",
            ]
            source_files += [(feed.name, content) for content in contents]
        self.random.shuffle(source_files)
        return [
            (file_id, feed, f"{feed}_{file_id % 3}.csv", self.arrival(content), content)
            for file_id, (feed, content) in enumerate(source_files)
        ]

    def pieces(self) -> list[tuple]:
        """Generate file chunks split without regard to record or character boundaries.

        File IDs overlap with those of unchunked files. Only the first chunk has the feed name.
        """
        error_counts = [
            (CURRENCY_NAMES, 0),
            (CURRENCY_NAMES, 0),
            (CURRENCY_NAMES, 60),
            (SNAPSHOTS, 0),
        ]
        source_files = [
            (feed.name, self.file(feed, count)) for feed, count in error_counts
        ]
        source_files += [(SNAPSHOTS.name, b""), ("no/such feed", b"A\n")]
        return [
            (
                10 * offset + file_id,
                file_id,
                "?" if offset else feed,
                "_a/b:c.gz",
                self.arrival(content),
                chunk,
            )
            for file_id, (feed, content) in enumerate(source_files)
            for offset in range(0, len(content) + 1, 97)
            for chunk in [content[offset : offset + 97]]
        ]

    def arrival(self, content: bytes) -> datetime:
        """Return an arrival timestamp for a file.

        Files without records arrive first so that they are never the last full refresh applied.
        """
        return datetime(2018, 4, self.pick(11, 12, 13) if len(content) > 9 else 10)

    def file(self, feed: Feed, error_count: int) -> bytes:
        fields = feed.table.delivered_fields
        separator = feed.dialect.separator
        records = [self.row(feed.table) for _ in range(15 + error_count)]
        csv_rows = [
            [self.cell(record[f.name], f, feed) for f in fields] for record in records
        ]
        for row in self.random.sample(csv_rows, error_count):
            index = self.random.randrange(len(row))
            row[index : index + self.pick(0, 1, 1, 1, 1, 2)] = [self.pick(*BAD_FIELDS)]
        encoding = self.pick(*feed.encodings)
        header = separator.join(
            self.pick(f.name, f'"{f.name.upper()}"') for f in fields
        ).encode()
        header += {"cp1252": b"\x98", "iso-8859-1": b"\x98\x81"}.get(encoding, b"")
        row_encoding = "utf-8" if encoding == "utf-8" else "windows-1251"
        lines = [
            header,
            *(separator.join(row).encode(row_encoding, "replace") for row in csv_rows),
        ]
        if error_count > 1:
            lines.append(lines[-1] + b"\xd0")
        for _ in range(2):
            lines.insert(self.pick(0, 1, 5), b"")
        line_ending = self.pick(b"\n", b"\r\n")
        return (
            self.pick(b"", b"\xef\xbb\xbf")
            + line_ending.join(lines)
            + self.pick(b"", line_ending)
        )

    def cell(self, value, field, feed: Feed) -> str:
        if isinstance(value, date):
            width = self.pick(1, 2)
            text = feed.dialect.date_format.replace("yyyy", str(value.year))
            text = text.replace("MM", f"{value.month:0{width}}")
            text = text.replace("dd", f"{value.day:0{width}}")
        elif isinstance(value, Decimal):
            text = self.pick(f"{value:f}", f"{value:.8f}5", f"{value:.8f}49")
        else:
            text = (
                "" if value is None else str(value) or ("?" if field.required else "")
            )
        if '"' in text or feed.dialect.separator in text or self.random.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text

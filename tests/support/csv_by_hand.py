"""Pure-Python, row-by-row reference implementation of CSV parsing, validation and loading."""

import csv
import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from saldora.schema import MONEY, RATE
from saldora.sources.feeds import ALL_FEEDS, Feed, LoadMode
from saldora.tables import EXTRACT_FILES, FILE_PIECES
from tests.support.rows import read_dataset_rows

FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}
NUMERIC_LIMITS = {"int": 2**31, "bigint": 2**63, MONEY: 10**15, RATE: 10**6}

# Private-use placeholder for a bare CR, which csv.reader would treat as a line ending.
CR_PLACEHOLDER = "\ue000"


@dataclass
class ParsedFile:
    row: dict
    encoding: str | None
    split_lines: list[list[str | None] | None]
    records: list[dict]
    faults: list[tuple]
    line_numbers: list[int]

    @property
    def file_id(self) -> int:
        return self.row["file_id"]

    @property
    def sound(self) -> bool:
        return bool(self.split_lines) and not self.faults


def read_files(data_dir: str, *feeds: Feed) -> list[ParsedFile]:
    """Read and parse the dataset's files for ``feeds``, in arrival order."""
    rows = [
        r
        for r in read_dataset_rows(data_dir, EXTRACT_FILES)
        if FEEDS_BY_NAME.get(r["feed"]) in feeds
    ]
    return [
        parse_file(r)
        for r in sorted(rows, key=lambda r: (r["arrived_at"], r["file_id"]))
    ]


def read_chunked_files(data_dir: str) -> list[dict]:
    """Reassemble the dataset's chunked files into rows compatible with ``EXTRACT_FILES``."""
    files = {}
    for chunk in sorted(
        read_dataset_rows(data_dir, FILE_PIECES), key=lambda row: row["piece_id"]
    ):
        file = files.setdefault(chunk["file_id"], {**chunk, "file_bytes": b""})
        file["file_bytes"] += chunk["piece_bytes"]
    return sorted(files.values(), key=lambda row: (row["arrived_at"], row["file_id"]))


def parse_file(row: dict) -> ParsedFile:
    feed = FEEDS_BY_NAME[row["feed"]]
    content = row["file_bytes"]
    encoding = next(
        (name for name in feed.encodings if decode(content, name) is not None), None
    )
    result = ParsedFile(row, encoding, [], [], [], [])
    for line_no, line in enumerate(
        re.split(rb"\r?\n", content.removeprefix(b"\xef\xbb\xbf")), 1
    ):
        if not line:
            continue
        result.line_numbers.append(line_no)
        text = decode(line, encoding or "utf-8")
        result.split_lines.append(
            None if text is None else split(text, feed.dialect.separator)
        )
        if len(result.split_lines) > 1:
            try:
                result.records.append(parse_record(text, result.split_lines[-1], feed))
            except ValueError as error:
                result.faults.append((line_no, *error.args, line))
    return result


def load(
    table_rows: list[dict], files: list[ParsedFile], feed: Feed
) -> tuple[list[dict], dict]:
    """Load the valid ``files`` and return the resulting rows and insert counts by ``file_id``."""
    table = feed.table
    insert_counts = {file.file_id: 0 for file in files}
    rows_by_key = {tuple(row[name] for name in table.key): row for row in table_rows}
    for file in (file for file in files if file.sound):
        if feed.mode is LoadMode.REFRESH:
            table_rows = file.records
        elif feed.mode is LoadMode.APPEND:
            table_rows = table_rows + [
                {**r, "loaded_at": file.row["arrived_at"]} for r in file.records
            ]
        else:
            for record in file.records:
                key = tuple(record[name] for name in table.key)
                insert_counts[file.file_id] += key not in rows_by_key
                rows_by_key[key] = {**rows_by_key.get(key, {}), **record}
            table_rows = list(rows_by_key.values())
    return [
        {name: row.get(name) for name in table.columns} for row in table_rows
    ], insert_counts


def build_expected_table(data_dir: str, feed: Feed) -> list[dict]:
    return load(
        read_dataset_rows(data_dir, feed.table), read_files(data_dir, feed), feed
    )[0]


def decode(content: bytes, encoding: str) -> str | None:
    with suppress(UnicodeDecodeError):
        return content.decode(encoding)
    return None


def split(text: str, separator: str) -> list[str | None] | None:
    with suppress(csv.Error):
        cells = next(
            csv.reader(
                [text.replace("\r", CR_PLACEHOLDER)], delimiter=separator, strict=True
            )
        )
        return [cell.replace(CR_PLACEHOLDER, "\r") or None for cell in cells]
    return None


def parse_record(text: str | None, cells: list | None, feed: Feed) -> dict:
    fields = feed.table.delivered_fields
    if text is None:
        raise ValueError("encoding", None)
    if cells is None or len(cells) != len(fields):
        raise ValueError("field_count", None)
    record = {}
    for field, cell in zip(fields, cells):
        record[field.name] = cell and parse_value(
            cell, field.type, feed.dialect.date_format
        )
        if cell is None and field.required:
            raise ValueError("required", field.name)
        if cell is not None and record[field.name] is None:
            raise ValueError("type", field.name)
        if cell is not None and field.max_length and len(cell) > field.max_length:
            raise ValueError("length", field.name)
    return record


def parse_value(text: str, value_type: str, date_format: str = ""):
    """Parse ``text`` as ``value_type``, returning None if it is invalid or out of range."""
    if value_type == "string":
        return text
    if value_type == "date" and re.fullmatch(r"[0-9.-]+", text):
        pattern = (
            date_format.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
        )
        with suppress(ValueError):
            return datetime.strptime(text, pattern).date()
    if value_type in ("int", "bigint") and re.fullmatch(r"-?[0-9]+", text):
        return (
            int(text)
            if -NUMERIC_LIMITS[value_type] <= int(text) < NUMERIC_LIMITS[value_type]
            else None
        )
    if value_type in (MONEY, RATE) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        with localcontext(prec=500):
            value = Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)
            return value if abs(value) < NUMERIC_LIMITS[value_type] else None
    return None

"""Strict CSV field parsing, built as composable SQL expression strings.

Spark's CSV reader is too permissive for ledger data: it closes unterminated quotes, drops the comma
from ``12,50`` and accepts ``1e3``. A load must reject such a file and report the reason.
"""

from collections.abc import Mapping, Sequence

from saldora.schema import ISO_DATE_FORMAT, MONEY, RATE, CsvDialect, Field

QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
DATE_PART_PATTERNS = {
    "dd": "([0-9]{1,2})",
    "MM": "([0-9]{1,2})",
    "yyyy": "((?!0000)[0-9]{4})",
}

# The fast path matches only numbers too short to overflow their type and dates other than Feb 29.
FAST_PATH_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    MONEY: r"-?[0-9]{1,14}+(?:\.[0-9]++)?+",
    RATE: r"-?[0-9]{1,5}+(?:\.[0-9]++)?+",
}
FAST_PATH_DATE_PATTERNS = (
    {"dd": "(?:1[0-9]|2[0-8]|0?[1-9])", "MM": "(?:1[0-2]|0?[1-9])"},
    {"dd": "(?:29|30)", "MM": "(?:1[0-2]|0?[13-9])"},
    {"dd": "31", "MM": "(?:1[02]|0?[13578])"},
)


def passes_fast_validation(
    line: str, fields: Sequence[Field], dialect: CsvDialect
) -> str:
    """Build a single-regex predicate that matches nearly all valid records and no invalid ones.

    Matching records can skip the much slower per-field validation.
    """

    def build_field_pattern(field: Field) -> str:
        if field.type == "date":
            return "|".join(
                _expand_date_format(dialect.date_format, DATE_PART_PATTERNS | d)
                for d in FAST_PATH_DATE_PATTERNS
            )
        if field.type == "string":
            quantifier = f"{{1,{field.max_length or ''}}}+"
            return f'[^"{dialect.separator}]{quantifier}|"[^"]{quantifier}"'
        return FAST_PATH_NUMBER_PATTERNS[field.type]

    record_pattern = dialect.separator.join(
        f"(?:{build_field_pattern(f)}){'' if f.required else '?'}" for f in fields
    )
    return rf"{line} rlike r'\A{record_pattern}\z'"


def split_fields(line: str, separator: str) -> str:
    """Split a line into an array of fields, preserving quotes; null if a quote is unterminated."""
    field_pattern = f'({QUOTED_FIELD}|[^"{separator}][^{separator}]*+|){separator}'
    terminated_line = f"concat({line}, '{separator}')"
    return (
        f"case when not contains({line}, '\"') then split({line}, '{separator}')"
        rf" when {terminated_line} rlike r'\A(?:{field_pattern})++\z'"
        f" then regexp_extract_all({terminated_line}, r'{field_pattern}', 1) end"
    )


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled ones; null if the field is empty."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""case when {field} in ('', '""') then null"""
        f""" when startswith({field}, '"') then {unquoted} else {field} end"""
    )


def cast_field(text: str, value_type: str, date_format: str = ISO_DATE_FORMAT) -> str:
    """Cast a field that passes ``is_of_type``. Decimals are rounded half away from zero."""
    if value_type == "date" and date_format != ISO_DATE_FORMAT:
        text = _to_iso_order(text, date_format)
    return f"try_cast({text} as {value_type})"


def is_of_type(text: str, value_type: str, date_format: str = ISO_DATE_FORMAT) -> str:
    """Check that non-null text matches the strict format of ``value_type`` and is in range."""
    if value_type == "string":
        return "true"
    if value_type == "date":
        pattern = _date_pattern(date_format)
    else:
        pattern = (
            DECIMAL_PATTERN if value_type.startswith("decimal") else INTEGER_PATTERN
        )
    value = cast_field(text, value_type, date_format)
    return f"({text} rlike r'{pattern}' and {value} is not null)"


def _date_pattern(date_format: str) -> str:
    """Build an anchored regex for ``date_format``. Days and months may have one or two digits."""
    return rf"\A{_expand_date_format(date_format, DATE_PART_PATTERNS)}\z"


def _expand_date_format(date_format: str, part_patterns: Mapping[str, str]) -> str:
    pattern = date_format.replace(".", r"\.")
    for part, part_pattern in part_patterns.items():
        pattern = pattern.replace(part, part_pattern)
    return pattern


def _to_iso_order(text: str, date_format: str) -> str:
    """Reorder a date string to year-month-day.

    Formats with one kind of separator are split on it, which is much faster than a regex.
    """
    parts = sorted(DATE_PART_PATTERNS, key=date_format.index)
    positions = [parts.index(part) + 1 for part in ("yyyy", "MM", "dd")]
    for sep in ".-/":
        if date_format == sep.join(parts):
            prefixes = (
                f"substring_index({text}, '{sep}', {position})"
                for position in positions
            )
            return " || '-' || ".join(
                f"substring_index({prefix}, '{sep}', -1)" for prefix in prefixes
            )
    replacement = "-".join(f"${position}" for position in positions)
    return f"regexp_replace({text}, r'{_date_pattern(date_format)}', '{replacement}')"

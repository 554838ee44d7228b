"""Character set detection and decoding with built-in expressions.

Spark decodes only a few character sets. One is ISO-8859-1, which maps every byte to the code point
of the same value. Files are therefore split into lines in that lossless *raw* form, and each line
is then mapped to the characters of its actual encoding.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, translate, try_validate_utf8, when

UTF8 = "utf-8"
RAW_ENCODING = "iso-8859-1"
UTF8_BOM = "X'EFBBBF'"


def is_decodable(content: str, encoding: str) -> str:
    """Build a SQL predicate that checks whether binary ``content`` is valid in ``encoding``."""
    if encoding == UTF8:
        return f"is_valid_utf8(string({content}))"
    undefined_bytes = sorted(set(range(128, 256)) - set(_build_non_ascii_map(encoding)))
    return (
        " and ".join(
            f"not contains({content}, X'{byte:X}')" for byte in undefined_bytes
        )
        or "true"
    )


def first_matching_encoding(conditions: Mapping[str, str]) -> Column:
    """Return the first encoding whose condition is true, or null if none matches."""
    cases = " ".join(
        f"when {condition} then '{name}'" for name, condition in conditions.items()
    )
    return expr(f"case {cases} end").alias("encoding")


def to_raw_text(content: str) -> Column:
    """Decode binary ``content`` to raw text, stripping any leading UTF-8 byte-order mark."""
    without_bom = (
        f"if(startswith({content}, {UTF8_BOM}), substring({content}, 4), {content})"
    )
    return expr(f"decode({without_bom}, '{RAW_ENCODING}')")


def to_raw_bytes(raw_text: str) -> Column:
    return expr(f"encode({raw_text}, '{RAW_ENCODING}')")


def decode_raw(
    raw_text: str, encoding_column: str, single_byte_encodings: Sequence[str]
) -> Column:
    """Decode raw text with each row's encoding, falling back to UTF-8 (null if invalid)."""
    is_ascii = f"octet_length({raw_text}) = length({raw_text})"
    decoded = when(
        expr(f"{is_ascii} or {encoding_column} = '{RAW_ENCODING}'"), col(raw_text)
    )
    for encoding in sorted(set(single_byte_encodings) - {RAW_ENCODING, UTF8}):
        char_map = _build_non_ascii_map(encoding)
        translated = translate(
            raw_text, "".join(map(chr, char_map)), "".join(char_map.values())
        )
        decoded = decoded.when(col(encoding_column) == encoding, translated)
    return decoded.otherwise(try_validate_utf8(to_raw_bytes(raw_text).cast("string")))


def _build_non_ascii_map(encoding: str) -> dict[int, str]:
    """Map each non-ASCII byte defined by a single-byte encoding to its character."""
    decoded = {
        byte: bytes([byte]).decode(encoding, errors="ignore")
        for byte in range(128, 256)
    }
    return {byte: character for byte, character in decoded.items() if character}

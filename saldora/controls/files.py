"""Pre-load validation of incoming CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from saldora.operators.skew import salted_join
from saldora.session import checkpoint
from saldora.sources.deliveries import split_files_into_lines
from saldora.sources.extracts import check_files
from saldora.sources.feeds import REGULAR_FEEDS, Feed


def validate_files(
    files: DataFrame, feeds: Sequence[Feed] = REGULAR_FEEDS
) -> DataFrame:
    """Return the ``check_files`` results with each file's ``digest`` and ``resent`` flag."""
    return flag_resent_files(
        checkpoint(check_files(split_files_into_lines(with_digest(files)), feeds))
    )


def with_digest(files: DataFrame) -> DataFrame:
    return files.withColumn("digest", sha2("file_bytes", 256))


def flag_resent_files(files: DataFrame) -> DataFrame:
    """Flag a file as ``resent`` if its feed already received the same ``digest`` under any name."""
    content_keys = ["feed", "digest"]
    originals = files.groupBy(*content_keys).agg(
        expr("min(struct(arrived_at, file_id)).file_id as original_id")
    )
    return salted_join(
        files, originals, content_keys, "left", by=["file_id"]
    ).selectExpr(
        "* except (original_id)", "coalesce(file_id != original_id, false) as resent"
    )

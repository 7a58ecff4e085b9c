"""Read raw JSON documents saved from the line service, one response body per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    substring_index,
    try_validate_utf8,
    xxhash64,
)

from wayline.functions.dates import cast_to_date, start_of_day
from wayline.sources.small_files import whole_files
from wayline.storage.scratch import MaterializedResult, save

_DATED_FILENAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})_(-?\d+)\."


def read_documents(spark: SparkSession, path: str) -> MaterializedResult:
    """Read a file or directory as HTTP 200 responses, using each file's path as its `url`.

    A file name like `2022-12-20_17.json` supplies the run date and response ID used
    to order documents. Other files are dated by modification time. Files with
    invalid UTF-8 get a null body, and empty files are skipped.

    Each file is opened once. The result stays in scratch storage until it is discarded.
    """
    with whole_files(spark, path) as files:
        return save(_to_responses(files), "responses")


def _to_responses(files: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    parsed_date = regexp_extract(file_name, _DATED_FILENAME_PATTERN, 1).try_cast("date")
    parsed_id = regexp_extract(file_name, _DATED_FILENAME_PATTERN, 2).try_cast("bigint")
    modified_at = expr("timestampadd(SECOND, modified, TIMESTAMP_NTZ '1970-01-01')")
    fetched_at = coalesce(start_of_day(parsed_date), modified_at)
    return files.select(
        coalesce(parsed_id, xxhash64("path")).alias("response_id"),
        cast_to_date(fetched_at).alias("ds"),
        col("path").alias("url"),
        lit(200).alias("http_status"),
        fetched_at.alias("fetched_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )

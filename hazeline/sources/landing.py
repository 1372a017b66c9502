"""Read feed responses from the landing zone: a table, or a directory of raw responses saved by a fetcher.

A JDBC or ``.parquet`` location is read as a ``feed_responses`` table. Any other location is a directory of optionally
gzipped ``source=<feed>/poll=<number>/page-<number>.json`` files. A file's modification time is used as its fetch time,
and files must be moved into place atomically. A file that does not match the pattern gets its path as its source, so
it is treated as a response from an unknown source: loads count it and ``skipped_responses`` lists it.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hazeline.schemas import FEED_RESPONSES_SCHEMA
from hazeline.sources.catalog import is_table, open_validated_table
from hazeline.sources.feeds import ALL_SOURCES
from hazeline.sources.tables import batch_size_option, stream_parquet

# Files don't record the requested row limit, so assume the paginated feed's maximum page size.
ROW_LIMIT = 1000

MISNAMED = "misnamed"

_FILE_PATTERN = r"/source=([^/]+)/poll=(\d+)/page-(\d+)\.json(?:\.gz)?$"
_MAX_ORDERED_PAGES = 10_000


def read_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read all responses in the landing zone as a batch DataFrame."""
    if is_table(location):
        return open_validated_table(spark, location, "feed_responses")
    return _read_response_files(spark.read, location)


def stream_responses(spark: SparkSession, location: str) -> DataFrame:
    """Stream responses as they arrive in the landing zone."""
    if is_table(location):
        return stream_parquet(
            spark, location, FEED_RESPONSES_SCHEMA, **batch_size_option(spark)
        )
    return _read_response_files(
        spark.readStream.options(**batch_size_option(spark)), location
    )


def _read_response_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    files_df = (
        reader.options(wholetext="true", recursiveFileLookup="true")
        .format("text")
        .load(str(landing_dir))
    )
    path = F.col("_metadata.file_path")
    source = F.regexp_extract(path, _FILE_PATTERN, 1)
    poll_id = F.regexp_extract(path, _FILE_PATTERN, 2).try_cast("bigint")
    page = F.regexp_extract(path, _FILE_PATTERN, 3).try_cast("int")
    is_valid_path = poll_id.isNotNull() & page.isNotNull()
    return files_df.select(
        _response_id(
            source,
            poll_id,
            page,
            F.when(is_valid_path, F.concat_ws("/", source, poll_id, page)).otherwise(
                path
            ),
        ),
        F.coalesce(poll_id, F.lit(-1)).alias("poll_id"),
        F.when(is_valid_path, source).otherwise(path).alias("source"),
        F.coalesce(page, F.lit(0)).alias("page"),
        F.lit(ROW_LIMIT).alias("row_limit"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.when(is_valid_path, "ok").otherwise(MISNAMED).alias("outcome"),
        F.col("value").alias("body"),
    )


def _response_id(
    source: Column, poll_id: Column, page: Column, file_key: Column
) -> Column:
    """Build an id that increases with poll and page, or a negative hash of ``file_key`` if they can't be encoded."""
    feed_index = F.array_position(F.lit(list(ALL_SOURCES)), source)
    page_key = F.try_add(
        F.try_multiply(poll_id, F.lit(_MAX_ORDERED_PAGES)),
        F.when((page < _MAX_ORDERED_PAGES) & (feed_index > 0), page),
    )
    ordered_id = F.try_add(
        F.try_multiply(page_key, F.lit(len(ALL_SOURCES) + 1)), feed_index
    )
    return F.coalesce(
        ordered_id, F.bitwise_not(F.shiftrightunsigned(F.xxhash64(file_key), 1))
    ).alias("response_id")

"""Read and write WARC archives as a DataFrame of chunks, with one row per record ID and chunk number.

Payloads of any size are streamed as rows of bounded size, and their digests are computed incrementally across chunks.
Executors open the files directly, so directories must be on shared storage that Arrow supports: a mounted path,
``hdfs://``, ``s3://``, ``s3a://`` or ``gs://``.
"""

import gzip
import io
import itertools
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.warc_format import RecordWriter, read_records
from hazeline.workspace import materialize_to_parquet

CHUNK_BYTES = 1 << 16

_WRITE_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_READ_SCHEMA = """path string, record_no bigint, record_id string, chunk_no bigint, is_last boolean,
    headers map<string, string>, http_head binary, data binary,
    bytes_so_far bigint, digest_so_far string, problem string"""

_ROWS_AT_ONCE, _BYTES_AT_ONCE = 256, 1 << 23


def deduplicate_and_sort_chunks(chunks_df: DataFrame) -> DataFrame:
    """Repartition chunks by record, deduplicate them and restore their order after storage or a shuffle."""
    deduplicated_df = chunks_df.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return deduplicated_df.sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks_df: DataFrame, output_dir: str, file_bytes: int = 1 << 28, level: int = 1
) -> DataFrame:
    """Write chunks, which must be in record order, to new ``.warc.gz`` files, rolling over at about ``file_bytes``.

    Returns a manifest with ``path``, ``records`` and ``bytes``. Read from this manifest: files get their final name
    only once complete, but lost or duplicate task attempts can leave complete orphan files that it does not list.
    Existing files are never overwritten, and empty input produces no files.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_ROWS_AT_ONCE)
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        for first_row in rows:
            path = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            record_count, file_size = _write_file(
                itertools.chain([first_row], rows), path, file_bytes, level
            )
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [file_size]}
            )

    return materialize_to_parquet(
        chunks_df.select(*_WRITE_COLUMNS).mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
    )


def _write_file(
    rows: Iterator[dict], path: str, file_bytes: int, level: int
) -> tuple[int, int]:
    """Write records until the file reaches ``file_bytes``, and return the record count and file size."""
    filesystem, target_path = _resolve_filesystem(path)
    filesystem.create_dir(target_path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{target_path}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        writer = RecordWriter(stream, level)
        for row in rows:
            writer.write(row)
            if writer.is_between_records and stream.tell() >= file_bytes:
                break
        file_size = stream.tell()
    if not writer.is_between_records:
        raise ValueError("the last chunks of a record are missing")
    filesystem.move(f"{target_path}.open", target_path)
    return writer.records, file_size


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def read_archives(files_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream gzipped or uncompressed files (``path``), one per task, into ``warc_format.RecordChunk`` rows.

    ``path`` and ``record_no`` locate each record. An empty payload yields one empty chunk. A corrupt file yields the
    chunks before the corruption, followed by a row with ``problem`` set. Null and duplicate paths are skipped.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _read_file(path, chunk_bytes)
        )
        for row_batch in _batch_by_size(rows, arrow_schema.get_field_index("data")):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*row_batch), arrow_schema)
                ],
                arrow_schema,
            )

    paths_df = files_df.select("path").dropna().distinct()
    return paths_df.repartitionByRange(max(1, paths_df.count()), "path").mapInArrow(
        read_partition, schema
    )


def _read_file(path: str, chunk_bytes: int) -> Iterator[tuple]:
    filesystem, source_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(source_path, compression=None), 1 << 20
    ) as raw:
        record_no = 0
        for chunk in read_records(
            gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw,
            chunk_bytes,
        ):
            yield path, record_no, *chunk
            record_no += chunk.is_last


def _batch_by_size(rows: Iterable[tuple], data_index: int) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[data_index]) + 1024
        if batch_bytes >= _BYTES_AT_ONCE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, separator, remainder = path.partition(":/")
    if not separator or scheme == "file":
        return LocalFileSystem(), "/" + remainder.lstrip("/") if separator else path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{remainder}")


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Return each record's location, ID, ``headers``, ``payload_bytes``, ``payload_digest`` and ``problem``.

    Only the first and last chunk of each record are aggregated, and no payload data is shuffled.
    """

    def last_chunk_value(col_name: str):
        return F.first(F.when(F.col("is_last"), F.col(col_name)), ignorenulls=True)

    boundary_chunks_df = chunks_df.where((F.col("chunk_no") == 0) | F.col("is_last"))
    return boundary_chunks_df.groupBy("path", "record_no", "record_id").agg(
        F.first("headers", ignorenulls=True).alias("headers"),
        (F.max("chunk_no") + 1).alias("n_chunks"),
        last_chunk_value("bytes_so_far").alias("payload_bytes"),
        last_chunk_value("digest_so_far").alias("payload_digest"),
        last_chunk_value("problem").alias("problem"),
    )

"""Archive web pages as WARC records, deduplicating identical payloads."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.warc import CHUNK_BYTES, summarize_records
from hazeline.operators.skew import lookup_join
from hazeline.workspace import materialize_to_parquet

_PAGE_ID_HEADER = "Hazeline-Page-ID"

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def pages_to_warc_chunks(
    pages: DataFrame,
    archived_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) to a WARC record, chunked and ordered for ``write_archives``.

    The payload is the UTF-8 encoded HTML, of any length, or empty if the HTML is null. Among pages with identical
    payloads, the one with the lowest ID becomes a response record and the rest become revisit records with no payload.
    Null IDs sort last, and ties are broken by record ID. A null URL defaults to 'about:blank'. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces empty output.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "content")))
    )

    first_record_id = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    )["record_id"]
    duplicates = (
        df.groupBy("content")
        .agg(first_record_id.alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    df = lookup_join(
        df,
        materialize_to_parquet(duplicates.drop("pages")),
        ["content"],
        ["record_id"],
        "left",
    )

    original_id = F.nullif("original", "record_id")
    stored_bytes = F.when(original_id.isNull(), F.length("payload")).otherwise(0)
    last_chunk_no = F.greatest(F.ceil(stored_bytes / chunk_bytes) - 1, F.lit(0))
    http_head = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.length("payload"), F.lit("\r\n\r\n")
    ).cast("binary")
    is_first = F.col("chunk_no") == 0
    df = df.withColumn("sha1", F.sha1("payload"))
    return df.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        F.when(
            is_first,
            _build_warc_headers(
                original_id, F.length(http_head) + stored_bytes, archived_at
            ),
        ).alias("headers"),
        F.when(is_first, http_head).alias("http_head"),
        F.when(
            stored_bytes > 0,
            F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes),
        ).alias("data"),
    )


def _build_warc_headers(
    original_id: Column, block_bytes: Column, archived_at: datetime | None
) -> Column:
    fields = {
        "WARC-Type": F.when(original_id.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(archived_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Refers-To": original_id,
        "WARC-Profile": F.when(original_id.isNotNull(), _REVISIT_PROFILE),
        _PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": block_bytes.cast("string"),
    }
    return F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32.

    Every ten hex digits become eight base32 digits, which are then translated from Spark's alphabet to the RFC's.
    """
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def resolve_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per record archived from ``pages_to_warc_chunks``, resolving each revisit to its response.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the bytes read),
    ``record_type``, ``refers_to`` (the page that a revisit duplicates), ``url``, ``n_chunks`` and ``problem``.
    """
    headers = F.col("headers")
    records = materialize_to_parquet(
        summarize_records(chunks).select(
            headers[_PAGE_ID_HEADER].try_cast("bigint").alias("page_id"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Refers-To"].alias("original"),
            *("record_id", "payload_bytes", "payload_digest", "n_chunks", "problem"),
        )
    )
    metadata = F.struct("page_id", "payload_bytes", "payload_digest")
    responses = records.select(
        F.col("record_id").alias("original"), metadata.alias("response")
    )
    responses = responses.dropDuplicates(["original"])
    referenced_responses = materialize_to_parquet(
        responses.join(records.select("original").distinct(), "original")
    )
    is_revisit = F.col("original").isNotNull()
    resolved_metadata = F.when(is_revisit, F.col("response")).otherwise(metadata)
    return lookup_join(
        records, referenced_responses, ["original"], ["record_id"], "left"
    ).select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
        "n_chunks",
        F.coalesce(
            "problem",
            F.when(is_revisit & F.col("response").isNull(), "response missing"),
        ).alias("problem"),
    )

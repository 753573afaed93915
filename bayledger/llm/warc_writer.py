"""Write web pages to WARC archives, deduplicating identical payloads."""

from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from bayledger.llm.files import create_file, create_output_folder
from bayledger.llm.tasks import sanitize_text, slice_batches
from bayledger.llm.warc_records import format_header, format_record, payload_digest
from bayledger.operators.groups import with_salted_totals
from bayledger.workspace import ScratchSpace

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Non-alphanumeric characters that need no percent-encoding in a URI.
_URI_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by this module, or null if it doesn't match."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_warc_files(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    file_bytes: int = 1 << 30,
) -> int:
    """Write ``page_id, url, html`` rows to the new folder ``path`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response record, and the rest as revisit records that reference it and contain
    only HTTP headers. Duplicates are found by grouping digests, not payloads. A ``gzip_level`` of
    None disables compression. Output rolls over to a new file once it reaches ``file_bytes``, and
    task retries are idempotent.

    A null ``html`` is treated as an empty payload. A null or empty ``url`` falls back to the record
    id, and characters not allowed in a URI are percent-encoded. Duplicate rows produce duplicate
    records, a page with a null id is always a response, and empty input produces no files.
    """
    output_dir = create_output_folder(pages.sparkSession, path).path
    suffix = "warc" if gzip_level is None else "warc.gz"
    pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    ).withColumn("digest", unhex(sha2("text", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        records = (_serialize_record(row, date, gzip_level) for row in rows)
        for file_index, first_record in zip(count(), records):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.{suffix}"
            )
            with create_file(f"{output_dir}/{file_name}") as file:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    file.write(record)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"n_records": [n_records]})

    with ScratchSpace(pages.sparkSession) as scratch:
        candidates = pages.filter(octet_length("text") >= min_revisit_bytes).drop(
            "text"
        )
        revisits = scratch.table(
            _find_revisits(scratch.table(candidates, "digests")), "revisits"
        )
        return (
            pages.join(revisits, ["page_id", "digest"], "left")
            .sortWithinPartitions("page_id", "digest", "url")
            .drop("digest")
            .mapInArrow(write_partition, "n_records BIGINT")
            .agg(zeroifnull(F.sum("n_records")))
            .first()[0]
        )


def _find_revisits(digests: DataFrame) -> DataFrame:
    aggregations = {
        "original": (F.max, struct("page_id", "url")),
        "copies": (F.sum, lit(1)),
    }
    return (
        with_salted_totals(
            digests, ["digest"], aggregations, ["page_id"], having=col("copies") > 1
        )
        .filter(col("page_id") < col("original.page_id"))
        .select("page_id", "digest", "original")
        .distinct()
    )


def _build_record_id_and_uri(page: dict) -> tuple[str, str]:
    """Return the WARC record id and target URI for a page."""
    urn = f"urn:page:{'' if page['page_id'] is None else page['page_id']}"
    return f"<{urn}>", quote(page["url"], _URI_SAFE_CHARS) or urn


def _serialize_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["text"].encode()
    original = page["original"]
    record_id, uri = _build_record_id_and_uri(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return format_record(fields, http_header + payload, gzip_level)
    original_id, original_uri = _build_record_id_and_uri(original)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return format_record(fields, http_header, gzip_level)

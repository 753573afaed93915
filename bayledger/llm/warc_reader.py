"""Read WARC archives in parallel splits, without mistaking payload content for record boundaries.

A task that starts in the middle of a file can find candidate records, but a payload may itself
contain a well-formed record. A candidate is a real record only if it is reachable by following the
chain of records from the start of the file. Reading therefore takes three steps:

1. each task lists the candidates in its split with the offsets of their successors, and follows
   these pointers to the offset at which each candidate's chain exits the split;
2. pointer jumping over those exits marks the candidates reachable from byte 0, in a number of
   rounds logarithmic in the number of splits per file;
3. each split is read starting from its single marked candidate.

Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bayledger.llm.files import open_file
from bayledger.llm.warc_records import (
    Record,
    ArchiveChunk,
    payload_digest,
    split_header,
)
from bayledger.workspace import ScratchSpace

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_BATCH_SIZE = 512


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    ``payload`` is the content block without its HTTP header, and ``payload_bytes`` and
    ``payload_digest`` are computed from it. A revisit record has no payload, so its declared length
    and digest are used. A record may be longer than a split. An empty folder or file produces no
    rows. If a file is truncated or corrupt, so that its record chain stops before the end of the
    file, a ``ValueError`` reports the file and byte offset.
    """
    with ScratchSpace(spark) as scratch:
        files = spark.read.load(
            path,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        # Select only paths and lengths, so that Spark does not open the files.
        files = files.where(col("length") > 0).select(
            col("path").alias("file"), "length"
        )
        splits_per_file = ceil(col("length") / split_bytes)
        n_splits, max_splits = (
            n or 1
            for n in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
        )
        candidates = scratch.table(
            _scan_candidate_offsets(files, split_bytes, n_splits), "candidates"
        )
        entry_points = scratch.result(
            _find_split_entry_points(candidates, max_splits, scratch), "entries"
        )
    _validate_complete_archives(files, entry_points)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(entry["file"]) as file:
                records = ArchiveChunk(file, entry["offset"], entry["exit"]).records()
                for record_batch in batched(records, _RECORD_BATCH_SIZE):
                    rows = [
                        _record_to_row(entry["file"], *record)
                        for record in record_batch
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return entry_points.repartition(n_splits).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _scan_candidate_offsets(
    files: DataFrame, split_bytes: int, n_splits: int
) -> DataFrame:
    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["file"]) as file:
                chunk = ArchiveChunk(file, split["start"], split["start"] + split_bytes)
                offsets, successors = (
                    np.array([*chunk.candidates()], np.int64).reshape(-1, 2).T
                )
            yield pa.record_batch(
                {
                    "file": pa.repeat(split["file"], len(offsets)),
                    "offset": offsets,
                    "successor": successors,
                    "exit": _find_chain_ends(offsets, successors),
                }
            )

    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    return (
        files.select("file", explode(split_starts).alias("start"))
        .repartition(n_splits)
        .mapInArrow(
            scan_splits, "file STRING, offset BIGINT, successor BIGINT, exit BIGINT"
        )
    )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    next_indices = np.searchsorted(offsets, successors)
    has_next = offsets.take(next_indices, mode="clip") == successors
    tail_indices = np.where(has_next, next_indices, np.arange(len(offsets)))
    while not np.array_equal(tail_indices, tail_indices[tail_indices]):
        tail_indices = tail_indices[tail_indices]
    return successors[tail_indices]


def _find_split_entry_points(
    candidates: DataFrame, max_splits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``file, offset, exit`` for each split's first record that is reachable from byte 0."""
    join_keys = ["file", "offset"]
    targets = candidates.select("file", explode(array(lit(0), "exit")).alias("offset"))
    nodes = candidates.join(targets.distinct(), join_keys, "left_semi").select(
        *join_keys,
        "exit",
        col("exit").alias("jump"),
        (col("offset") == 0).alias("reached"),
    )
    # Pointer jumping: each round marks the jump targets of the reached nodes and doubles the length
    # of every jump, which doubles the distance covered from byte 0.
    for _ in range((max_splits - 1).bit_length()):
        nodes = scratch.table(nodes, "chains")
        reached_targets = nodes.where("reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("landed")
        )
        next_jumps = nodes.select(
            "file", col("offset").alias("jump"), col("jump").alias("onward")
        )
        nodes = (
            nodes.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .select(
                *join_keys,
                "exit",
                col("onward").alias("jump"),
                coalesce("landed", "reached").alias("reached"),
            )
        )
    return nodes.where("reached").select(*join_keys, "exit")


def _validate_complete_archives(files: DataFrame, entry_points: DataFrame) -> None:
    chain_ends = entry_points.groupBy("file").agg(F.max("exit").alias("reach"))
    file_coverage = files.join(chain_ends, "file", "left").withColumn(
        "reach", zeroifnull("reach")
    )
    if incomplete := file_coverage.where(col("reach") != col("length")).first():
        raise ValueError(
            f"{incomplete.file} has no whole record at byte {incomplete.reach}"
        )


def _record_to_row(file: str, offset: int, record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = split_header(record.block) if is_http else ({}, record.block)
    row = {
        "file": file,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if row["record_type"] != "revisit":
        digest = payload_digest(payload)
        return row | {
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "payload": payload,
        }
    content_length = http_fields.get("content-length", "")
    return row | {
        "payload_bytes": int(content_length) if content_length.isdecimal() else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }

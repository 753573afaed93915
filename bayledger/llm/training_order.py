"""Write token ids to shards in the order in which training will read them.

Documents are ordered by id, terminated with the end token and concatenated into one stream, which
is split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a *slot*,
its position in training order, without a sort or a lookup table. Each range of slots maps to one
partition and one fixed-stride file, so a trainer reads sequentially and can resume at any slot
with a single seek.

The output folder contains ``shard-NNNNNNNN.bin`` files, a ``documents`` Parquet table with each
document's offset in the stream, and ``layout.json``, which is written last as the success marker.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from bayledger.llm.arrays import lengths_to_offsets, to_binary_array
from bayledger.llm.feistel import FeistelPermutation
from bayledger.llm.files import create_file, create_output_folder, open_file
from bayledger.llm.tasks import (
    BroadcastModel,
    add_copy_index,
    slice_batches,
    select_texts,
)
from bayledger.llm.tokens import Encoder
from bayledger.sources.folders import Folder
from bayledger.workspace import ScratchSpace, freeing_shuffles

_LAYOUT_FILE = "layout.json"
_READ_BYTES = 4 << 20
# Bytes of text whose token ids are compressed together; much smaller chunks compress worse.
_CHUNK_BYTES = 5 << 20
# Splitting is much cheaper than encoding, so one task can process several encoded partitions.
_TOKENS_PER_SPLIT_TASK = 32 << 20

# A chunk of the token stream. Offsets are relative to its ``section``, a sorted partition.
_CHUNK_SCHEMA = (
    "section BIGINT, start BIGINT, n_tokens BIGINT, packed_ids BINARY, "
    "documents ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, n_tokens: BIGINT>>"
)
_SEQUENCE_SCHEMA = (
    "slot BIGINT, shard BIGINT, byte_offset BIGINT, sequence BIGINT, n_tokens BIGINT, "
    "token_ids BINARY"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot and map it back to the token stream."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots_of(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_training_shards(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    n_passes: int = 3,
) -> ShardLayout:
    """Tokenize ``docs`` and write the sequences to the new folder ``path``, permuted by ``key``.

    The same rows and key produce byte-identical output, regardless of input order or partitioning.
    Texts are encoded once. The shards are then written in ``n_passes`` passes, so that executor
    disks hold only one pass's share of the tokens at a time.

    A null or empty text is encoded as just the end token, and a long text spans as many sequences
    as it needs. Every row is written: null ids sort first, and rows with the same id are ordered by
    a hash of their text. The last sequence of the stream is padded with end tokens. Empty input
    produces no shards.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, path)
    with ScratchSpace(spark) as scratch:
        chunks = scratch.table(_encode_in_order(docs, encoder), "token-stream")
        # Safe to collect: one row per partition, the same scale as Spark's own task list.
        totals = chunks.groupBy("section").sum("n_tokens").toArrow()
        sizes = np.bincount(totals[0].to_numpy(), totals[1].to_numpy()).astype(np.int64)
        base_offsets = pa.table(
            {"section": np.arange(len(sizes) + 1), "base": lengths_to_offsets(sizes)}
        )
        chunks = chunks.join(broadcast(spark.createDataFrame(base_offsets)), "section")
        layout = ShardLayout(
            int(sizes.sum()),
            sequence_length,
            sequences_per_shard,
            encoder.dtype.str,
            encoder.end_id,
            key,
        )
        chunks.select("base", inline("documents")).select(
            "doc_id", (col("base") + col("start")).alias("start"), "n_tokens"
        ).write.parquet(f"{folder.path}/documents")
        for i in range(n_passes):
            shards = range(
                layout.n_shards * i // n_passes, layout.n_shards * (i + 1) // n_passes
            )
            if shards:
                fragments = _split_into_fragments(chunks, layout, shards)
                _write_shards(fragments, layout, shards, folder.path)
    folder.create_text(_LAYOUT_FILE, json.dumps(asdict(layout)))
    return layout


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    return ShardLayout(**json.loads(Folder(spark, path).read_text(_LAYOUT_FILE)))


def read_slots(
    location: str, layout: ShardLayout, start: int = 0, stop: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first slot, block of sequences) pairs for a trainer, starting at slot ``start``."""
    stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
    slots_per_read = max(1, _READ_BYTES // layout.stride)
    while start < stop:
        shard, slot_in_shard = divmod(start, layout.sequences_per_shard)
        end = min(stop, layout.slots_of(shard).stop)
        with open_file(f"{location}/{shard_file_name(shard)}") as file:
            file.seek(slot_in_shard * layout.stride)
            for slot in range(start, end, slots_per_read):
                count = min(slots_per_read, end - slot)
                ids = np.frombuffer(file.read(count * layout.stride), layout.dtype)
                yield slot, ids.reshape(count, layout.sequence_length)
        start = end


def read_training_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per slot with its location, ``sequence`` index in the stream and token ids.

    ``n_tokens`` excludes the padding of the last sequence.
    """
    layout = read_layout(spark, path)
    location = Folder(spark, path).qualified

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            shard_slots = layout.slots_of(shard)
            for first_slot, block in read_slots(
                location, layout, shard_slots.start, shard_slots.stop
            ):
                slots = first_slot + np.arange(len(block))
                sequences = layout.order.inverse(slots)
                lengths = np.full(len(block), layout.sequence_length)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(block), shard),
                        "byte_offset": (slots - shard_slots.start) * layout.stride,
                        "sequence": sequences,
                        "n_tokens": np.minimum(
                            layout.n_tokens - sequences * lengths, lengths
                        ),
                        "token_ids": to_binary_array(block.ravel(), lengths),
                    }
                )

    shards = spark.range(layout.n_shards, numPartitions=max(layout.n_shards, 1))
    return shards.mapInArrow(read_shards, _SEQUENCE_SCHEMA)


def _encode_in_order(docs: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slice_batches(batches, _CHUNK_BYTES):
            ids, counts = broadcast_encoder.value.encode(batch["text"])
            documents = pa.StructArray.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(start + lengths_to_offsets(counts)[:-1]),
                    pa.array(counts),
                ],
                ["doc_id", "start", "n_tokens"],
            )
            yield pa.record_batch(
                {
                    "section": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "packed_ids": [zstandard.compress(ids.tobytes())],
                    "documents": pa.ListArray.from_arrays([0, len(batch)], documents),
                }
            )
            start += len(ids)

    sorted_docs = add_copy_index(select_texts(docs)).orderBy(
        "doc_id", xxhash64("text"), "copy"
    )
    return sorted_docs.mapInArrow(encode_partition, _CHUNK_SCHEMA)


def _split_into_fragments(
    chunks: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split chunks at sequence boundaries and keep the fragments that belong to ``shards``.

    A sequence that spans several chunks produces one fragment per chunk.
    """
    length = layout.sequence_length

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_start, packed in zip(
                batch["first"].to_pylist(), batch["packed_ids"]
            ):
                ids = np.frombuffer(
                    zstandard.decompress(packed.as_buffer()), layout.dtype
                )
                chunk_end = chunk_start + len(ids)
                sequences = np.arange(chunk_start // length, -(-chunk_end // length))
                starts = np.maximum(sequences * length, chunk_start)
                slots = layout.order.forward(sequences)
                shard, slot_in_shard = np.divmod(slots, layout.sequences_per_shard)
                yield pa.record_batch(
                    {
                        "range": (shard - shards.start).astype(np.int32),
                        "position": slot_in_shard * length + starts % length,
                        "ids": to_binary_array(ids, np.diff(starts, append=chunk_end)),
                    }
                ).filter((shard >= shards.start) & (shard < shards.stop))

    return (
        chunks.select((col("base") + col("start")).alias("first"), "packed_ids")
        .coalesce(-(-layout.n_tokens // _TOKENS_PER_SPLIT_TASK))
        .mapInArrow(split_chunks, "range INT, position BIGINT, ids BINARY")
    )


def _write_shards(
    fragments: DataFrame, layout: ShardLayout, shards: range, location: str
) -> None:
    """Assemble the fragments and write one file per shard.

    Partition ranges and fragment positions are already known, so no sampling or sort is needed.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = shards[TaskContext.get().partitionId()]
        size = len(layout.slots_of(shard)) * layout.sequence_length
        buffer = np.full(size, layout.end_id, layout.dtype)
        for batch in batches:
            for position, fragment in zip(batch["position"].to_numpy(), batch["ids"]):
                ids = np.frombuffer(fragment.as_buffer(), layout.dtype)
                buffer[position : position + len(ids)] = ids
        with create_file(f"{location}/{shard_file_name(shard)}") as file:
            file.write(buffer)
        yield pa.record_batch({"shard": [shard]})

    written = fragments.repartitionById(len(shards), "range").mapInArrow(
        write_shard, "shard BIGINT"
    )
    with freeing_shuffles(fragments.sparkSession):
        if sorted(row.shard for row in written.collect()) != list(shards):
            raise RuntimeError(f"not every shard of {shards} was written")

"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has capacity in three dimensions: tokens, documents and attention cost, which under a
block-diagonal mask is the sum of its pieces' squared lengths. Pieces are processed longest first.
Each is assigned to the sequence that fits it in all three dimensions and minimises the weighted
norm of the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into groups of bounded size, which are packed in parallel. This is the
only shuffle of token data, and the grouping wastes about half a sequence per group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, substr, xxhash64

from bayledger.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from bayledger.llm.tasks import (
    BroadcastModel,
    compute_num_groups,
    add_copy_index,
    slice_batches,
    select_texts,
)
from bayledger.llm.tokens import Encoder

_PIECE_SCHEMA = "doc_id BIGINT, copy BIGINT, piece INT, ids BINARY"
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, attention_cost BIGINT, doc_ids ARRAY<BIGINT>, "
    "pieces ARRAY<INT>, starts ARRAY<BIGINT>, lengths ARRAY<BIGINT>, offsets ARRAY<BIGINT>, "
    "token_ids BINARY"
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight given to the remaining capacity in each dimension.

    ``documents`` defaults to one per token. ``attention`` defaults to the cost of one full-length
    piece; a lower limit reduces the maximum piece length. The defaults aim to minimise the number
    of sequences, using the other dimensions only to break near ties.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-7, 1e-7)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        documents = self.tokens if self.documents is None else self.documents
        return np.array([self.tokens, documents, attention], dtype=float)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(np.sqrt(self.limits[2])))


def pack_best_fit(lengths: np.ndarray, capacity: SequenceCapacity) -> np.ndarray:
    """Assign each piece a bin index, in input order. Ties go to the earliest opened bin."""
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    bins = np.empty(len(lengths), np.int64)
    n_open = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        residual = remaining[:, :n_open] - demand[:, None]
        feasible_bins = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible_bins):
            best_bin = feasible_bins[np.argmin(scale @ residual[:, feasible_bins] ** 2)]
        else:
            best_bin, n_open = n_open, n_open + 1
        remaining[:, best_bin] -= demand
        bins[piece_idx] = best_bin
    return bins


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``token_ids`` as little-endian uint32 values.

    The arrays ``doc_ids``, ``pieces``, ``starts`` (within the document), ``lengths`` and ``offsets``
    (within the sequence) describe the sequence's pieces in order. A document is split only if it
    cannot fit in any sequence. It then becomes full-length pieces plus a remainder, which are
    distributed across groups.

    Null or empty text encodes to just the end token. Every row is packed, including rows with null
    or duplicate ids, and duplicate rows are spread across all groups. Pieces of equal length are
    ordered by id, so the result is independent of input order and partitioning.
    """
    texts_df = select_texts(docs)
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)
    dtype = encoder.dtype
    max_length = capacity.longest_piece

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, token_counts = broadcast_encoder.value.encode(batch["text"])
            n_pieces = -(-token_counts // max_length)
            row_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "copy": batch["copy"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "ids": to_binary_array(
                        token_ids,
                        np.minimum(
                            token_counts[row_indices] - piece_indices * max_length,
                            max_length,
                        ),
                    ),
                }
            )

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, dtype, capacity)

    n_groups = compute_num_groups(texts_df, group_bytes, row_bytes=256)
    return (
        add_copy_index(texts_df)
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn(
            "group", pmod(xxhash64("doc_id", "copy", "piece", "ids"), lit(n_groups))
        )
        .drop("copy")
        .groupBy("group")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its own slice of ``token_ids``."""
    column_aliases = {
        "doc_ids": "doc_id",
        "pieces": "piece",
        "starts": "start",
        "lengths": "length",
        "offsets": "offset",
    }
    pieces = inline(arrays_zip(*column_aliases)).alias(*column_aliases.values())
    piece_token_ids = substr("token_ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", pieces, "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def _pack_group(
    pieces: pa.Table, dtype: np.dtype, capacity: SequenceCapacity
) -> pa.Table:
    pieces = pieces.append_column("size", pc.binary_length(pieces["ids"])).sort_by(
        [
            ("size", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "ids")),
        ]
    )
    lengths = pieces["size"].to_numpy().astype(np.int64) // dtype.itemsize
    bins = pack_best_fit(lengths, capacity)

    bin_order = np.argsort(bins, kind="stable")
    pieces = pieces.take(bin_order)
    lengths = lengths[bin_order]
    counts = np.bincount(bins)
    bin_starts = lengths_to_offsets(counts)[:-1]
    n_tokens = np.add.reduceat(lengths, bin_starts)
    token_offsets = lengths_to_offsets(lengths)[:-1]
    piece_indices = pieces["piece"].to_numpy()
    token_ids = get_bytes_and_offsets(pieces["ids"].combine_chunks())[0].view(dtype)
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32) + np.arange(len(counts)),
            "n_tokens": n_tokens,
            "attention_cost": np.add.reduceat(lengths**2, bin_starts),
            "doc_ids": to_list_array(pieces["doc_id"].combine_chunks(), counts),
            "pieces": to_list_array(piece_indices, counts),
            "starts": to_list_array(
                piece_indices.astype(np.int64) * capacity.longest_piece, counts
            ),
            "lengths": to_list_array(lengths, counts),
            "offsets": to_list_array(
                token_offsets - np.repeat(token_offsets[bin_starts], counts), counts
            ),
            "token_ids": to_binary_array(token_ids.astype("<u4"), n_tokens),
        }
    )

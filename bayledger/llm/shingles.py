"""Count each document's word shingles and find those shared with other documents.

Every shingle in the corpus has to be examined. Shingles are shuffled into buckets by hash, then
back into buckets by document. They are packed into *shuffle batches*, one row of array columns per
input slice and bucket, at about nine bytes per shingle.

The bucket count grows with the corpus, so one batch per bucket would eventually hold a single
shingle. Each task's fan-out is therefore capped at 4,096. Above that, the shuffle takes multiple
hops: a batch goes to any bucket in the target *span* of buckets, where its records are
repartitioned for the next hop.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bayledger.llm.arrays import (
    flatten_list_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    to_list_array,
)
from bayledger.llm.tasks import (
    compute_num_groups,
    with_memory_release,
    slice_batches,
    select_texts,
)
from bayledger.llm.words import grams, hash_whitespace_tokens

_SHUFFLE_BATCH_SCHEMA = (
    "bucket BIGINT, doc_ids ARRAY<BIGINT>, values ARRAY<BIGINT>, kinds ARRAY<TINYINT>"
)
_SHINGLE_SET_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, n_shared BIGINT, digest BINARY, shingles ARRAY<BIGINT>"

# Record kinds, in order: a shingle seen once so far, a known duplicate that must still reach its
# hash bucket, a known duplicate, and a row's set size. The last two are partitioned by document.
_UNDECIDED, _TELLING, _SHARED, _SIZE = np.arange(4, dtype=np.int8)

_SLICE_BYTES = 2 << 20
_BUCKET_BYTES = 8 << 20
_FAN_OUT = 4096


def find_shared_shingles(
    docs: DataFrame, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return one ``doc_id, n_shingles, n_shared, digest, shingles`` row per non-null id.

    ``shingles`` holds the sorted hashes of the shared shingles and ``digest`` is a 128-bit hash of
    that list. Both are null if no shingles are shared, or if the shared fraction of the document's
    set is below ``min_shared_ratio``.
    """
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    n_buckets = max(
        compute_num_groups(texts, _BUCKET_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    first_span, *remaining_spans = _bucket_spans_per_hop(n_buckets)

    def emit_shuffle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, _SLICE_BYTES):
            yield from _pack_shuffle_batches(
                *_emit_shingle_records(part, width), n_buckets, first_span
            ).to_batches()

    def add_shuffle_hop(batches_df: DataFrame, bucket_span: int) -> DataFrame:
        def rebucket(group: pa.Table) -> pa.Table:
            return _pack_shuffle_batches(
                *_unpack_shuffle_batches(group), n_buckets, bucket_span
            )

        return batches_df.groupBy("bucket").applyInArrow(
            with_memory_release(rebucket), _SHUFFLE_BATCH_SCHEMA
        )

    def drop_unique_shingles(group: pa.Table) -> pa.Table:
        doc_ids, values, kinds = _unpack_shuffle_batches(group)
        keep_mask = (kinds != _UNDECIDED) | pd.Series(values).duplicated(
            keep=False
        ).to_numpy()
        kinds = np.maximum(kinds[keep_mask], _SHARED)
        return _pack_shuffle_batches(
            doc_ids[keep_mask], values[keep_mask], kinds, n_buckets, first_span
        )

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        return _aggregate_shingle_sets(group, min_shared_ratio)

    by_shingle = reduce(
        add_shuffle_hop,
        remaining_spans,
        texts.mapInArrow(emit_shuffle_batches, _SHUFFLE_BATCH_SCHEMA),
    )
    shared_df = by_shingle.groupBy("bucket").applyInArrow(
        with_memory_release(drop_unique_shingles), _SHUFFLE_BATCH_SCHEMA
    )
    by_document = reduce(add_shuffle_hop, remaining_spans, shared_df)
    return by_document.groupBy("bucket").applyInArrow(
        with_memory_release(aggregate_bucket), _SHINGLE_SET_SCHEMA
    )


def _bucket_spans_per_hop(n_buckets: int) -> list[int]:
    """Return how many destination buckets one shuffle batch covers at each hop. The last is 1."""
    n_hops = max(1, math.ceil(math.log(n_buckets, _FAN_OUT)))
    return [
        math.ceil(n_buckets ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))
    ]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle, including duplicates."""
    hashes, n_words = hash_whitespace_tokens(texts)
    shingles, counts = grams(hashes, n_words, range(width))
    rows = [parent_indices(counts)]
    values = [shingles]
    for size in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        has_size = n_words == size
        short_text_hashes = hashes[np.repeat(has_size, n_words)]
        rows.append(np.flatnonzero(has_size))
        values.append(grams(short_text_hashes, n_words[has_size], range(size))[0])
    return np.concatenate(rows), np.concatenate(values).view(np.int64)


def _emit_shingle_records(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    rows, shingles = _hash_shingles(part["text"], width)
    codes = pd.factorize(shingles)[0]
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    duplicates_in_row = candidates[
        pd.Series(codes[candidates] * len(part) + rows[candidates]).duplicated()
    ]
    rows, shingles, codes = (
        np.delete(column, duplicates_in_row) for column in (rows, shingles, codes)
    )

    # If a shingle repeats in this slice, only its first occurrence goes to the hash bucket to match
    # other slices. The rest are partitioned by document, so common shingles do not cause skew.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    kinds = np.where(np.bincount(codes)[codes] > 1, _TELLING, _UNDECIDED)
    kinds[~is_first] = _SHARED
    doc_ids = part["doc_id"].to_numpy()
    return (
        np.concatenate([doc_ids[rows], doc_ids]),
        np.concatenate([shingles, np.bincount(rows, minlength=len(part))]),
        np.concatenate([kinds, np.full(len(part), _SIZE)]),
    )


def _pack_shuffle_batches(
    doc_ids: np.ndarray,
    values: np.ndarray,
    kinds: np.ndarray,
    n_buckets: int,
    bucket_span: int,
) -> pa.Table:
    """Pack one batch per ``bucket_span`` buckets, routed within the span by a content-based salt."""
    keys = np.where(kinds < _SHARED, values, doc_ids).view(np.uint64)
    span_ids = splitmix64(keys) % np.uint64(n_buckets) // np.uint64(bucket_span)
    order = np.argsort(
        span_ids.astype(np.min_scalar_type(n_buckets // bucket_span)), kind="stable"
    )
    span_ids = span_ids[order].astype(np.int64)
    starts, lengths = find_runs(span_ids)
    columns = [column[order] for column in (doc_ids, values, kinds)]
    salts = (columns[0][starts] + np.add.reduceat(columns[1], starts)) % bucket_span
    return pa.table(
        [
            span_ids[starts] * bucket_span + salts,
            *(to_list_array(column, lengths) for column in columns),
        ],
        ["bucket", "doc_ids", "values", "kinds"],
    )


def _unpack_shuffle_batches(shuffle_batches: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(
        flatten_list_array(shuffle_batches[name])[0]
        for name in ("doc_ids", "values", "kinds")
    )


def _aggregate_shingle_sets(
    shuffle_batches: pa.Table, min_shared_ratio: Fraction
) -> pa.Table:
    doc_ids, values, kinds = _unpack_shuffle_batches(shuffle_batches)
    doc_indices, doc_ids = pd.factorize(doc_ids)
    is_size = kinds == _SIZE
    n_unshared = np.bincount(doc_indices, np.where(is_size, values, -1)).astype(
        np.int64
    )

    doc_indices = doc_indices[~is_size]
    shingles = values[~is_size]
    order = np.lexsort((shingles, doc_indices))
    doc_indices = doc_indices[order]
    shingles = shingles[order]
    is_distinct = np.ones(len(doc_indices), dtype=bool)
    is_distinct[1:] = (doc_indices[1:] != doc_indices[:-1]) | (
        shingles[1:] != shingles[:-1]
    )
    n_shared = np.bincount(doc_indices[is_distinct], minlength=len(doc_ids))
    sizes = n_unshared + n_shared

    meets_threshold = (n_shared > 0) & (
        n_shared * min_shared_ratio.denominator >= sizes * min_shared_ratio.numerator
    )
    shingle_lists = np.split(shingles[is_distinct], lengths_to_offsets(n_shared)[1:-1])
    shingle_lists = [
        hashes if keep else None for hashes, keep in zip(shingle_lists, meets_threshold)
    ]
    digests = [
        None if hashes is None else xxhash.xxh3_128_digest(hashes)
        for hashes in shingle_lists
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shingle_lists, pa.list_(pa.int64())),
        }
    )

"""Tests for sequence packing against the tokenizer library and a reference best-fit loop."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from bayledger.llm import queries
from bayledger.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    pack_documents,
    unpack_pieces,
)
from bayledger.llm.tokens import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    inject_task_failures,
    random_text,
)


@pytest.fixture(scope="module")
def encoder():
    return queries.build_packing_encoder()


def expected_pieces(texts: list, piece_size: int) -> list[list[bytes]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    return [
        [ids[i : i + piece_size].tobytes() for i in range(0, len(ids), piece_size)]
        for ids in token_arrays
    ]


@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 1, 1), (0, 0, 1)])
def test_best_fit_selects_bin_with_least_remaining_capacity(weights):
    capacity = SequenceCapacity(tokens=64, documents=4, attention=1024, weights=weights)
    lengths = np.sort(np.random.default_rng(0).integers(1, 33, 200))[::-1]
    bins, expected = [], []

    def get_remaining_capacity(pieces: list) -> np.ndarray:
        return (
            1
            - np.array([sum(pieces), len(pieces), np.dot(pieces, pieces)])
            / capacity.limits
        )

    for length in lengths:
        feasible_bins = [
            i
            for i, pieces in enumerate(bins)
            if get_remaining_capacity([*pieces, length]).min() >= 0
        ]
        norms = {
            i: np.dot(weights, get_remaining_capacity([*bins[i], length]) ** 2)
            for i in feasible_bins
        }
        expected.append(min(norms, key=norms.get, default=len(bins)))
        bins += [] if feasible_bins else [[]]
        bins[expected[-1]].append(length)
    assert pack_best_fit(lengths, capacity).tolist() == expected


def test_packs_every_token_once_within_capacity_limits(spark, encoder):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 40)) for _ in range(300)),
        random_text(rng, 20_000),
    ]
    texts += ["a copy of one text"] * 150
    capacity = SequenceCapacity(tokens=128, documents=6, attention=10_000)
    docs = documents(spark, texts)

    sequences = pack_documents(docs, encoder, capacity, group_bytes=80_000).cache()

    assert collect_sorted_rows(
        unpack_pieces(sequences), "doc_id", "piece", "start", "token_ids"
    ) == [
        (doc_id, piece_index, 100 * piece_index, ids)
        for doc_id, pieces in enumerate(expected_pieces(texts, 100))
        for piece_index, ids in enumerate(pieces)
    ]
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        assert row.n_tokens == sum(row.lengths) == len(row.token_ids) // 4 <= 128
        assert row.attention_cost == np.dot(row.lengths, row.lengths) <= 10_000
        assert (
            len(row.doc_ids) <= 6
            and row.offsets == np.cumsum([0, *row.lengths[:-1]]).tolist()
        )
    retried_df = pack_documents(
        inject_task_failures(docs.repartition(2)), encoder, capacity, group_bytes=80_000
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(sequences)


def test_very_short_texts_use_minimum_number_of_sequences(spark, encoder):
    assert pack_documents(documents(spark, [""] * 20_000), encoder).count() == 5


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, encoder):
    docs = documents(spark, ["one", "one", None], ids=[4, 4, None])
    sequences = pack_documents(docs, encoder)
    assert collect_sorted_rows(sequences, "doc_ids", "lengths") == [
        ([4, 4, None], [2, 2, 1])
    ]
    assert pack_documents(documents(spark, []), encoder).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceCapacity(documents=0)


def test_skewed_duplicate_rows_are_balanced_across_groups(spark, encoder):
    ids = [7] * 1500 + list(range(100, 3100))
    docs = documents(spark, ["one"] * len(ids), ids)

    sequences = pack_documents(docs, encoder, group_bytes=120_000)

    pieces = collect_sorted_rows(unpack_pieces(sequences), "doc_id", "sequence_id")
    assert [doc_id for doc_id, _ in pieces] == ids
    group_sizes = Counter(sequence_id >> 32 for _, sequence_id in pieces)
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 1.25 * len(ids) / 10


def test_packs_sample_documents_to_near_full_capacity(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").orderBy("doc_id").toPandas()
    actual = (
        queries.packed_pieces(spark, data_dir)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    expected = expected_pieces(list(docs.text), 4096)
    assert list(actual.ids_crc32) == [
        zlib.crc32(ids) for pieces in expected for ids in pieces
    ]
    assert actual.groupby("sequence_id").length.sum().max() <= 4096
    assert actual.sequence_id.nunique() <= 1.002 * actual.length.sum() / 4096 + 1

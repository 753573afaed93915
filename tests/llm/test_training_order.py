"""Tests for the Feistel permutation and the write/read round trip of token shards."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bayledger.llm import queries, training_order
from bayledger.llm.feistel import FeistelPermutation
from bayledger.llm.tokens import Encoder, get_tokenizer_path
from bayledger.llm.training_order import (
    read_layout,
    read_slots,
    read_training_shards,
    write_training_shards,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    inject_task_failures,
    random_text,
)
from tests.test_plans import as_if_large

VOCABULARY, END = "byte_bpe_50k.json", 50256


@pytest.fixture(scope="module")
def write():
    encoder = Encoder(get_tokenizer_path(VOCABULARY), END)

    def write_shards(docs, output_dir, key="first", waves=2):
        return write_training_shards(
            docs, str(output_dir), encoder, key, 32, 300, waves
        )

    return write_shards


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(6)
    return [
        *EDGE_CASE_TEXTS,
        random_text(rng, 8000),
        *(random_text(rng, rng.randint(0, 30)) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def folder(spark, write, texts, tmp_path_factory):
    write(
        documents(spark, texts), output_dir := tmp_path_factory.mktemp("token shards")
    )
    return output_dir


def read_bin_files(shard_dir) -> list[bytes]:
    return [file.read_bytes() for file in sorted(shard_dir.glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all()
    assert (permutation.inverse(slots) == indices).all()
    with pytest.raises(ValueError, match="permuted"):
        permutation.forward(np.array([size]))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in "ab"
    )
    correlations = np.corrcoef(
        [indices, slots_a, slots_b, np.roll(slots_a, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_shards_contain_tokens_of_every_document(spark, folder, texts):
    layout = read_layout(spark, str(folder))
    assert {len(shard) for shard in read_bin_files(folder)[:-1]} == {300 * 32 * 2}
    tokens_by_slot = np.frombuffer(b"".join(read_bin_files(folder)), "<u2").reshape(
        -1, 32
    )
    token_stream = tokens_by_slot[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]
    doc_spans = collect_sorted_rows(spark.read.parquet(str(folder / "documents")))
    assert [
        token_stream[start : start + size].tolist() for _, start, size in doc_spans
    ] == expected
    assert token_stream[: layout.n_tokens].tolist() == [
        token for ids in expected for token in ids
    ]
    assert set(token_stream[layout.n_tokens :]) <= {END}


def test_reading_resumes_at_any_slot(spark, folder):
    layout = read_layout(spark, str(folder))
    all_bytes = b"".join(read_bin_files(folder))
    for slot in (0, 299, 300, 611, layout.n_sequences):
        blocks = read_slots(f"file:{folder}", layout, slot)
        assert (
            b"".join(block.tobytes() for _, block in blocks)
            == all_bytes[slot * layout.stride :]
        )
    rows = read_training_shards(spark, str(folder)).orderBy("slot").collect()
    assert b"".join(row.token_ids for row in rows) == all_bytes
    assert sum(row.n_tokens for row in rows) == layout.n_tokens


def test_output_bytes_depend_only_on_rows_and_key(
    spark, write, texts, folder, tmp_path
):
    shuffled_df = inject_task_failures(
        documents(spark, texts).repartition(2, F.hash("text"))
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        write(shuffled_df, tmp_path / "same", waves=1)
    finally:
        spark.conf.unset(conf_key)
    write(documents(spark, texts), tmp_path / "other", key="second", waves=1)
    assert (
        read_bin_files(tmp_path / "same")
        == read_bin_files(folder)
        != read_bin_files(tmp_path / "other")
    )


def test_handles_null_ids_duplicate_ids_empty_input_and_existing_output(
    spark, write, tmp_path
):
    assert (
        write(
            documents(spark, ["a", "a", None], ids=[1, 1, None]), tmp_path / "a"
        ).n_tokens
        == 5
    )
    assert write(documents(spark, []), tmp_path / "b").n_shards == 0
    assert read_training_shards(spark, str(tmp_path / "b")).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path / "a")


def test_sample_documents_fill_every_slot_once(spark, data_dir):
    sequences = queries.training_sequences(spark, data_dir).toPandas()
    assert (
        sorted(sequences.slot)
        == sorted(sequences.sequence)
        == list(range(len(sequences)))
    )
    assert (sequences.n_tokens < 2048).sum() <= 1 < len(sequences)


def test_skewed_duplicate_rows_are_encoded_across_many_tasks(spark):
    ids = [7] * 5000 + list(range(100, 10_100))
    docs = documents(spark, ["one"] * len(ids), ids)
    encoder = Encoder(get_tokenizer_path(VOCABULARY), END)
    with as_if_large(spark, n_partitions=12):
        sections = (
            training_order._encode_in_order(docs, encoder)
            .groupBy("section")
            .sum("n_tokens")
        )
        token_counts = [n_tokens for _, n_tokens in sections.collect()]
    assert (
        sum(token_counts) == 2 * len(ids) and max(token_counts) < sum(token_counts) / 5
    )

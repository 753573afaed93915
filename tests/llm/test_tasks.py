"""Tests for the helpers that bound the amount of text each Spark task processes."""

from collections import Counter

import pyarrow as pa

from bayledger.llm import tasks
from bayledger.llm.tasks import add_copy_index, select_texts
from tests.llm.samples import documents, get_executed_plan


def test_copy_index_numbers_duplicates_without_dropping_rows(spark):
    counts = {(1, "a"): 2049, (1, "b"): 1, (2, "a"): 1024, (None, ""): 2}
    ids, texts = zip(*Counter(counts).elements())

    indexed_df = add_copy_index(select_texts(documents(spark, texts, ids)))

    expected = [
        (*row, copy_index)
        for row, count in counts.items()
        for copy_index in range(count)
    ]
    assert Counter(map(tuple, indexed_df.collect())) == Counter(expected)


def test_copy_index_avoids_shuffle_for_unique_ids(spark):
    indexed_df = add_copy_index(select_texts(documents(spark, ["a", "a"])))
    assert sorted(indexed_df.collect()) == [(0, "a", 0), (1, "a", 0)]
    assert "Exchange" not in get_executed_plan(indexed_df)


def test_releases_memory_after_processing_group(monkeypatch):
    group = pa.table({"n": range(100_000)})
    allocated_bytes = []
    monkeypatch.setattr(
        tasks,
        "release_memory",
        lambda: allocated_bytes.append(pa.total_allocated_bytes()),
    )

    def count_doubled_rows(table: pa.Table) -> pa.Table:
        doubled = pa.concat_tables([table, table]).combine_chunks()
        allocated_bytes.append(pa.total_allocated_bytes())
        return pa.table({"n": [len(doubled)]})

    assert tasks.with_memory_release(count_doubled_rows)(group).to_pylist() == [
        {"n": 200_000}
    ]
    bytes_during_call, bytes_at_release = allocated_bytes
    assert bytes_at_release < bytes_during_call - group.nbytes

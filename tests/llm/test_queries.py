"""Tests for the queries that have reference SQL, and for the corpus pipeline."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from bayledger.llm import queries, reference_sql
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

REFERENCE_SQL_CASES = [
    (
        queries.near_duplicate_classes,
        "documents",
        reference_sql.NEAR_DUPLICATE_CLASSES_SQL,
    ),
    (queries.nearest_embeddings, "embeddings", reference_sql.NEAREST_EMBEDDINGS_SQL),
    (
        queries.formatted_conversations,
        "conversations",
        reference_sql.CONVERSATION_DIGESTS_SQL,
    ),
    (queries.archived_pages, "pages", reference_sql.ARCHIVED_PAGES_SQL),
]


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    REFERENCE_SQL_CASES,
    ids=[case[1] for case in REFERENCE_SQL_CASES],
)
def test_matches_reference_sql(spark, data_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_each_filter_stage_removes_expected_documents(spark, data_dir, tmp_path):
    sample = (
        queries.read(spark, data_dir, "documents")
        .filter("lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in sample.take(60)).split()
    # Take every seventh word so the text is still detected as English but duplicates no sample passage.
    clean_texts = [" ".join(words[start::7][:400]) for start in range(7)]
    clean_texts = [
        text[i : i + 600] for text in clean_texts for i in range(0, 1800, 600)
    ]
    benchmark_text = queries.read(spark, data_dir, "benchmark").first().text
    expected_removals = {
        "language_id": EDGE_CASE_TEXTS[:4],
        "line_dedup": [clean_texts[0]],
        "near_duplicates": [f"{clean_texts[1]} the"],
        "decontamination": [f"{' '.join(words[::11][:900])} {benchmark_text}"],
    }
    texts = clean_texts + [
        text for stage_texts in expected_removals.values() for text in stage_texts
    ]
    docs = documents(spark, texts, lang=["en"] * len(texts))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES

    remaining = dict(enumerate(texts))
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        output_texts = {row.doc_id: row.text for row in docs.collect()}
        assert docs.columns == input_docs.columns
        assert [
            text for i, text in sorted(remaining.items()) if i not in output_texts
        ] == expected_removals[name]
        remaining = output_texts
    sequences = pack(spark, docs, data_dir).collect()
    assert remaining == dict(enumerate(clean_texts))
    assert sorted(i for row in sequences for i in row.doc_ids) == sorted(remaining)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_very_long_text(
    spark, tmp_path, name, stage
):
    rng = random.Random(0)
    duplicate_text = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    ids = [1, 2, 3, 3, 3, 4, None]
    texts = [
        None,
        "",
        duplicate_text,
        duplicate_text,
        duplicate_text,
        long_text,
        random_text(rng, 60),
    ]
    docs = documents(spark, texts, ids, lang=["en"] * 6 + [None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = documents(spark, [random_text(rng, 30), None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = stage(spark, docs, str(tmp_path))

    if name == "packing":
        first_piece_doc_ids = [
            i
            for row in result_df.collect()
            for i, n in zip(row.doc_ids, row.pieces)
            if n == 0
        ]
        assert Counter(first_piece_doc_ids) == Counter(ids)
    else:
        rows = list(zip(ids, texts))
        expected = {"language_id": rows[2:], "near_duplicates": set(rows)}.get(
            name, rows
        )
        assert Counter(collect_sorted_rows(result_df, "doc_id", "text")) == Counter(
            expected
        )
        assert result_df.columns == docs.columns


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, [], lang=[]), data_dir).collect() == []


def test_pipeline_packs_most_sample_documents_without_duplicates(spark, data_dir):
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    sequences = corpus_pipeline.run(spark, data_dir).drop("token_ids").collect()
    packed_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert 0.75 * len(texts) < len(packed_ids) < len(texts)
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert max(row.n_tokens for row in sequences) <= 4096
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        classes = connection.sql(reference_sql.NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert len(
        {group for doc_id, _, group, _ in classes if doc_id in packed_ids}
    ) == len(packed_ids)

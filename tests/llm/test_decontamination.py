"""Tests for retrieval against exhaustive scoring, and for detection of injected leaks.

All benchmark items are synthetic.
"""

import math
import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from bayledger.llm import queries
from bayledger.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from bayledger.llm.wand import BlockMaxIndex
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)

RNG = random.Random(8)
ITEMS = [(item_id, random_text(RNG, 20), random_text(RNG, 6)) for item_id in range(30)]
LONG_ITEM = (30, random_text(RNG, 600), "yes")
EDGE_CASE_ITEMS = [(31, None, None), (32, "short", ""), ITEMS[0]]


def make_items_df(spark, rows: list[tuple]):
    schema = "item_id BIGINT, question STRING, answer STRING"
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


@pytest.fixture(scope="module")
def index(spark):
    return BenchmarkIndex(
        make_items_df(spark, [*ITEMS, LONG_ITEM, *EDGE_CASE_ITEMS]), shard_words=800
    )


def collect_leaks(spark, index, texts: list) -> list[list]:
    return [
        row.leaks
        for row in sorted(find_leaks(documents(spark, texts), index).collect())
    ]


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.25, 2.0, 4.5, 99.0])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 61)
    impacts = rng.integers(1, 8, (200, 60)) / 4 * (rng.random((200, 60)) < term_probs)
    query_term_mask = rng.random((150, 60)) < 3 * term_probs
    items, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, items, impacts[items, terms], block_size)
    query_ids, terms = np.nonzero(query_term_mask & impacts.any(axis=0))

    hits = index.search(
        np.tile(query_ids, 2), np.tile(index.term_numbers(terms), 2), threshold
    )

    scores = query_term_mask @ impacts.T
    expected = [(*hit, scores[hit]) for hit in zip(*np.nonzero(scores >= threshold))]
    assert sorted(hits.itertuples(index=False, name=None)) == expected


def test_detects_item_at_any_offset(spark, index):
    _, question, answer = ITEMS[0]
    rng = random.Random(9)
    offsets = [*range(0, 160), 200_000]
    texts = [
        f"{random_text(rng, offset)} {question} {answer} {random_text(rng, offset % 7)}"
        for offset in offsets
    ]
    for leaks in collect_leaks(spark, index, texts):
        assert [(x.item_id, x.question_overlap, x.answer_overlap) for x in leaks] == [
            (0, 1, 1)
        ]


def test_bm25_score_uses_statistics_from_all_items(spark, index):
    bigram_counts = [
        Counter(pairwise(f"{q} {a}".split())) for _, q, a in [*ITEMS, LONG_ITEM]
    ]
    length_ratio = bigram_counts[3].total() / np.mean(
        [counts.total() for counts in bigram_counts]
    )
    expected = 0
    for bigram, tf in bigram_counts[3].items():
        doc_freq = sum(bigram in counts for counts in bigram_counts)
        idf = math.log(1 + (len(bigram_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        expected += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
    ((leak,),) = collect_leaks(spark, index, [" ".join(ITEMS[3][1:])])
    assert leak.bm25 == pytest.approx(expected)


def test_leak_detection_criteria(spark, index):
    _, question, answer = ITEMS[1]
    words = question.split()
    cases = {
        f"{question.upper().replace(' ', '!!\n')} - {answer}": [(1, 1, 1)],
        question: [(1, 1, 0)],
        " ".join([*words[:9], "changed", *words[10:], answer]): [(1, 0.95, 1)],
        " ".join(LONG_ITEM[1].split()[300:315]): [(30, 0.025, 0)],
        f"{' '.join(ITEMS[7][1:])} and {' '.join(ITEMS[2][1:])}": [
            (2, 1, 1),
            (7, 1, 1),
        ],
        answer: [],
        " ".join(words[:7]): [],
        " x ".join(map(" ".join, pairwise(words))): [],
        " ".join(reversed(words)): [],
    }
    leaks_per_doc = collect_leaks(spark, index, list(cases))
    summary = [
        [(x.item_id, x.question_overlap, x.answer_overlap) for x in leaks]
        for leaks in leaks_per_doc
    ]
    assert summary == list(cases.values())


def is_leak(question: list, answer: list, text: list) -> bool:
    """Return whether any window of the text matches the default leak rules, by brute force."""
    words = question + answer
    ngram_size = 4 if len(words) >= 8 else len(words)
    window_size = 96 + 2 * len(words)
    item_ngrams, text_ngrams = (
        [*zip(*(tokens[i:] for i in range(ngram_size)))] for tokens in (words, text)
    )
    for start in (
        position for position, ngram in enumerate(text_ngrams) if ngram in item_ngrams
    ):
        window_ngrams = set(text_ngrams[start : start + window_size - ngram_size + 1])
        matched = {
            i + j
            for i, ngram in enumerate(item_ngrams)
            if ngram in window_ngrams
            for j in range(ngram_size)
        }
        match_mask = "".join("01"[i in matched] for i in range(len(words)))
        parts = match_mask, match_mask[: len(question)], match_mask[len(question) :]
        meets_threshold = any(
            part.count("1") >= max(8, len(part) / 2) for part in parts
        )
        if meets_threshold or "1" * 13 in match_mask or "0" not in match_mask:
            return True
    return False


def test_retrieval_matches_brute_force_pairwise_check(spark):
    rng = random.Random(10)

    def generate_words(count: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.3))}" for _ in range(count)]

    def generate_text_with_excerpts(item: list[str]) -> list[str]:
        text = generate_words(rng.randrange(80))
        for start in rng.choices(range(-3, len(item)), k=rng.randint(1, 8)):
            text += item[max(start, 0) :][: rng.choice([4, 5, 8, 13])] + generate_words(
                rng.choice([1, 40])
            )
        return text

    sizes = [
        (rng.choice([2, 6, 8, 16, 40]), rng.choice([0, 1, 9, 30])) for _ in range(30)
    ]
    items = [
        (generate_words(question_len), generate_words(answer_len))
        for question_len, answer_len in sizes
    ]
    texts = [
        generate_text_with_excerpts(sum(rng.choice(items), [])) for _ in range(300)
    ]
    rows = [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]

    leaks_per_doc = collect_leaks(
        spark, BenchmarkIndex(make_items_df(spark, rows)), [*map(" ".join, texts)]
    )

    expected = [
        [i for i, item in enumerate(items) if is_leak(*item, text)] for text in texts
    ]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == expected
    assert 50 < expected.count([]) < 250


def test_detects_short_items_and_standalone_questions_and_answers(spark, index):
    question = random_text(RNG, 8)
    answer = random_text(RNG, 30)
    items = [
        (1, "What is the capital of Australia?", "Canberra"),
        (2, question, answer),
    ]
    fragmented_answer = " x ".join(
        " ".join(answer.split()[i : i + 4]) for i in range(0, 20, 5)
    )
    texts = [
        "So what is the capital of Australia? Canberra.",
        items[0][1],
        question,
        fragmented_answer,
    ]

    leaks_per_doc = collect_leaks(
        spark, BenchmarkIndex(make_items_df(spark, items)), texts
    )

    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == [
        [1],
        [],
        [2],
        [2],
    ]
    assert (index.n_unusable, index.n_shards) == (2, 2)


def test_splits_long_item_in_linear_time(spark):
    item_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS item_id", "repeat('? ', 200000) text"
    )
    start_time = time.monotonic()
    assert split_question_answer(item_df).first().answer == ""
    assert time.monotonic() - start_time < 10


def test_drop_contaminated_keeps_edge_case_rows_and_avoids_shuffle(spark, index):
    texts = [*EDGE_CASE_TEXTS, ITEMS[4][1], ITEMS[4][1]]
    docs_df = documents(spark, texts, ids=[1] * (len(texts) - 1) + [None])
    clean_df = drop_contaminated(docs_df, index)
    assert clean_df.columns == docs_df.columns and not re.search(
        r"\bExchange", get_executed_plan(clean_df)
    )
    assert Counter(row.text for row in clean_df.collect()) == Counter(EDGE_CASE_TEXTS)
    assert find_leaks(documents(spark, []), index).collect() == []


def test_empty_benchmark_finds_no_leaks(spark):
    leaks_df = find_leaks(
        documents(spark, [ITEMS[0][1]]), BenchmarkIndex(make_items_df(spark, []))
    )
    assert leaks_df.collect() == [(0, False, [])]


def test_splits_item_text_into_question_and_answer(spark):
    texts = [
        "Why? So. Answer: this",
        "Who? Where? Here.",
        "One. Two.\nThree.",
        "Only this?",
        None,
    ]
    split_df = split_question_answer(
        spark.createDataFrame(enumerate(texts), "item_id INT, text STRING")
    )
    assert [row[1:] for row in collect_sorted_rows(split_df)] == [
        ("Why? So. ", "Answer: this"),
        ("Who? Where?", " Here."),
        ("One. Two.", "\nThree."),
        ("Only this?", ""),
        ("", ""),
    ]


def test_flags_sample_documents_with_benchmark_ngram_overlap(spark, data_dir):
    def extract_ngrams(text: str, size: int) -> set:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[shift:] for shift in range(size))))

    def find_overlapping_doc_ids(size: int) -> set:
        benchmark_ngrams = set().union(
            *(extract_ngrams(row.text, size) for row in items)
        )
        return {
            row.doc_id
            for row in docs
            if extract_ngrams(row.text, size) & benchmark_ngrams
        }

    items, docs = (
        queries.read(spark, data_dir, t).collect() for t in ("benchmark", "documents")
    )
    results = queries.benchmark_leaks(spark, data_dir).collect()
    assert len(results) == len(docs)
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in results if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )

"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from bayledger.llm import jaccard, shingles
from bayledger.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from bayledger.llm.signatures import compute_prefix_signatures
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_executed_plan, random_text


def brute_force_clusters(
    texts: list, ids: list, width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {doc_id: set() for doc_id in ids if doc_id is not None}
    for doc_id, text in zip(ids, texts):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.get(doc_id, set()).update(
            tuple(words[i : i + width]) for i in starts
        )
    components, n_links = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
            low, high = sorted([components[left], components[right]])
            if low != high:
                components = {
                    i: low if root == high else root for i, root in components.items()
                }
    return [
        (i, len(shingle_sets[i]), components[i], n_links[i])
        for i in sorted(shingle_sets)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1, vocabulary=3)
    return " ".join(words[rng.randrange(4) :])


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    rng = random.Random(7)
    hot_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    chain_words = random_text(rng, 200).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Few WORDS here", "few\twords\n here", "É a", "é a"),
        # The first pair's Jaccard similarity (3/4) equals the threshold; the second's (5/7) is below it.
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "k l m n o p q r s",
            "k l m n o p q r s t u",
        ),
        *[random_text(rng, 40)] * 120,
        *(apply_random_edits(rng, hot_text, rng.randint(0, 4)) for _ in range(150)),
        *(
            f"{passage} {random_text(rng, rng.choice([1, 12, 12, 40]))}"
            for _ in range(40)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        *(f"{long_text[:400]} {random_text(rng, 14)}" for _ in range(5)),
        *(
            passage,
            long_text,
            apply_random_edits(rng, long_text, 300),
            "the " * 500,
            "the " * 6,
        ),
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    return [*texts, hot_text, texts[-1], "more of the same id"], [
        *ids,
        None,
        ids[-1],
        ids[-2],
    ]


@pytest.mark.parametrize("threshold", ["1/2", "3/4", "9/10", "1"])
def test_similar_sets_always_share_a_signature(threshold):
    rng, threshold = np.random.default_rng(1), Fraction(threshold)
    for _ in range(300):
        union_size = int(rng.choice([1, 4, 20, 64, 90, 700]))
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = rng.choice(rng.choice([0, 10, 200, 300], 2), union_size)
        # The worst case for prefix filtering is when the sets differ in their rarest tokens.
        order = (
            np.lexsort((tokens, frequencies))
            if rng.random() < 0.7
            else rng.permutation(union_size)
        )
        differing = order[: int((1 - threshold) * union_size)]
        drop_from_left = rng.random(len(differing)) < rng.choice([0, 0.5])
        index_sets = (
            np.setdiff1d(order, differing[mask])
            for mask in (drop_from_left, ~drop_from_left)
        )
        left, right = (
            compute_prefix_signatures(
                tokens[indices], frequencies[indices], len(indices), threshold, (8, 128)
            )
            for indices in index_sets
        )
        assert np.intersect1d(left, right).size


def test_single_shared_frequent_token_yields_no_candidates():
    tokens = np.random.default_rng(2).integers(0, 2**63, (2, 100))
    tokens[:, 0] = -1

    def count_shared_signatures(frequency: int) -> int:
        left, right = (
            compute_prefix_signatures(
                doc_tokens, np.full(100, frequency), 100, Fraction(3, 4), (8, 128)
            )
            for doc_tokens in tokens
        )
        return np.intersect1d(left, right).size

    assert [
        count_shared_signatures(2),
        count_shared_signatures(50),
        count_shared_signatures(500),
    ] == [1, 0, 0]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.9)])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, width, threshold):
    clusters_df = cluster_near_duplicates(
        documents(spark, *corpus),
        width,
        threshold,
        class_limits=(3, 20),
        block_load=20_000,
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        *corpus, width, Fraction(str(threshold))
    )


def test_components_match_brute_force_without_link_counts(spark, corpus):
    clusters_df = cluster_near_duplicates(
        documents(spark, *corpus), count_links=False, block_load=20_000
    )
    assert collect_sorted_rows(clusters_df) == [
        row[:3] for row in brute_force_clusters(*corpus, 5, Fraction(3, 4))
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(11)
    original = random_text(rng, 400)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1500)]
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    clusters_df = cluster_near_duplicates(documents(spark, texts))

    assert (
        collect_sorted_rows(clusters_df, "component_id", "n_links")
        == [(0, 1499)] * 1500
    )
    assert candidate_counts == [0]


@pytest.mark.parametrize(("n_open", "n_settled"), [(1800, 0), (300, 2000)])
def test_tiles_of_skewed_group_are_balanced_across_partitions(spark, n_open, n_settled):
    candidates_df = spark.range(n_open + n_settled).selectExpr(
        "7L leader",
        "id doc_id",
        "100L n_shared",
        "7L clique",
        f"id >= {n_open} settled",
    )
    tiles_df = jaccard._assign_tiles(
        jaccard._assign_blocks(candidates_df, block_load=60_000)
    )

    assignments = (
        tiles_df.select(spark_partition_id(), "low", "high").distinct().collect()
    )
    tiles_per_partition = Counter(
        partition_id for partition_id, *_ in assignments
    ).values()
    assert len(assignments) == len({(low, high) for _, low, high in assignments}) > 80
    assert (
        len(tiles_per_partition) == 8
        and max(tiles_per_partition) - min(tiles_per_partition) <= 1
    )


def test_partitioned_tiles_are_not_reshuffled(spark):
    candidates_df = spark.range(4).selectExpr(
        "7L leader", "id doc_id", "id clique", "id block", "4L n_open", "4L n_partners"
    )
    members_df = spark.range(4).selectExpr(
        "id doc_id",
        "1L n_twins",
        "1L n_shingles",
        "array(5L) shingles",
        "array(7L) leaders",
    )
    plan = get_executed_plan(jaccard._verify(candidates_df, members_df, Fraction(3, 4)))
    assert "shufflepartitionidpassthrough" in plan and not re.search(
        r"hashpartitioning.*low", plan
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark, ["a b", "A  b", "a b", "c", None, None], ids=[5, 3, None, 4, 6, 7]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]


def test_empty_input_and_invalid_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_multi_hop_shuffle_and_small_blocks_do_not_change_results(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(shingles, "_BUCKET_BYTES", 10_000)
    monkeypatch.setattr(shingles, "_FAN_OUT", 4)
    monkeypatch.setattr(jaccard, "_FEWEST_IN_BLOCK", 3)
    clusters_df = cluster_near_duplicates(documents(spark, *corpus))
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        *corpus, 5, Fraction(3, 4)
    )


@pytest.mark.parametrize("n_buckets", [100, 4096, 10**5, 10**7])
def test_shuffle_batches_stay_large_for_any_bucket_count(n_buckets):
    values = np.random.default_rng(0).integers(0, 2**63, 300_000)
    kinds = np.zeros(len(values), np.int8)
    bucket_span = shingles._bucket_spans_per_hop(n_buckets)[0]
    batches = shingles._pack_shuffle_batches(
        values % 600, values, kinds, n_buckets, bucket_span
    )
    assert len(batches) <= 4096 and batches.nbytes < 17.5 * len(values)


def test_detects_near_duplicates_after_shared_lines_are_removed(spark):
    rng = random.Random(7)
    shared_line = random_text(rng, 200)
    unique_lines = [random_text(rng, 10) for _ in range(5)]
    original_df = documents(spark, [f"{shared_line}\n{line}" for line in unique_lines])
    # Document 0 has already been dropped, and the text of document 4 has been replaced.
    cleaned_texts = {
        1: f"{shared_line}\n{unique_lines[1]}",
        2: unique_lines[2],
        3: unique_lines[3],
        4: "something else",
    }
    docs_df = documents(spark, [*cleaned_texts.values()] * 3, [*cleaned_texts] * 3)
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df, uncut=original_df), "doc_id"
    ) == [(1,), (4,)]

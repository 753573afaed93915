"""Tests for line deduplication against a brute-force reference implementation."""

import random

import pytest

from bayledger.llm import queries
from bayledger.llm.line_dedup import remove_repeated_lines
from bayledger.workspace import ScratchSpace
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_executed_plan, random_text


def brute_force_dedup(texts: list, min_lines: int = 3, min_words: int = 50) -> list:
    """Remove duplicate line spans, checking up to 2 * min_lines lines, not just minimal spans."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        content_lines = [(i, line.strip(" \t\r\f\v")) for i, line in enumerate(lines)]
        content_lines = [(i, line) for i, line in content_lines if line]
        duplicate_indices = set()
        for start in range(len(content_lines)):
            for stop in range(
                start + 1, min(start + 2 * min_lines, len(content_lines)) + 1
            ):
                indices, span = zip(*content_lines[start:stop])
                if (
                    len(span) >= min_lines
                    or len(" ".join(span).encode().split()) >= min_words
                ):
                    duplicate_indices.update(indices if span in seen else ())
                    seen.add(span)
        results.append(
            text
            and "\n".join(x for i, x in enumerate(lines) if i not in duplicate_indices)
        )
    return results


def collect_texts(docs) -> list:
    return [row.text for row in sorted(docs.select("doc_id", "text").collect())]


def test_removes_duplicate_spans_and_preserves_other_lines(spark):
    passage = random_text(random.Random(1), 50)
    short_passage = random_text(random.Random(2), 49)
    texts = [
        f"a\nb\nc\nd\n{passage}\nfooter\n{short_passage}",
        "new\n  b\r\n\nc\nd\nend",
        f"a\nb\nother\n{passage}\nmore\n{short_passage}\n",
        "x\ny\nz\nx\ny\nz\nfooter",
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)

    deduped_df = remove_repeated_lines(docs, count_as="n_removed")

    assert deduped_df.columns == [*docs.columns, "n_removed"]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_removed", "lines") == [
        (doc_id, text, n_removed, "not ours")
        for doc_id, (text, n_removed) in enumerate(
            [
                (texts[0], 0),
                ("new\n\nend", 3),
                (f"a\nb\nother\nmore\n{short_passage}\n", 1),
                ("x\ny\nz\nfooter", 3),
                *((text, 0) for text in EDGE_CASE_TEXTS),
            ]
        )
    ]


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 8), (4, 100), (1, 50)])
def test_matches_brute_force_on_skewed_low_cardinality_lines(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        *["on every page"] * 6,
        *(random_text(rng, rng.randint(1, 9)) for _ in range(14)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [texts[0]] * 200 + [
        "same\n" * 5000,
        "\n".join(map(str, [*range(9000)] * 2)),
    ]

    deduped_df = remove_repeated_lines(documents(spark, texts), min_lines, min_words)

    assert collect_texts(deduped_df) == brute_force_dedup(texts, min_lines, min_words)


def test_handles_null_ids_duplicate_ids_and_emptied_documents(spark):
    span = "a\nb\nc"
    texts = [
        span,
        span,
        span,
        f"{span}\nd",
        f"{span}\nd",
        "e\nf\ng\nh",
        f"{span}\n\n",
        "",
    ]
    docs = documents(spark, texts, ids=[None, 1, 1, 2, 2, 2, 3, 4])
    assert collect_sorted_rows(
        remove_repeated_lines(docs, drop_emptied=True), "doc_id", "text"
    ) == [
        *((None, span), (1, span), (1, span)),
        *((2, "d"), (2, "d"), (2, "e\nf\ng\nh"), (4, "")),
    ]
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_deduplicates_sample_documents_without_python_udfs(
    spark, data_dir, monkeypatch
):
    plans, original_table = [], ScratchSpace.table

    def capture_plan(scratch, rows, label):
        plans.append(get_executed_plan(rows))
        return original_table(scratch, rows, label)

    monkeypatch.setattr(ScratchSpace, "table", capture_plan)
    deduped_df = queries.deduplicated_lines(spark, data_dir)

    texts = collect_texts(queries.read(spark, data_dir, "documents"))
    assert texts != collect_texts(deduped_df) == brute_force_dedup(texts)
    assert not any(
        keyword in "".join([*plans, get_executed_plan(deduped_df)])
        for keyword in ("Python", "Arrow")
    )

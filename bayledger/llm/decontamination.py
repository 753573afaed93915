"""Detect benchmark items in training documents using BM25 retrieval and exact verification.

Items are indexed by word bigrams, ignoring case and punctuation. Every passage of every document is
used as a query, and block-max WAND returns each item whose BM25 score reaches that item's
threshold. The threshold is the minimum score a leak of the item can have, so there are no false
negatives. Each hit is then verified by measuring how much of the item's question and answer appears
in the document.

The index is built with Spark and broadcast to avoid shuffling the corpus. An index too large to
broadcast is searched in several passes, with one shard of bounded size in memory at a time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    log1p,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)

from bayledger.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from bayledger.llm.leak_rules import TERM_PATTERN, BenchmarkItem, MatchConfig
from bayledger.llm.tasks import BroadcastModel, apply_to_texts, map_rows, sanitize_text
from bayledger.llm.wand import BlockMaxIndex
from bayledger.llm.words import tokenize_normalized, grams
from bayledger.operators.groups import with_salted_totals
from bayledger.workspace import ScratchSpace, materialise

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["key", "item_id", "question_words", "width"], pa.int64())
    | dict.fromkeys(["words", "grams", "term"], pa.list_(pa.int64()))
    | {"weight": pa.list_(pa.float64()), "threshold": pa.float64()}
)
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "longest_run": pa.int64(),
    }
)
_LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item_id: BIGINT, bm25: DOUBLE, question_overlap: DOUBLE, "
    "answer_overlap: DOUBLE, longest_run: BIGINT>>"
)

# Patterns for the end of an item's question, in priority order: before "Answer:", after the last
# question mark followed by words, or before the last sentence. They are matched against the text
# truncated after its last letter or digit.
_UP_TO_LAST_WORD_PATTERN = r"(?s)^(.*[\p{L}\p{N}])"
_QUESTION_PATTERNS = (r"(?is)^(.+)\banswer\s*+:", r"(?s)^(.+\?)", r"(?s)^(.+[.!])\s")


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id, question, answer``.

    A single-sentence text becomes the question, and a null text is treated as empty. Runs in time
    linear in the text length.
    """
    text = sanitize_text("text")
    trimmed_text = regexp_extract(text, _UP_TO_LAST_WORD_PATTERN, 1)
    candidates = [
        nullif(regexp_extract(trimmed_text, pattern, 1), lit(""))
        for pattern in _QUESTION_PATTERNS
    ]
    question = coalesce(*candidates, text)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class _IndexShard:
    """One shard of the index, with postings for retrieval and word hashes for verification."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._thresholds = items["threshold"].to_numpy()
        words, counts = flatten_list_array(items["words"])
        self._words = words.view(np.uint64)
        self._offsets = lengths_to_offsets(counts)
        self._grams = pd.Index(pd.unique(flatten_list_array(items["grams"])[0]))
        self._widths = items["width"].to_numpy()
        terms, counts = flatten_list_array(items["term"])
        item_indices = parent_indices(counts)
        # Normalise weights by each item's threshold so that all items share a threshold of 1.
        impacts = (
            flatten_list_array(items["weight"])[0] / self._thresholds[item_indices]
        )
        self._index = BlockMaxIndex(terms.view(np.uint64), item_indices, impacts)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        leaks_by_row = [[] for _ in texts]
        hits = self._retrieve(hashes, words.counts)
        for width, group in hits.groupby(self._widths[hits["item"]]):
            ngrams, counts = grams(hashes, words.counts, range(width))
            ngrams = ngrams.view(np.int64)
            match_positions = np.flatnonzero(self._grams.get_indexer(ngrams) >= 0)
            match_positions = np.split(
                match_positions,
                np.searchsorted(match_positions, lengths_to_offsets(counts)[1:-1]),
            )
            for row_idx, item_idx, score in group.itertuples(index=False):
                if len(positions := match_positions[row_idx]) and (
                    leak := self._item(item_idx).verify(positions, ngrams[positions])
                ):
                    bm25 = score * self._thresholds[item_idx]
                    leaks_by_row[row_idx].append(
                        {"item_id": self._item_ids[item_idx], "bm25": bm25} | leak
                    )
        return pa.array(leaks_by_row, pa.list_(_LEAK_TYPE))

    def _item(self, item_idx: int) -> BenchmarkItem:
        words = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        return BenchmarkItem(words, self._question_words[item_idx], self._matching)

    def _retrieve(self, hashes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        """Return candidate (text, item) pairs, each with its highest passage score."""
        overlap = self._matching.passage_overlap
        stride = self._matching.passage_words - overlap
        terms, counts = grams(hashes, counts, TERM_PATTERN)
        terms = self._index.term_numbers(terms)
        n_passages = -(-counts // stride)
        is_indexed = terms >= 0
        terms = terms[is_indexed]
        positions = concat_ranges(0, counts)[is_indexed]
        passages = (
            np.repeat(lengths_to_offsets(n_passages)[:-1], counts)[is_indexed]
            + positions // stride
        )
        in_prev_passage = (positions >= stride) & (positions % stride < overlap)
        hits = self._index.search(
            np.concatenate([passages, passages[in_prev_passage] - 1]),
            np.concatenate([terms, terms[in_prev_passage]]),
            threshold=1.0,
        )
        hits["row"] = parent_indices(n_passages)[hits["query"]]
        return hits.groupby(["row", "item"], as_index=False)["score"].max()


class BenchmarkIndex:
    """BM25 index over items with an integer ``item_id``, a ``question`` and an ``answer``.

    Term statistics are computed over all items, and the index is materialised as a table. Searching
    takes one pass over the texts per ``shard_words`` indexed words. A null question or answer is
    treated as empty, and duplicate rows are dropped. Items may be any length, but those with fewer
    than two words have no bigrams to index and are counted in ``n_unusable``.
    """

    def __init__(
        self,
        items: DataFrame,
        matching: MatchConfig = MatchConfig(),
        shard_words: int = 1_000_000,
    ):
        self._spark = items.sparkSession
        self._matching = matching
        with ScratchSpace(self._spark) as scratch:
            tokenized_df = scratch.table(_tokenize_items(items), "test-items")
            is_usable = size("terms") > 0
            agg_exprs = (
                count_if(~is_usable),
                count_if(is_usable),
                zeroifnull(F.sum(size("terms"))),
            )
            self.n_unusable, n_items, n_terms = tokenized_df.agg(*agg_exprs).first()
            self.n_shards = math.ceil((n_terms + n_items) / shard_words)
            if n_items:
                weighted_df = _compute_bm25_weights(
                    tokenized_df.where(is_usable), n_items, n_terms / n_items, matching
                )
                index_df = map_rows(
                    weighted_df,
                    partial(_add_score_thresholds, matching=matching),
                    _INDEX_SCHEMA,
                )
                self._items = scratch.result(index_df, "test-postings")

    def with_leaks(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as a ``row`` struct with its ``leaks`` sorted by ``item_id``.

        Matches from all shards but the first are materialised and joined back on document ID and
        text hash. Spark broadcasts them if their measured size is small enough.
        """
        rows = docs.select(struct("*").alias("row"))
        empty_leaks = array().cast(_LEAKS_SCHEMA)
        join_key = struct("row.doc_id", sha2("row.text", 256).alias("digest"))
        shard_results = []
        for shard_idx in range(1, self.n_shards):
            if shard := self._shard(shard_idx):
                matches_df = rows.select(
                    join_key.alias("of"),
                    explode(_find_shard_leaks(shard)).alias("leak"),
                )
                shard_results.append(materialise(matches_df.distinct(), "leaks"))
                shard.release()

        leaks = (
            _find_shard_leaks(shard)
            if self.n_shards and (shard := self._shard(0))
            else empty_leaks
        )
        if shard_results:
            extra_leaks_df = (
                reduce(DataFrame.union, shard_results)
                .groupBy("of")
                .agg(collect_list("leak"))
            )
            extra_leaks_df = materialise(extra_leaks_df.toDF("of", "more"), "leaks")
            rows = rows.join(extra_leaks_df, join_key == col("of"), "left")
            leaks = concat(leaks, coalesce("more", empty_leaks))
        return rows.select("row", sort_array(leaks).alias("leaks"))

    def _shard(self, shard_idx: int) -> BroadcastModel | None:
        shard_items = self._items.where(
            pmod("key", lit(self.n_shards)) == shard_idx
        ).toArrow()
        return (
            BroadcastModel(
                self._spark, _IndexShard(shard_items.sort_by("key"), self._matching)
            )
            if shard_items
            else None
        )


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and all ``leaks`` for each row of ``docs``.

    Every passage is searched, regardless of text length. Null or empty texts are never flagged, and
    an empty index flags nothing. IDs are only passed through, so they may be null or duplicated.
    """
    leaks_df = index.with_leaks(docs.select("doc_id", "text"))
    return leaks_df.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark items."""
    return index.with_leaks(docs).where(size("leaks") == 0).select("row.*")


def _find_shard_leaks(shard: BroadcastModel) -> Column:
    return apply_to_texts(
        lambda texts: shard.value.leaks(texts), "row.text", _LEAKS_SCHEMA
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    def hash_tokens(pattern: tuple[int, ...] | None, text: Column) -> Column:
        def hash_batch(texts: pa.Array) -> pa.Array:
            words = tokenize_normalized(texts)
            hashes, counts = words.hashes(), words.counts
            if pattern:
                hashes, counts = grams(hashes, counts, pattern)
            return to_list_array(hashes.view(np.int64), counts)

        return apply_to_texts(hash_batch, text, "ARRAY<BIGINT>")

    full_text = concat_ws(" ", "question", "answer")
    return (
        items.select(
            col("item_id").cast("long"),
            size(hash_tokens(None, col("question"))).alias("question_words"),
            hash_tokens(None, full_text).alias("words"),
            hash_tokens(TERM_PATTERN, full_text).alias("terms"),
        )
        .distinct()
        .withColumn("key", xxhash64("item_id", "question_words", "words"))
    )


def _compute_bm25_weights(
    items: DataFrame, n_items: int, mean_terms: float, matching: MatchConfig
) -> DataFrame:
    """Return each item with its distinct terms and their BM25 weights."""
    postings = (
        items.select(
            "key", size("terms").alias("n_terms"), explode("terms").alias("term")
        )
        .groupBy("key", "n_terms", "term")
        .agg(count("*").alias("tf"))
    )
    tf = col("tf")
    doc_freq = col("df")
    n_terms = col("n_terms")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = matching.k1 * (1 - matching.b + matching.b * n_terms / mean_terms)
    return (
        with_salted_totals(
            postings, ["term"], {"df": (F.sum, lit(1))}, spread_by=["key"]
        )
        .withColumn("weight", idf * tf * (matching.k1 + 1) / (tf + length_norm))
        .groupBy("key")
        .agg(collect_list(struct("term", "weight")).alias("postings"))
        .select("key", "postings.term", "postings.weight")
        .join(items.drop("terms"), "key")
    )


def _add_score_thresholds(
    rows: Iterable[dict], matching: MatchConfig
) -> Iterator[dict]:
    for row in rows:
        item = BenchmarkItem(
            np.array(row["words"]).view(np.uint64), row["question_words"], matching
        )
        threshold = item.least_score(dict(zip(row["term"], row["weight"])))
        yield row | {"width": item.width, "grams": item.grams, "threshold": threshold}

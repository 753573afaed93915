"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model (Chen and Goodman, 1998) over case-folded
letters, with the separators between words collapsed to one space. A text is assigned the language
with the lowest per-character cross-entropy. It is rejected if that entropy exceeds the language's
median by more than a margin calibrated on held-out texts.

Counting and smoothing run as Spark aggregations over all labelled texts. Only the pruned model,
stored as sorted arrays of hashes, is broadcast to the scoring tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    explode,
    inline,
    left,
    length,
    lit,
    log10,
    right,
    substr,
    when,
)

from bayledger.llm import words
from bayledger.llm.arrays import lengths_to_offsets, concat_ranges
from bayledger.llm.tasks import (
    BroadcastModel,
    apply_to_texts,
    sanitize_text,
    slice_batches,
)
from bayledger.workspace import ScratchSpace

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang STRING, score DOUBLE, rejected BOOLEAN, entropy DOUBLE, n_symbols BIGINT"
)
# Approximate number of Unicode letters. The lowest order backs off to a uniform distribution on them.
_ALPHABET_SIZE = 140_000
# Below this many characters, sampling noise affects a text's entropy more than its topic does.
_STABLE_ENTROPY_LENGTH = 100
_CALIBRATION_FOLDS = 10


class _CharNgrams(NamedTuple):
    """Distinct character n-grams in a batch, each occurrence's index into them, and per-text counts."""

    distinct: np.ndarray
    uses: np.ndarray
    counts: np.ndarray


def _hash_columns(columns: list[np.ndarray], size: int) -> np.ndarray:
    hashes = np.ones(size, np.uint64)
    for column in columns:
        hashes *= words.HASH_BASE
        hashes += column
    return hashes


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    return _hash_columns(list(code_points.T), len(code_points))


def _extract_ngrams(texts: pa.Array, order: int) -> _CharNgrams:
    """Extract one n-gram per letter and per word end. Texts without letters produce none."""
    code_points, char_classes, offsets = words.normalize_characters(texts, "NFC")
    has_letter = np.maximum.reduceat(char_classes, offsets[:-1]) >= words.LETTER
    in_word = (char_classes >= words.MARK) & np.repeat(has_letter, np.diff(offsets))
    keep_mask = in_word | np.roll(in_word, 1)
    counts = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    symbols = np.where(in_word, code_points.astype("<u4"), np.uint32(words.SPACE))[
        keep_mask
    ]

    # Left-pad each text with spaces so that n-grams never cross text boundaries.
    padding = order - 1
    padded = np.insert(
        symbols, np.repeat(lengths_to_offsets(counts), padding), words.SPACE
    )
    starts = concat_ranges(lengths_to_offsets(counts + padding)[:-1], counts)
    size = len(padded) - padding
    hashes = _hash_columns(
        [padded[shift : shift + size] for shift in range(order)], size
    )
    codes, unique_hashes = pd.factorize(hashes[starts], size_hint=1 << 15)
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[codes] = starts
    return _CharNgrams(padded[unique_starts[:, None] + np.arange(order)], codes, counts)


class _SortedHashMap:
    """A map from 64-bit hashes to floats, with lookups by binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._hashes, first_indices = np.unique(hashes, return_index=True)
        self._values = values[first_indices].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class CharNgramModel:
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    def __init__(self, entries: pd.DataFrame):
        entries = entries.sort_values("size")
        code_points = [
            np.array(group["gram"], f"<U{size}").view("<u4").reshape(-1, size)
            for size, group in entries.groupby("size")
        ]
        ngram_hashes = np.concatenate([_hash_rows(rows) for rows in code_points])
        context_hashes = np.concatenate(
            [_hash_rows(rows[:, :-1]) for rows in code_points]
        )
        self._shares = _SortedHashMap(ngram_hashes, entries["share"].to_numpy())
        self._backoffs = _SortedHashMap(context_hashes, entries["backoff"].to_numpy())

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for size in range(1, ngrams.shape[1] + 1):
            discounted = self._shares.get(_hash_rows(ngrams[:, -size:]), 0)
            probs = (
                discounted
                + self._backoffs.get(_hash_rows(ngrams[:, -size:-1]), 1) * probs
            )
        return probs


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, n_symbols: np.ndarray
) -> np.ndarray:
    return (entropy - baseline) / np.sqrt(1 + _STABLE_ENTROPY_LENGTH / n_symbols)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline entropies, with the excess-entropy margin for rejection."""

    order: int
    models: dict[str, CharNgramModel]
    usual_entropy: dict[str, float]
    margin: float = np.inf

    def verdict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score``, ``rejected``, ``entropy`` and ``n_symbols``."""
        broadcast = BroadcastModel(spark, self)
        return apply_to_texts(
            lambda texts: broadcast.value._judge(texts), text, _PREDICTION_SCHEMA
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        ngrams = _extract_ngrams(texts, self.order)
        scorable = (ngrams.counts > 0) & bool(self.models)
        lang = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        rejected = ngrams.counts == 0
        if scorable.any():
            lengths = ngrams.counts[scorable]
            entropies = self._bits(ngrams, lengths_to_offsets(lengths)[:-1]) / lengths
            best = entropies.argmin(axis=0)
            min_entropy = entropies.min(axis=0)
            baselines = np.array(
                [self.usual_entropy.get(name, 0) for name in self.models]
            )
            lang[scorable] = np.array(list(self.models), dtype=object)[best]
            entropy[scorable] = min_entropy
            # Characters are highly correlated, so scale the evidence by the square root of length.
            score[scorable] = 1 / np.exp2(
                (min_entropy - entropies) * np.sqrt(lengths)
            ).sum(axis=0)
            rejected[scorable] = (
                _excess_entropy(min_entropy, baselines[best], lengths) > self.margin
            )
        return pa.record_batch(
            {
                "lang": pa.array(lang, pa.string()),
                "score": score,
                "rejected": rejected,
                "entropy": pa.array(entropy, mask=~scorable),
                "n_symbols": ngrams.counts,
            }
        ).to_struct_array()

    def _bits(self, ngrams: _CharNgrams, starts: np.ndarray) -> np.ndarray:
        costs = (
            -np.log2(model.probabilities(ngrams.distinct))
            for model in self.models.values()
        )
        return np.array(
            [np.add.reduceat(cost.take(ngrams.uses), starts) for cost in costs]
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_entries: int = 2_000_000,
    false_rejection: float = 0.001,
    min_margin: float = 0.5,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of ``docs``, ignoring rows where either is null.

    The models hold at most ``max_entries`` n-grams in total. The rarest are pruned, and their
    probability mass goes to the lower order. For calibration, 10% of the texts are held out and
    scored by models trained on the rest. The margin is set to reject a ``false_rejection`` fraction
    of the held-out set, but is at least ``min_margin`` bits per character. A small held-out set
    widens the margin, and an empty one disables entropy-based rejection.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        sanitize_text("text").alias("text"),
        # Split on a hash of the text so that duplicates land in the same fold.
        (crc32(sanitize_text("text")) % _CALIBRATION_FOLDS == 0).alias("set_aside"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.table(_count_ngrams(labelled, order), "character-grams")
        max_ngrams = max_entries // (
            order * max(counts.select("lang").distinct().count(), 1)
        )
        calibration, final = (
            LanguageIdentifier(
                order, _collect_models(_apply_kneser_ney(ngrams, order, max_ngrams)), {}
            )
            for ngrams in (counts.where(~col("set_aside")), counts)
        )
    held_out = _build_entropy_histogram(labelled.where("set_aside"), calibration)
    if held_out.empty:
        return final

    def weighted_quantile(rows: pd.DataFrame, column: str, q: float) -> float:
        return float(
            np.quantile(rows[column], q, weights=rows["count"], method="inverted_cdf")
        )

    baselines = dict.fromkeys(
        [*calibration.models, *final.models],
        weighted_quantile(held_out, "entropy", 0.5),
    )
    baselines |= {
        lang: weighted_quantile(rows, "entropy", 0.5)
        for lang, rows in held_out.groupby("lang")
    }
    held_out["excess"] = _excess_entropy(
        held_out.entropy, held_out.lang.map(baselines), held_out.n_symbols
    )
    margin = max(min_margin, weighted_quantile(held_out, "excess", 1 - false_rejection))
    # A small sample can't estimate such an extreme quantile, so extrapolate an exponential tail.
    margin *= max(1, np.log(1 / false_rejection) / np.log1p(held_out["count"].sum()))
    return replace(final, usual_entropy=baselines, margin=margin)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id, lang, score, rejected, entropy, n_symbols`` for each row of ``docs``.

    ``lang`` is the most likely language, even for rejected texts; ties are broken alphabetically.
    ``score`` is the confidence relative to the other languages, from 0 to 1. Null texts and texts
    without letters are labelled ``und`` with score 0 and rejected. If the identifier has no models,
    every text is ``und`` and only those without letters are rejected. Texts are never truncated,
    and ids are passed through unchanged.
    """
    prediction = identifier.verdict(docs.sparkSession, "text")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows of ``docs`` that ``identify_languages`` rejects, without a shuffle."""
    return docs.where(~identifier.verdict(docs.sparkSession, "text")["rejected"])


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.Table.from_batches([batch])
                .group_by(["lang", "set_aside"])
                .aggregate([])
            )
            for lang, is_held_out in zip(groups["lang"], groups["set_aside"]):
                in_group = pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["set_aside"], is_held_out),
                )
                for chunk in slice_batches([batch.filter(in_group)]):
                    distinct, codes, _ = _extract_ngrams(chunk["text"], order)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(distinct)),
                            "set_aside": pa.repeat(is_held_out, len(distinct)),
                            "gram": pa.array(
                                distinct.view(f"<U{order}").ravel(), pa.string()
                            ),
                            "n": np.bincount(codes),
                        }
                    )

    return (
        labelled.mapInArrow(
            count_partition, "lang STRING, set_aside BOOLEAN, gram STRING, n BIGINT"
        )
        .groupBy("lang", "set_aside", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _apply_kneser_ney(counts: DataFrame, order: int, max_ngrams: int) -> DataFrame:
    """Compute Kneser-Ney discounted probabilities and backoff weights.

    At most ``max_ngrams`` n-grams are kept per language and order.
    """
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Lower orders use continuation counts: the number of distinct preceding characters.
    suffixes = [right("gram", lit(size)) for size in range(2, order + 1)]
    lower_orders = (
        highest_order.select(
            "lang", explode(array(*suffixes).cast("array<string>")).alias("gram")
        )
        .distinct()
        .groupBy("lang", substr("gram", lit(2)).alias("gram"))
        .agg(count("*").alias("n"))
    )
    ngrams = highest_order.union(lower_orders).withColumn("size", length("gram"))

    n = col("n")
    n_singletons, n_doubletons = (
        F.sum(when(n == k, col("count")).otherwise(0)) for k in (1, 2)
    )
    frequency_window = Window.partitionBy("lang", "size").orderBy(n.desc())
    smoothing_params = (
        ngrams.groupBy("lang", "size", "n")
        .count()
        .withColumn("fits", F.sum("count").over(frequency_window) <= max_ngrams)
        .groupBy("lang", "size")
        .agg(
            ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
                "discount"
            ),
            F.min(when(col("fits"), n)).alias("least_kept"),
        )
    )
    # The alphabet size bounds the number of n-grams in each window partition.
    context_window = Window.partitionBy("lang", left("gram", col("size") - 1))
    is_retained = n >= col("least_kept")
    total = F.sum(n).over(context_window)
    backoff_mass = F.sum(when(is_retained, col("discount")).otherwise(n)).over(
        context_window
    )
    return (
        ngrams.join(smoothing_params, ["lang", "size"])
        .withColumns(
            {"share": (n - col("discount")) / total, "backoff": backoff_mass / total}
        )
        .where(is_retained)
        .select("lang", "size", "gram", "share", "backoff")
    )


def _collect_models(entries: DataFrame) -> dict[str, CharNgramModel]:
    by_language = entries.toArrow().to_pandas().groupby("lang")
    return {lang: CharNgramModel(rows) for lang, rows in by_language}


def _build_entropy_histogram(
    texts: DataFrame, identifier: LanguageIdentifier
) -> pd.DataFrame:
    """Count texts by language, entropy and log-scale length. Rounding bounds the result size."""
    return (
        texts.select(inline(array(identifier.verdict(texts.sparkSession, "text"))))
        .where(col("entropy").isNotNull())
        .groupBy(
            "lang",
            F.round("entropy", 2).alias("entropy"),
            F.pow(10, F.round(log10("n_symbols"), 1)).alias("n_symbols"),
        )
        .count()
        .toArrow()
        .to_pandas()
    )

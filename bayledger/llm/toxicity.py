"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013). Each coordinate has its
own learning rate, and L1 regularization keeps its weight at exactly zero until its accumulator is
large enough, so only a few hundred of the millions of features end up with a nonzero weight.

Training is data-parallel and produces a single model. In each epoch, every shard of the labelled
texts starts from the same accumulators ``z`` and ``n``. The per-shard deltas are summed and L1 is
applied to the sum, so a feature's gradients count regardless of which shard they came from.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from bayledger.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    to_list_array,
)
from bayledger.llm.tasks import (
    BroadcastModel,
    apply_to_texts,
    compute_num_groups,
    map_numbered_groups,
    add_copy_index,
    release_memory,
    slice_batches,
    select_texts,
)
from bayledger.llm.words import tokenize_normalized, grams
from bayledger.workspace import ScratchSpace

# The intercept is modelled as a feature present in every example, and is exempt from L1.
_INTERCEPT_FEATURE = -1

# A shard emits a feature with no existing accumulators only if ``z`` changed by at least this much.
_MIN_STATE_DELTA = 0.25

# Shards are serialized in small chunks because Spark would hold many copies of one large value.
_CHUNK_BYTES = 1 << 17
_CHUNK_SCHEMA = "shard INT, field INT, start INT, content BINARY"

_STATE_COLUMNS = ["feature", "z", "n"]
_MERGED_STATE_SCHEMA = "feature INT, z DOUBLE, n DOUBLE"
_STATE_DELTA_SCHEMA = "bucket INT, feature ARRAY<INT>, z ARRAY<FLOAT>, n ARRAY<FLOAT>"


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for extracting hashed binary (present or absent) features from text.

    ``patterns`` are word offsets: ``(0, 1)`` is a bigram and ``(0, 2)`` skips one word. Longer
    words are also truncated to each of ``stem_lengths``, so that inflections share a feature.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    bits: int = 26

    def of(
        self, texts: pa.Array, among: pd.Index | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature) pairs as two arrays.

        If ``among`` is given, keep only those features and return their indices in ``among``.
        """
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        feature_groups = [
            grams(hashes, words.counts, pattern) for pattern in self.patterns
        ]
        feature_groups += [
            (words.hashes(length), words.counts) for length in self.stem_lengths
        ]
        encoded_pairs = []
        for group_hashes, counts in feature_groups:
            features = (group_hashes >> np.uint64(64 - self.bits)).view(np.int64)
            if among is not None:
                features = among.get_indexer(features)
            encoded_pairs.append(
                (parent_indices(counts) << self.bits | features)[features >= 0]
            )
        pairs = np.sort(np.concatenate(encoded_pairs))
        pairs = pairs[find_runs(pairs)[0]]
        return pairs >> self.bits, (pairs & ((1 << self.bits) - 1)).astype(np.int32)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 5

    def step(
        self,
        z: np.ndarray,
        n: np.ndarray,
        l1: np.ndarray,
        label: float,
        copies: int = 1,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the updated ``z``, ``n`` and the gradient for ``copies`` copies of one example."""
        weights = self.weights(z, n, l1)
        gradient = _sigmoid(weights.sum()) - label
        updated_n = n + copies * gradient**2
        proximal_term = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        return z + copies * gradient - proximal_term, updated_n, gradient

    def weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model that stores only the nonzero weights, indexed by feature."""

    features: FeatureConfig
    weights: pd.Series
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        broadcast_model = BroadcastModel(spark, self)
        return apply_to_texts(
            lambda texts: broadcast_model.value._score(texts), text, "DOUBLE"
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        row_indices, weight_indices = self.features.of(texts, among=self.weights.index)
        margins = np.bincount(
            row_indices, self.weights.to_numpy()[weight_indices], len(texts)
        )
        return pa.array(_sigmoid(margins + self.intercept))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_examples: int = 200_000,
    shard_bytes: int = 16 << 20,
    max_features: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the full texts of ``docs`` and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash. This bounds the size of the labels,
    so they can be broadcast and the corpus is not shuffled. Each task trains on about
    ``shard_bytes`` of text, even if many rows share an id; each such row is a separate example.
    Null labels and ids are ignored, and an id with several labels takes the maximum. If there is no
    labelled text, the model scores everything 0.

    Between epochs, accumulators are kept for the top ``max_features`` features by ``abs(z)``. A
    feature whose ``z`` grows too slowly to reach the L1 threshold is reset to zero.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        chunks = _TrainingShard.of(rows, features).as_cells(rows["shard"][0])
        release_memory()
        return chunks

    spark = docs.sparkSession
    state = pd.DataFrame({"feature": [_INTERCEPT_FEATURE], "z": 0.0, "n": 0.0})
    with ScratchSpace(spark) as scratch:
        with ScratchSpace(spark) as staging:
            examples = staging.table(
                select_texts(docs).join(broadcast(sampled_labels), "doc_id"), "examples"
            )
            if examples.isEmpty():
                return ToxicityModel(features, pd.Series(dtype=float), -np.inf)
            n_shards = compute_num_groups(examples, shard_bytes)
            shard_id = pmod(xxhash64("doc_id", "text", "copy"), lit(n_shards)).cast(
                "int"
            )
            sharded_examples = add_copy_index(examples).withColumn("shard", shard_id)
            shards = map_numbered_groups(
                sharded_examples, "shard", n_shards, build_shard, _CHUNK_SCHEMA
            )
            shards = scratch.table(shards, "shards")
        for epoch in range(optimizer.epochs):
            state = _Epoch(optimizer, n_shards, epoch).after(
                state, shards, max_features
            )

    l1 = np.where(state["feature"] == _INTERCEPT_FEATURE, 0, optimizer.l1)
    weights = pd.Series(
        optimizer.weights(*state[["z", "n"]].to_numpy().T, l1), state["feature"]
    )
    intercept = weights.pop(_INTERCEPT_FEATURE)
    return ToxicityModel(features, weights[weights != 0], intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5, else 0) for each row.

    Texts are not truncated, and a repeated feature counts once. A null or empty text is scored on
    the intercept alone. Ids are passed through unchanged, so they may be null or duplicated.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


class _TrainingShard(NamedTuple):
    """Featurized training examples, with the per-example lists stored as flat arrays and lengths.

    ``repeated`` holds the intercept followed by the features that occur in several examples, and
    ``places`` holds indices into it. ``singles`` holds the features that occur in only one example.
    """

    labels: np.ndarray
    repeated: np.ndarray
    places: np.ndarray
    n_places: np.ndarray
    singles: np.ndarray
    n_singles: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, features: FeatureConfig) -> Self:
        # Sort so that the example order is deterministic across task retries.
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        examples = []
        for batch in slice_batches(rows.to_batches()):
            row_indices, feature_ids = features.of(batch["text"])
            examples += _split_by_lengths(
                feature_ids, np.bincount(row_indices, minlength=len(batch))
            )

        repeated = pd.Index(
            np.append(np.int32(_INTERCEPT_FEATURE), _find_repeated_features(examples))
        )
        repeated_indices = []
        for i, example in enumerate(examples):
            indices = repeated.get_indexer(example)
            repeated_indices.append(
                np.append(0, indices[indices >= 0]).astype(np.int32)
            )
            examples[i] = example[indices < 0]
        labels = rows["toxic"].to_numpy()
        return cls(
            labels,
            repeated.to_numpy(),
            *_concat_and_clear(repeated_indices),
            *_concat_and_clear(examples),
        )

    def as_cells(self, shard_id: pa.Scalar) -> pa.Table:
        chunks = [
            (
                shard_id,
                np.int32(field),
                np.int32(start),
                packed[start : start + _CHUNK_BYTES],
            )
            for field, packed in enumerate(map(_delta_compress, self))
            for start in range(0, len(packed), _CHUNK_BYTES)
        ]
        return pa.table([*zip(*chunks)], ["shard", "field", "start", "content"])

    @classmethod
    def from_cells(cls, chunks: pa.Table) -> Self:
        chunk_index = chunks.select(["field", "start"]).to_pandas().sort_values("start")
        buffers = [chunk.as_buffer() for chunk in chunks["content"]]
        fields = (
            b"".join(buffers[row] for row in group.index)
            for _, group in chunk_index.groupby("field")
        )
        return cls(*map(_delta_decompress, fields))


def _split_by_lengths(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(values, lengths_to_offsets(lengths)[1:-1])


def _concat_and_clear(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated arrays and their lengths, clearing ``arrays`` to free memory."""
    result = np.concatenate(arrays), np.array([*map(len, arrays)])
    arrays.clear()
    release_memory()
    return result


def _find_repeated_features(examples: list[np.ndarray]) -> np.ndarray:
    features = np.concatenate(examples)
    features.sort()
    duplicates = features[1:][features[1:] == features[:-1]]
    return duplicates[find_runs(duplicates)[0]]


def _delta_compress(values: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress ``values``.

    Ascending values have small deltas, whose high bytes compress to almost nothing.
    """
    deltas = np.diff(values.astype(np.int32, copy=False), prepend=np.int32(0))
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())


def _delta_decompress(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.cumsum(
        planes.reshape(4, len(planes) // 4).T.ravel().view(np.int32), dtype=np.int32
    )


@dataclass(frozen=True)
class _Epoch:
    """One training pass over all shards. The optimizer state is sorted by feature."""

    learner: FtrlOptimizer
    n_shards: int
    number: int

    def after(
        self, state: pd.DataFrame, shards: DataFrame, max_features: int
    ) -> pd.DataFrame:
        broadcast_state = BroadcastModel(shards.sparkSession, state)

        def train_shard(chunks: pa.Table) -> pa.Table:
            deltas = self._changes(
                _TrainingShard.from_cells(chunks), broadcast_state.value
            )
            release_memory()
            return self._in_parcels(*deltas)

        def merge_bucket(bucket_deltas: pa.Table) -> pa.Table:
            return self._merged(bucket_deltas, broadcast_state.value)

        deltas = map_numbered_groups(
            shards, "shard", self.n_shards, train_shard, _STATE_DELTA_SCHEMA
        )
        merged = (
            map_numbered_groups(
                deltas, "bucket", self.n_shards, merge_bucket, _MERGED_STATE_SCHEMA
            )
            .orderBy(col("feature") != _INTERCEPT_FEATURE, -F.abs("z"), "feature")
            .limit(max_features + 1)
        )
        with ScratchSpace(shards.sparkSession) as scratch:
            state = (
                scratch.table(merged, "accumulators")
                .toArrow()
                .sort_by("feature")
                .to_pandas()
            )
        broadcast_state.release()
        return state

    def _changes(self, shard: _TrainingShard, state: pd.DataFrame) -> list[np.ndarray]:
        """Train on one shard and return the features to update with their ``z`` and ``n`` deltas.

        A new feature that occurs only once has zero weight when it is seen, so its deltas follow
        directly from that example's gradient.
        """
        other_features = pd.Index(
            state["feature"][~state["feature"].isin(shard.repeated)], np.int32
        )
        tracked_features = np.append(shard.repeated, other_features)
        examples = _split_by_lengths(shard.places, shard.n_places)
        singletons = _split_by_lengths(shard.singles, shard.n_singles)
        for i, feature_ids in enumerate(singletons):
            indices = other_features.get_indexer(feature_ids)
            tracked_indices = (indices[indices >= 0] + len(shard.repeated)).astype(
                np.int32
            )
            examples[i] = np.append(examples[i], tracked_indices)

        initial_state = (
            state.set_index("feature")
            .reindex(tracked_features, fill_value=0)
            .to_numpy()
        )
        updated_state, gradients = self._learned(initial_state, examples, shard.labels)

        z, n = ((updated_state - initial_state).T / self.n_shards).astype(np.float32)
        should_emit = (initial_state[:, 1] > 0) | (abs(z) >= _MIN_STATE_DELTA)
        deltas = [(tracked_features[should_emit], z[should_emit], n[should_emit])]
        for feature_ids, gradient in zip(singletons, gradients):
            if abs(gradient) >= _MIN_STATE_DELTA:
                new_features = feature_ids[other_features.get_indexer(feature_ids) < 0]
                z = np.full(len(new_features), gradient, np.float32)
                deltas.append((new_features, z, z**2))
        return [*map(np.concatenate, zip(*deltas))]

    def _learned(
        self, initial_state: np.ndarray, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass and return the (``z``, ``n``) rows, intercept first, and the gradients.

        Each example is weighted by the number of shards, so that the local accumulators move as
        fast as the global sum will and the shards don't all correct for the same error. This
        amplifies noise by the square root of the number of shards, so L1 is scaled by the same
        factor for weights that are still zero.
        """
        l1 = self.learner.l1
        l1 = np.where(abs(initial_state[:, 0]) > l1, l1, l1 * math.sqrt(self.n_shards))
        l1[0] = 0
        state = np.ascontiguousarray(np.column_stack([initial_state, l1]))
        gradients = np.empty(len(labels))
        for i in np.random.default_rng(self.number).permutation(len(labels)):
            indices = examples[i]
            state[indices, 0], state[indices, 1], gradients[i] = self.learner.step(
                *state.take(indices, axis=0).T, labels[i], self.n_shards
            )
        return state[:, :2], gradients

    def _in_parcels(self, *columns: np.ndarray) -> pa.Table:
        buckets = (columns[0] % self.n_shards).astype(np.min_scalar_type(self.n_shards))
        order = np.argsort(buckets, kind="stable")
        lengths = np.bincount(buckets, minlength=self.n_shards)
        list_arrays = (to_list_array(column[order], lengths) for column in columns)
        return pa.table(
            [np.arange(self.n_shards, dtype=np.int32), *list_arrays],
            ["bucket", *_STATE_COLUMNS],
        )

    def _merged(self, deltas: pa.Table, state: pd.DataFrame) -> pa.Table:
        bucket_state = state[
            state["feature"] % self.n_shards == deltas["bucket"][0].as_py()
        ]
        features, z, n = (
            np.append(bucket_state[name], flatten_list_array(deltas[name])[0])
            for name in _STATE_COLUMNS
        )
        codes, features = pd.factorize(features.astype(np.int32))
        z = np.bincount(codes, z)
        n = np.bincount(codes, n)
        should_keep = (abs(z) > self.learner.l1 / self.learner.epochs) | (
            features == _INTERCEPT_FEATURE
        )
        return pa.table(
            [features, z.astype(float), n.astype(float)], _STATE_COLUMNS
        ).filter(should_keep)

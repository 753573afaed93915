"""Single-pass, numerically stable count, sums and covariance of a vector column.

Each batch is centred on its own mean before any multiplication to avoid catastrophic cancellation.
Batch results, then task results, are merged with the pairwise update of Chan, Golub and LeVeque
(1979), so only one matrix per task is shuffled. Sums are stored as fractions, which makes them
exact for integer vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from bayledger.llm.arrays import to_padded_matrix
from bayledger.session import get_shuffle_partitions

# A covariance matrix with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096

_MOMENTS_SCHEMA = pa.schema(
    {"n": pa.int64(), "sums": pa.list_(pa.string()), "scatter": pa.binary()}
)


@dataclass(frozen=True)
class Moments:
    """Per-dimension ``sums`` and mean-centred ``scatter`` matrix of ``n`` vectors."""

    n: int
    sums: tuple[Fraction, ...]
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        if vectors.shape[1] > MAX_DIMENSIONS:
            raise ValueError(f"a vector has more than {MAX_DIMENSIONS} dimensions")
        if vectors.dtype.kind == "i":
            # Sum the high and low 32 bits separately to avoid overflow.
            high, low = (
                half.sum(axis=0).astype(object) for half in np.divmod(vectors, 1 << 32)
            )
            sums = tuple(map(Fraction, (high << 32) + low))
        else:
            sums = tuple(map(Fraction, vectors.sum(axis=0)))
        centred = cls(len(vectors), sums, np.empty(0)).centre(vectors)
        return cls(len(vectors), sums, centred.T @ centred)

    @property
    def width(self) -> int:
        return len(self.sums)

    @property
    def mean(self) -> np.ndarray:
        """The mean vector, as an array of fractions."""
        return np.array(self.sums, object) / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divisor ``n``)."""
        return self.scatter / max(self.n, 1)

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``vectors`` minus the mean as doubles, losing no precision to a common offset."""
        mean = self.mean
        approx_mean = mean.astype(vectors.dtype)
        return (vectors - approx_mean) - (
            mean - [*map(Fraction, approx_mean.tolist())]
        ).astype(float)

    def scaled_deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return the exact ``sum((n * x - sums) ** 2)`` per integer vector, or null on overflow.

        Wraparound arithmetic is exact whenever the result fits in 64 bits. A floating-point
        estimate detects when it does not.
        """
        sums = np.array([int(total) % 2**64 for total in self.sums], np.uint64).view(
            np.int64
        )
        wrapped = ((self.n * vectors - sums) ** 2).sum(axis=1)
        estimates = ((self.n * self.centre(vectors)) ** 2).sum(axis=1)
        return pa.array(wrapped, mask=(estimates > 1.5 * 2**63) | (wrapped < 0))

    def __add__(self, other: Self) -> Self:
        left, other = self._widened(other.width), other._widened(self.width)
        n = left.n + other.n
        delta = (other.mean - left.mean).astype(float)
        between_scatter = np.outer(delta, delta) * (left.n * other.n / max(n, 1))
        sums = tuple(a + b for a, b in zip(left.sums, other.sums))
        return Moments(n, sums, left.scatter + other.scatter + between_scatter)

    def _widened(self, width: int) -> Self:
        padding = max(width - self.width, 0)
        sums = self.sums + (Fraction(0),) * padding
        return Moments(self.n, sums, np.pad(self.scatter, (0, padding)))


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of an array column of longs or finite doubles, which must have no nulls.

    Shorter vectors are zero-padded. Empty input yields moments with zero dimensions.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            _merge_moments(Moments.of(to_padded_matrix(batch[0])) for batch in batches)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            _merge_moments(
                _deserialize_moments(**row)
                for batch in batches
                for row in batch.to_pylist()
            )
        )

    schema = from_arrow_schema(_MOMENTS_SCHEMA)
    merged_df = (
        df.select(column)
        .mapInArrow(aggregate_partition, schema)
        .repartition(math.isqrt(get_shuffle_partitions(df.sparkSession)))
        .mapInArrow(merge_partials, schema)
        .repartition(1)
        .mapInArrow(merge_partials, schema)
    )
    return _merge_moments(_deserialize_moments(*row) for row in merged_df.collect())


def _merge_moments(partials: Iterable[Moments]) -> Moments:
    return sum(partials, Moments(0, (), np.zeros((0, 0))))


def _serialize_moments(moments: Moments) -> pa.RecordBatch:
    row = [moments.n, [*map(str, moments.sums)], moments.scatter.tobytes()]
    return pa.record_batch([[value] for value in row], schema=_MOMENTS_SCHEMA)


def _deserialize_moments(n: int, sums: list[str], scatter: bytes) -> Moments:
    scatter_matrix = np.frombuffer(scatter).reshape(len(sums), len(sums))
    return Moments(n, tuple(map(Fraction, sums)), scatter_matrix)

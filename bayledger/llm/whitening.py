"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Spark computes the covariance matrix in a single pass. Its size depends only on the number of
dimensions, and ``qdwh`` computes its eigendecomposition. The projection matrix is then broadcast,
so the vectors are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall
from pyspark.sql.types import IntegralType

from bayledger.llm.arrays import to_list_array, to_padded_matrix
from bayledger.llm.moments import Moments, compute_moments
from bayledger.llm.qdwh import EPSILON, eigenpairs
from bayledger.llm.tasks import BroadcastModel


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` for rows whose ``embedding`` is non-null and entirely finite.

    Integral elements are cast to long and all others to double. Ids may be null or duplicated.
    """
    is_integral = isinstance(
        embeddings.schema["embedding"].dataType.elementType, IntegralType
    )
    vector = col("embedding").cast("array<bigint>" if is_integral else "array<double>")
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform: the fitted ``moments`` and the leading ``components`` as columns.

    The components are unit eigenvectors of the covariance, sorted by ``variances`` descending.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def whitened(self, spark: SparkSession, vector: Column | str) -> Column:
        """Mean-centre the vector, project it onto the components and scale to unit variance."""
        broadcast_model = BroadcastModel(
            spark, (self._centre(), self.components / np.sqrt(self.variances))
        )

        @arrow_udf("ARRAY<DOUBLE>")
        def project(vectors: pa.Array) -> pa.Array:
            moments, projection = broadcast_model.value
            projected = (
                moments.centre(_to_fitted_width_matrix(vectors, moments)) @ projection
            )
            return to_list_array(
                projected.ravel(), np.full(len(vectors), projection.shape[1])
            )

        return project(vector)

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return n^2 times an integer vector's squared distance from the mean, as an exact long.

        The result is null on overflow.
        """
        moments = self._centre()

        @arrow_udf("BIGINT")
        def compute_deviations(vectors: pa.Array) -> pa.Array:
            return moments.scaled_deviations(_to_fitted_width_matrix(vectors, moments))

        return compute_deviations(vector)

    def _centre(self) -> Moments:
        """Return the moments without the covariance, since executors only need the mean."""
        return Moments(self.moments.n, self.moments.sums, np.empty(0))


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) on the output of :func:`filter_valid_vectors`.

    Rows are not deduplicated, and shorter vectors are zero-padded. Components with equal variance
    form an arbitrary orthonormal basis of their subspace. Directions with numerically zero variance
    can't be scaled and are dropped, so empty input or identical vectors yield no components. Input
    with more than 4,096 dimensions is rejected.
    """
    moments = compute_moments(vectors, "vector")
    variances, components = eigenpairs(moments.covariance)
    rank = np.count_nonzero(
        variances > 8 * moments.width * EPSILON * variances.max(initial=0)
    )
    top_k = slice(rank if n_components is None else min(rank, n_components))
    return WhiteningModel(moments, variances[top_k], components[:, top_k])


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened`` to rows with a valid ``vector``, truncating it to the fitted width."""
    return vectors.withColumn(
        "whitened", model.whitened(vectors.sparkSession, "vector")
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute error between the covariance of ``whitened`` and the identity."""
    moments = compute_moments(whitened, "whitened")
    return float(np.abs(moments.covariance - np.eye(moments.width)).max(initial=0))


def _to_fitted_width_matrix(vectors: pa.Array, moments: Moments) -> np.ndarray:
    return to_padded_matrix(vectors, moments.width)[:, : moments.width]

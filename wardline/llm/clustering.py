"""K-means clustering of embeddings in exact integer arithmetic, with an incrementally maintained distance matrix.

A squared distance is ``|v|^2 - 2 dot(v, c) + |c|^2``, so a vector's dot products with the centroids determine its row
of the distance matrix. They are stored with the vector. When a centroid moves, its dot products are updated using only
the components that changed, and the nearest centroid is selected again. Likewise, the per-cluster sums are updated
only for reassigned vectors. Integer arithmetic accumulates no rounding error, so this equals a full recomputation.

Vectors are never shuffled. Each round's matrix is materialized in shared storage, so losing an executor costs only its
running tasks. The driver collects only one number per cluster and dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import non_finite_to_null
from wardline.llm.arrays import columns, flatten_lists
from wardline.llm.documents import stored
from wardline.operators.frames import inline_table
from wardline.scratch import drop_materialized

CLUSTER_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
UNASSIGNED = -1
# Below this squared norm, distances between vectors and their means cannot overflow 64 bits.
MAX_SQUARED_NORM = 2.0**60


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for ``rounds`` iterations of Lloyd's algorithm. Each component x is quantized to ``floor(scale * x)``."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, and rounds not negative"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    - ``assignments``: each vector's ``vec_id``, its ``cluster`` and its squared ``distance`` from that centroid.
    - ``clusters``: each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    config: KMeansConfig = KMeansConfig(),
    initial_clusters: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and moves each centroid to the
    floored mean of its vectors. Empty clusters keep their centroid. Vectors are reassigned after the last round.

    To warm-start, pass the ``clusters`` of a previous run at the same scale as ``initial_clusters``. Iteration resumes
    where that run ended. With zero rounds, new vectors are only assigned to the existing centroids.

    A row is dropped if its array is null, has the wrong length, or has a null or non-finite component. Duplicate rows
    and ids count as separate vectors. During initialization, null ids sort last and equal ids sort by their components.
    The number of sampled centroids never exceeds the number of vectors, so empty input yields none. Other columns are
    ignored. A vector whose norm is too large for 64-bit distances raises an error suggesting a lower ``scale``.
    """
    vectors = _quantize_embeddings(embeddings, config)
    centroids = (
        _init_centroids(vectors, config)
        if initial_clusters is None
        else _load_centroids(initial_clusters, config)
    )

    # Treat initialization as a regular incremental update from centroids at the origin, where all dot products are 0.
    initial_columns = {
        "dots": F.array_repeat(F.lit(0).cast("bigint"), len(centroids)),
        "cluster": F.lit(UNASSIGNED),
    }
    matrix = stored(
        _reassign_clusters(
            vectors.withColumns(initial_columns), np.zeros_like(centroids), centroids
        )
    )
    totals = np.zeros((len(centroids), config.dimensions + 1), np.int64)
    for _ in range(config.rounds):
        totals += _compute_cluster_deltas(matrix, totals.shape)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
        if np.array_equal(means, centroids):
            break
        previous_matrix = matrix
        matrix = stored(_reassign_clusters(matrix, centroids, means))
        centroids = means
        drop_materialized(previous_matrix)

    assignments = matrix.select("vec_id", "cluster", "distance")
    return ClusteringResult(assignments, _describe_clusters(assignments, centroids))


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, centroid_deltas: np.ndarray
) -> np.ndarray:
    """Return the dot products after each centroid moves by its row of ``centroid_deltas``, skipping unchanged components."""
    updated_dots = dots.copy()
    for cluster in np.flatnonzero(centroid_deltas.any(axis=1)):
        changed_dims = np.flatnonzero(centroid_deltas[cluster])
        updated_dots[:, cluster] += (
            vectors[:, changed_dims] @ centroid_deltas[cluster, changed_dims]
        )
    return updated_dots


def _quantize_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == config.dimensions) & F.forall(
        components, lambda x: non_finite_to_null(x).isNotNull()
    )
    vector = F.transform(components, lambda x: F.floor(x * config.scale))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sort_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled = (
        vectors.withColumn("ticket", sort_key)
        .orderBy(F.asc_nulls_last("ticket"), "vector")
        .limit(config.clusters)
    )
    return np.array([row.vector for row in sampled.collect()], np.int64).reshape(
        -1, config.dimensions
    )


def _load_centroids(clusters: DataFrame, config: KMeansConfig) -> np.ndarray:
    rows = (
        clusters.select("cluster", "centroid")
        .orderBy("cluster")
        .limit(config.clusters + 1)
        .collect()
    )
    shapes = [(row.cluster, len(row.centroid or ())) for row in rows]
    if not 0 < len(rows) <= config.clusters or shapes != [
        (cluster_id, config.dimensions) for cluster_id in range(len(rows))
    ]:
        raise ValueError(
            f"a start has 1 to {config.clusters} centroids of length {config.dimensions}, numbered from 0"
        )
    return np.array([row.centroid for row in rows], np.int64)


def _reassign_clusters(
    matrix: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> DataFrame:
    """Update each row's ``dots``, ``cluster`` and ``distance``, recording its previous cluster in ``left``."""
    centroid_deltas = new_centroids - old_centroids
    centroid_squared_norms = (new_centroids * new_centroids).sum(axis=1)

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _as_matrix(batch["vector"])
            if np.square(vectors, dtype=float).sum(axis=1).max() >= MAX_SQUARED_NORM:
                raise OverflowError(
                    "a vector is too long for exact 64-bit distances; choose a lower scale"
                )
            dots = update_dot_products(
                _as_matrix(batch["dots"]), vectors, centroid_deltas
            )
            distances = (
                (vectors * vectors).sum(axis=1, keepdims=True)
                - 2 * dots
                + centroid_squared_norms
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "dots": pa.ListArray.from_arrays(
                        np.arange(len(dots) + 1) * len(new_centroids), dots.ravel()
                    ),
                    "cluster": distances.argmin(axis=1).astype(np.int32),
                    "distance": distances.min(axis=1),
                    "left": batch["cluster"],
                }
            )

    schema = "vec_id bigint, vector array<bigint>, dots array<bigint>, cluster int, distance bigint, left int"
    return matrix.select("vec_id", "vector", "dots", "cluster").mapInArrow(
        reassign, schema
    )


def _compute_cluster_deltas(matrix: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Compute the change in each cluster's component sums and size (last column) caused by reassigned vectors."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_deltas = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            vectors_with_count = np.pad(
                _as_matrix(batch["vector"]), ((0, 0), (0, 1)), constant_values=1
            )
            new_cluster, old_cluster = columns(batch, "cluster", "left")
            np.add.at(partial_deltas, new_cluster, vectors_with_count)
            np.subtract.at(
                partial_deltas,
                old_cluster[old_cluster != UNASSIGNED],
                vectors_with_count[old_cluster != UNASSIGNED],
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_deltas),
                "change": partial_deltas[partial_deltas != 0],
            }
        )

    reassigned = matrix.filter(F.col("cluster") != F.col("left")).select(
        "vector", "cluster", "left"
    )
    sparse_deltas = (
        reassigned.mapInArrow(aggregate_partition, "cell bigint, change bigint")
        .groupBy("cell")
        .sum("change")
        .toArrow()
    )
    deltas = np.zeros(shape, np.int64)
    deltas.put(*(column.to_numpy() for column in sparse_deltas.columns))
    return deltas


def _describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    stats_rows = (
        assignments.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    stats = {cluster: (size, inertia) for cluster, size, inertia in stats_rows}
    rows = [
        (cluster, centroid, *stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    return inline_table(assignments.sparkSession, rows, CLUSTER_SCHEMA)


def _as_matrix(lists: pa.Array) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), -1)

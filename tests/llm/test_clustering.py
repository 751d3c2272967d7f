"""Test that k-means with incremental distance updates exactly matches Lloyd's algorithm with full recomputation."""

import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.corpus import assert_matches_duckdb, with_conflicting_columns
from tests.support import assert_same_rows
from wardline.llm.clustering import KMeansConfig, cluster_vectors, update_dot_products
from wardline.llm.jobs import embedding_clusters
from wardline.llm.jobs_sql import EMBEDDING_CLUSTERS
from wardline.operators.frames import inline_table


def run_clustering(spark, rows, config, initial_centroids=None):
    df = inline_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return cluster_vectors(with_conflicting_columns(df), config, initial_centroids)


def reference_kmeans(rows, config):
    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in embedding])
        for vec_id, embedding in rows
    ]

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)), i)
            for i, c in enumerate(centroids)
        )

    centroids = [
        vector for _, vector in sorted(vectors, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[find_nearest_centroid(vector)[1]].append(vector)
        means = (
            [sum(column) // len(group) for column in zip(*group, strict=True)]
            for group in members
        )
        centroids = [
            mean or previous for mean, previous in zip(means, centroids, strict=True)
        ]
    return [
        (vec_id, *find_nearest_centroid(vector)[::-1]) for vec_id, vector in vectors
    ], centroids


def assert_matches_reference_kmeans(clustering, rows, config):
    assignments, centroids = reference_kmeans(rows, config)
    assert_same_rows(clustering.assignments, assignments)
    distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(len(centroids))
    ]
    assert sorted(clustering.clusters.collect()) == [
        (i, centroid, len(distances[i]), sum(distances[i]))
        for i, centroid in enumerate(centroids)
    ]


@pytest.mark.parametrize(("scale", "rounds"), [(2, 3), (64, 0), (64, 40), (2**27, 3)])
def test_matches_reference_with_ties_and_beyond_double_precision(spark, scale, rounds):
    rng = random.Random(scale)
    config = KMeansConfig(clusters=5, rounds=rounds, dimensions=4, scale=scale)
    rows = [(n - 50, [rng.uniform(-1, 1) for _ in range(4)]) for n in range(120)]
    assert_matches_reference_kmeans(run_clustering(spark, rows, config), rows, config)


def test_matches_duckdb_on_sample_embeddings(spark, sample_data):
    assert_matches_duckdb(
        embedding_clusters(spark, sample_data),
        EMBEDDING_CLUSTERS,
        sample_data,
        "embeddings",
    )


def test_resumes_from_saved_centroids(spark, sample_data, tmp_path):
    embedding_clusters(
        spark, sample_data, rounds=1, centroids=str(tmp_path / "centroids")
    )
    resumed = embedding_clusters(
        spark, sample_data, rounds=2, start=str(tmp_path / "centroids")
    )
    assert_matches_duckdb(resumed, EMBEDDING_CLUSTERS, sample_data, "embeddings")


def test_assigns_new_vectors_to_given_centroids(spark):
    initial_centroids = inline_table(
        spark, [(1, [4]), (0, [0]), (2, [-9])], "cluster int, centroid array<bigint>"
    )
    rows = [(1, [2.0]), (2, [3.5])]
    clustering = run_clustering(
        spark, rows, KMeansConfig(rounds=0, dimensions=1, scale=1), initial_centroids
    )
    assert_same_rows(clustering.assignments, [(1, 0, 4), (2, 1, 1)])
    for incompatible_config in (
        KMeansConfig(dimensions=2),
        KMeansConfig(clusters=2, dimensions=1),
    ):
        with pytest.raises(ValueError, match="a start has"):
            run_clustering(spark, rows, incompatible_config, initial_centroids)


def test_dot_product_update_reads_only_changed_components():
    vectors = np.array([[2, None, 3]], object)
    deltas = np.array([[0, 0, 0], [1, 0, -4]])
    assert update_dot_products(
        np.array([[10, 20]], object), vectors, deltas
    ).tolist() == [[10, 10]]


def test_edge_case_rows(spark):
    config = KMeansConfig(clusters=8, dimensions=2)
    valid_rows = [(1, [0.5, -0.001])] * 40 + [
        (1, [0.1, 0.1]),
        (None, [-0.3, 0.0]),
        (None, [0.9, 0.9]),
        (2, [0.0, -0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.1],
        [0.1] * 100_000,
        [None, 0.1],
        [math.nan, 0.1],
        [0.1, -math.inf],
    ]
    clustering = run_clustering(
        spark, [*valid_rows, *enumerate(invalid_embeddings)], config
    )
    assert_matches_reference_kmeans(clustering, valid_rows, config)
    assert clustering.clusters.filter("size = 0").count() > 0


@pytest.mark.parametrize("rows", [[], [(7, [0.25, 1.0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference_kmeans(
        run_clustering(spark, rows, KMeansConfig(dimensions=2)),
        rows,
        KMeansConfig(dimensions=2),
    )


def test_raises_on_distance_overflow(spark):
    with pytest.raises(Exception, match="lower scale"):
        run_clustering(spark, [(1, [1e8]), (2, [-1e8])], KMeansConfig(dimensions=1))

"""Exact k-nearest-neighbour search by Euclidean distance, without a cross join of queries and points.

A k-d tree built on a bounded sample partitions the space into cells with similar numbers of points. Each query is
first shuffled to its own cell to get a search radius that contains enough neighbours, and then only to the other
cells within that radius. Ties are broken by lowest uid, so the result does not depend on the partitioning.
Oversized cells are salted into buckets (the ``*_lane`` columns) to bound the number of queries and points per task.

The distance between two different levels of a categorical feature is sqrt(2), as with one-hot encoding.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from wardline.functions.numbers import uniform_hash
from wardline.models.examples import Examples, as_matrix
from wardline.operators.joins import join_all, join_lookup
from wardline.operators.ordering import top_rows
from wardline.scratch import materialize

POINTS_PER_CELL = 50_000
ROWS_PER_LANE = 100_000
SAMPLE_PER_CELL = 32
# With SAMPLE_PER_CELL, this caps the sample at about half a million points. Salting handles larger inputs.
MAX_CELLS = 2**14
# Leaf size of the k-d tree built for a cell within a task, and the query batch size for searching a leaf.
POINTS_PER_LEAF = 128
QUERIES_PER_STEP = 1_024

# Lower bound on the distance between two different levels, regardless of their indices.
LEVEL_GAP = 1.414

_NEIGHBOR = "struct<distance double, uid string, label int>"
_SEARCHED = f"cell int, x array<double>, position string, radius double, found array<{_NEIGHBOR}>"
# A leaf index, or (split axis, distance cap for that axis, threshold, subtree < threshold, subtree >= threshold).
_Tree = int | tuple[int, float, float, "_Tree", "_Tree"]


def predict_knn(examples: Examples, label: str, count: int = 5) -> DataFrame:
    """Return all examples, adding the nearest training ``neighbors``, their mean label and a prediction to test rows."""
    points = examples.train.withColumnRenamed(label, "label")
    test_df = with_neighbors(
        examples.test, points, count, categories=len(examples.design.levels)
    )
    num_neighbors = F.nullifzero(F.size("found"))
    probability = (
        F.aggregate("found.label", F.lit(0), lambda acc, x: acc + x) / num_neighbors
    )
    prediction_cols = {
        "neighbors": F.when(num_neighbors > 0, F.array_join("found.uid", ",")),
        "probability": probability,
        "predicted": (probability > 0.5).cast("int"),
    }
    return (
        test_df.withColumns(prediction_cols)
        .drop("found")
        .unionByName(examples.train, allowMissingColumns=True)
    )


def with_neighbors(
    queries: DataFrame, points: DataFrame, count: int, categories: int = 0
) -> DataFrame:
    """Add ``found`` to each query: a sorted array of ``(distance, uid, label)`` for the points nearest to its ``x``.

    The last ``categories`` elements of ``x`` are categorical level indices.
    """
    # Casting the coordinates to a string gives an equally exact key that is much cheaper to sort than the array.
    position_key = F.col("x").cast("string").alias("position")
    # Keep at most ``count`` duplicates of a point: no query needs more, and duplicates cannot be split across cells.
    candidates_df = top_rows(
        points.select("uid", "label", "x", position_key), ["position"], ["uid"], count
    )
    points = materialize(candidates_df.select("uid", "label", "x"))
    find_cells = _build_cell_finder(points, count, categories)
    primary_cell = find_cells(F.col("x"), F.lit(0.0))[0]
    cell_points_df = materialize(points.withColumn("cell", primary_cell))

    def search_cells(cell_queries_df: DataFrame) -> DataFrame:
        return _cogroup_salted(
            materialize(cell_queries_df), cell_points_df
        ).applyInArrow(
            lambda query_table, point_table: _search_cell(
                query_table, point_table, count, categories
            ),
            _SEARCHED,
        )

    distinct_queries_df = queries.select("x", position_key).dropDuplicates(["position"])
    primary_results_df = materialize(
        search_cells(
            distinct_queries_df.withColumns(
                {"cell": primary_cell, "radius": F.lit(math.inf)}
            )
        )
    )
    other_cells = F.array_remove(find_cells(F.col("x"), F.col("radius")), F.col("cell"))
    radius_df = primary_results_df.groupBy("position", "cell").agg(
        F.first("x").alias("x"), F.min("radius").alias("radius")
    )
    nearby_results_df = search_cells(
        radius_df.select(
            "x", "position", "radius", F.explode(other_cells).alias("cell")
        )
    )
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, count).alias(
        "found"
    )
    neighbors_df = (
        primary_results_df.unionByName(nearby_results_df)
        .groupBy("position")
        .agg(nearest)
    )
    return join_lookup(
        queries.select("*", position_key), neighbors_df, ["position"]
    ).drop("position")


def _cogroup_salted(queries: DataFrame, points: DataFrame) -> PandasCogroupedOps:
    """Cogroup queries and points by cell and salt, pairing every query bucket with every point bucket in a cell."""
    sides = {"query": (queries, "position"), "point": (points, "uid")}
    bucket_counts = [
        df.groupBy("cell").agg(
            F.ceil(F.count("*") / ROWS_PER_LANE).alias(f"{side}_lanes")
        )
        for side, (df, _) in sides.items()
    ]

    def salt_and_group(side: str, other_side: str) -> GroupedData:
        df, key = sides[side]
        salt_cols = {
            f"{side}_lane": F.pmod(F.xxhash64(key), f"{side}_lanes"),
            f"{other_side}_lane": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_lanes") - 1)
            ),
        }
        salted_df = join_lookup(
            df, join_all(bucket_counts, ["cell"]).fillna(1), ["cell"]
        ).withColumns(salt_cols)
        return salted_df.groupBy("cell", "query_lane", "point_lane")

    return salt_and_group("query", "point").cogroup(salt_and_group("point", "query"))


def _build_cell_finder(
    points: DataFrame, count: int, categories: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that lists the cells within a radius of a position.

    Each cell contains at least ``count`` points, or all the points if there are fewer.
    """
    num_points = points.count()
    num_cells = min(
        max(
            num_points // POINTS_PER_CELL,
            points.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_CELLS,
    )
    sample_size = num_cells * SAMPLE_PER_CELL
    random_key = uniform_hash(0, F.col("uid"))
    sample = (
        points.where(random_key * num_points < 2 * sample_size)
        .orderBy(random_key)
        .limit(sample_size)
        .select("x")
        .toArrow()
    )
    tree = _build_kd_tree(
        as_matrix(sample["x"]), categories, SAMPLE_PER_CELL, count, []
    )

    @F.arrow_udf("array<int>")
    def find_cells(x: pa.Array, radius: pa.Array) -> pa.Array:
        matches = list(
            _find_leaves_in_radius(
                tree, as_matrix(x), np.asarray(radius), np.arange(len(x))
            )
        )
        rows = np.concatenate([row_ids for _, row_ids in matches])
        leaves = np.concatenate(
            [np.full(len(row_ids), leaf, np.int32) for leaf, row_ids in matches]
        )
        return _to_list_array(
            np.bincount(rows, minlength=len(x)),
            pa.array(leaves[np.argsort(rows, kind="stable")]),
        )

    return find_cells


def _search_cell(
    queries: pa.Table, points: pa.Table, count: int, categories: int
) -> pa.Table:
    """Find each query's nearest points within one cell, pruning leaves outside the query's input ``radius``."""
    points = points.sort_by("uid")
    query_coords = as_matrix(queries["x"])
    point_coords = as_matrix(points["x"])
    all_query_ids = np.arange(len(queries))
    distances = np.full((len(queries), count), np.inf)
    neighbor_ids = np.full((len(queries), count), -1)

    def update_neighbors(point_ids: np.ndarray, query_ids: np.ndarray) -> None:
        for start in range(0, len(query_ids), QUERIES_PER_STEP):
            batch = query_ids[start : start + QUERIES_PER_STEP]
            numeric_diffs, level_diffs = np.dsplit(
                query_coords[batch, None, :] - point_coords[point_ids],
                [query_coords.shape[1] - categories],
            )
            squared_distances = np.einsum(
                "qpd,qpd->qp", numeric_diffs, numeric_diffs
            ) + 2 * np.count_nonzero(level_diffs, axis=2)
            candidate_distances = np.hstack(
                [np.sqrt(squared_distances), distances[batch]]
            )
            candidate_ids = np.hstack(
                [np.tile(point_ids, (len(batch), 1)), neighbor_ids[batch]]
            )
            top_k = np.lexsort((candidate_ids, candidate_distances))[:, :count]
            distances[batch] = np.take_along_axis(candidate_distances, top_k, axis=1)
            neighbor_ids[batch] = np.take_along_axis(candidate_ids, top_k, axis=1)

    if len(queries) and len(points):
        leaves = []
        primary_leaf = np.empty(len(queries), int)
        tree = _build_kd_tree(point_coords, categories, POINTS_PER_LEAF, count, leaves)
        for leaf, query_ids in _find_leaves_in_radius(
            tree, query_coords, np.zeros(len(queries)), all_query_ids
        ):
            primary_leaf[query_ids] = leaf
            update_neighbors(leaves[leaf], query_ids)
        for leaf, query_ids in _find_leaves_in_radius(
            tree,
            query_coords,
            np.minimum(distances.max(1), queries["radius"]),
            all_query_ids,
        ):
            update_neighbors(leaves[leaf], query_ids[primary_leaf[query_ids] != leaf])

    has_neighbor = neighbor_ids >= 0
    neighbors = (
        points.select(["uid", "label"])
        .take(neighbor_ids[has_neighbor])
        .add_column(0, "distance", pa.array(distances[has_neighbor]))
    )
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbors.columns],
        neighbors.column_names,
    )
    query_cols = {name: queries[name] for name in ("cell", "x", "position")}
    return pa.table(
        query_cols
        | {
            "radius": distances.max(1),
            "found": _to_list_array(has_neighbor.sum(1), structs),
        }
    )


def _build_kd_tree(
    points: np.ndarray,
    categories: int,
    leaf_size: int,
    min_leaf_size: int,
    leaves: list[np.ndarray],
) -> _Tree:
    """Build a k-d tree, appending each leaf's point indices to ``leaves``.

    Each node splits near the median of the widest axis that allows at least ``min_leaf_size`` points on each side.
    """
    distance_caps = np.where(
        np.arange(points.shape[1]) < points.shape[1] - categories, np.inf, LEVEL_GAP
    )

    def build_subtree(point_ids: np.ndarray) -> _Tree:
        spread = (
            np.minimum(points[point_ids].std(axis=0), distance_caps / 2)
            if len(point_ids) > leaf_size
            else np.empty(0)
        )
        for axis in np.argsort(-spread):
            values = points[point_ids, axis]
            sorted_values = np.sort(values)
            splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
            splits = splits[
                (splits >= min_leaf_size) & (splits <= len(point_ids) - min_leaf_size)
            ]
            if len(splits):
                threshold = sorted_values[
                    splits[np.argmin(np.abs(splits - len(point_ids) / 2))]
                ]
                children = (
                    point_ids[values < threshold],
                    point_ids[values >= threshold],
                )
                return (
                    int(axis),
                    float(distance_caps[axis]),
                    float(threshold),
                    *map(build_subtree, children),
                )
        leaves.append(point_ids)
        return len(leaves) - 1

    return build_subtree(np.arange(len(points)))


def _find_leaves_in_radius(
    tree: _Tree, positions: np.ndarray, radius: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the rows whose search radius overlaps it. Radius 0 matches only the row's own leaf."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    axis, distance_cap, threshold, left, right = tree
    offset = np.clip(positions[rows, axis] - threshold, -distance_cap, distance_cap)
    yield from _find_leaves_in_radius(
        left, positions, radius, rows[offset < radius[rows]]
    )
    yield from _find_leaves_in_radius(
        right, positions, radius, rows[offset >= -radius[rows]]
    )


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )

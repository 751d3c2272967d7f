"""Connected components of an undirected graph, computed by iterative graph contraction."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import join_lookup
from wardline.scratch import materialize, materialize_with_counts

# Target partition size. Few edges merge locally when they are spread over many small partitions.
EDGES_PER_TASK = 250_000
# Number of Arrow batches a task merges at a time (one million edges at the default batch size).
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(source, target)`` edges with its ``component``, identified by a member node.

    In each iteration, every task finds the local components of its edges. Local components that share a node form
    the edges of the next iteration. Each is labeled by its node with the lowest random priority, so components
    from different tasks often get the same label and merge immediately. The graph shrinks geometrically, even
    along chains, and neither a large component nor a high-degree node is ever collected into a single task.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    label_history = []
    for iteration in count():
        edges, (edge_count,) = materialize_with_counts(edges, F.lit(True))
        if label_history and not edge_count:
            break
        edges = edges.coalesce(1 + edge_count // EDGES_PER_TASK)
        priorities = {
            f"{end}_priority": F.xxhash64(F.lit(iteration), end)
            for end in ("source", "target")
        }
        local_components = materialize(
            edges.withColumns(priorities).mapInArrow(
                _merge_local_components, f"node {node_type}, piece {node_type}"
            )
        )
        node_labels = local_components.groupBy("node").agg(
            F.min("piece").alias("component"), F.max("piece").alias("other")
        )
        label_history.append(node_labels.drop("other"))
        shared_nodes = node_labels.filter(F.col("component") != F.col("other"))
        edges = (
            join_lookup(local_components, shared_nodes, ["node"], "inner")
            .filter(F.col("piece") != F.col("component"))
            .select(F.col("piece").alias("source"), F.col("component").alias("target"))
            .distinct()
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = join_lookup(
            previous_labels, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[end] for end in ("source", "target") for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(nodes), np.int64)
        priority[codes] = np.concatenate(
            [
                batch[f"{end}_priority"].to_numpy()
                for end in ("source", "target")
                for batch in chunk
            ]
        )
        priority_order = np.argsort(priority)
        sources, targets = np.split(np.argsort(priority_order)[codes], 2)
        nodes = nodes.take(priority_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "piece": nodes.take(label_components(len(nodes), sources, targets)),
            }
        )


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while (root[sources] != root[targets]).any():
        source_roots = root[sources]
        target_roots = root[targets]
        np.minimum.at(
            root,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (root != root[root]).any():
            root = root[root]
    return root

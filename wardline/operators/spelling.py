"""Clustering of spelling variants that are transitively connected by an edit distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.components import connected_components
from wardline.operators.joins import join_lookup
from wardline.scratch import materialize
from wardline.session import get_shuffle_partitions

_DIGEST_LENGTH = 64


def cluster_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct name with its ``row_count``, its cluster's most frequent name and the ``group_size``.

    Two names are linked if they differ by one code point insertion, deletion or substitution, and clusters are
    the connected components. Ties for ``standard_name`` go to the first name in code point order.
    """
    counts_df = materialize(
        df.groupBy(F.col(column).alias("node"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    components_df = connected_components(
        build_single_edit_edges(counts_df.select("node"))
    )
    nodes_df = join_lookup(counts_df, components_df, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters_df = nodes_df.groupBy("component").agg(
        F.min(F.struct(-F.col("row_count"), "node"))["node"].alias("standard_name"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(nodes_df, clusters_df, ["component"]).select(
        F.col("node").alias(column), "row_count", "standard_name", "group_size"
    )


def build_single_edit_edges(names_df: DataFrame) -> DataFrame:
    """Build edges between distinct names (``node``) with the same connectivity as all pairs one edit apart.

    A name of n code points has 2n + 1 wildcard patterns: one with a wildcard replacing each code point and one with
    a wildcard at each insertion point. Two names are one edit apart if and only if they share a pattern. Each name
    links only to the pattern's minimum name, so the edge count scales with text length rather than pair count.
    """
    name = F.col("node")
    position = F.col("hole")
    length = F.char_length("node")
    deletion_variant = F.concat(F.left(name, position), F.substr(name, position + 2))
    variants = F.when(
        position < length, F.array(_hash_if_long(deletion_variant), "whole")
    ).otherwise(F.array("whole"))
    patterns_df = (
        names_df.repartition(get_shuffle_partitions(names_df.sparkSession), "node")
        .select("node", _hash_if_long(name).alias("whole"))
        .withColumn("hole", F.explode(F.sequence(F.lit(0), length)))
        .select("node", "hole", F.explode(variants).alias("rest"))
    )
    targets_df = patterns_df.groupBy("rest", "hole").agg(
        F.min("node").alias("target"), F.count("*").alias("names")
    )
    return (
        join_lookup(
            patterns_df,
            targets_df.filter(F.col("names") > 1),
            ["rest", "hole"],
            "inner",
        )
        .filter(name != F.col("target"))
        .select(name.alias("source"), "target")
        .distinct()
    )


def _hash_if_long(text: Column) -> Column:
    """Return the shorter of the text and its SHA-256 digest, so shuffle size is not quadratic in name length."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )

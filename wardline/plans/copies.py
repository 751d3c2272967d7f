"""Job that keeps a table replica in sync with its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.operators.reconcile import compare_row_counts
from wardline.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_counts,
)
from wardline.session import run_concurrently
from wardline.sources.replicas import Replica, ReplicaSummary
from wardline.sources.store import Store
from wardline.sources.tables import resolve_table_path

MACHINE_DAY = ("machine_id", "txn_day")


@discarding_intermediates()
def dispense_copy_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    copy: str,
    source: str | None = None,
    by: Sequence[str] = MACHINE_DAY,
    distinct_source: bool = True,
    repair: bool = True,
    summaries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Detect and repair drift between the dispense log and its replica, per machine and day.

    ``source`` and ``copy`` may be any two Parquet tables, grouped for comparison on the ``by`` columns. With
    ``distinct_source``, the replica is expected to hold deduplicated source rows. Summaries of both tables are stored
    in ``summaries``, by default next to the replica, so later checks read only changed files. Row-level comparison is
    limited to mismatched groups. Writes ``drift`` (one row per mismatched group) and ``differences`` (each differing
    row with its count in both tables).
    """
    source_table = Replica(
        spark, source or resolve_table_path(spark, data_dir, "dispense_log")
    )
    replica = Replica(spark, copy)
    if schema_diff := set(source_table.read().dtypes) ^ set(replica.read().dtypes):
        raise ValueError(
            f"source and copy must have the same columns, but only one of them has {sorted(schema_diff)}"
        )
    summary_dir = summaries or f"{replica.path}.summaries"
    args_by_side = {
        "source": (source_table, by, distinct_source),
        "copy": (replica, by),
    }

    def refresh_summary(side: str) -> ReplicaSummary:
        return ReplicaSummary.refresh(
            Store(spark, f"{summary_dir}/{side}"), *args_by_side[side]
        )

    source_summary, replica_summary = run_concurrently(
        spark, refresh_summary, args_by_side
    )
    drifted_groups, (drifted_group_count,) = materialize_with_counts(
        source_summary.tree.unequal_groups(replica_summary.tree), F.lit(True)
    )
    expected_rows = materialize(
        source_summary.rows_of(drifted_groups).distinct()
        if distinct_source
        else source_summary.rows_of(drifted_groups)
    )
    counts = compare_row_counts(replica_summary.rows_of(drifted_groups), expected_rows)
    counts = materialize(
        counts.withColumnsRenamed(
            {"new_count": "source_rows", "old_count": "copy_rows"}
        )
    )
    count_diff = F.col("source_rows") - F.col("copy_rows")
    drift = counts.groupBy(*map(named, by)).agg(
        *(F.sum(name).alias(name) for name in ("source_rows", "copy_rows")),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_removed"),
    )
    with Store(spark, output).commit() as commit:
        drift = commit.write_all(
            drift=drift, differences=counts.filter(count_diff != 0)
        )["drift"]
    if repair and drifted_group_count:
        replica.replace_groups(drifted_groups, expected_rows)
    return drift

"""Table reconciliation and key uniqueness checks. Discrepancies are returned as rows, never raised."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.functions.text import get_matching_labels
from wardline.operators.frames import (
    drop_index_column,
    has_index_column,
    inline_table,
    union_tables,
    union_tagged,
)
from wardline.operators.joins import join_suffixed, join_lookup


def key_report(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row report of the table's shape and the null, distinct and duplicate counts for ``key``."""
    row_count = F.col("rows")
    has_key = F.col("key").isNotNull()
    key_counts_df = df.groupBy(named(key).alias("key")).agg(F.count("*").alias("rows"))
    report_df = key_counts_df.agg(
        F.lit(key).alias("key_column"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.zeroifnull(F.sum(F.when(~has_key, row_count))).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.zeroifnull(F.max(F.when(has_key, row_count))).alias("most_rows"),
    )
    return report_df.withColumn(
        "is_unique", F.col("distinct_keys") == F.col("row_count")
    )


def column_differences(
    expected_df: DataFrame, candidates: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return the positions where each delivered table's column names differ from the expected schema."""
    rows = [
        (candidate, position, expected, actual)
        for candidate, df in candidates.items()
        if df is not None
        for position, (expected, actual) in enumerate(
            zip_longest(expected_df.columns, drop_index_column(df).columns), 1
        )
        if expected != actual
    ]
    schema = "candidate string, column_no int, expected_name string, found_name string"
    return inline_table(expected_df.sparkSession, rows, schema)


def row_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two tables; empty if and only if the tables are equal."""
    return compare_row_counts(old_df, new_df).filter(
        F.col("old_count") != F.col("new_count")
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows added, removed or changed between two versions of a table with a unique key.

    Each value column appears with the suffixes ``_old`` and ``_new``. Rows with a null key are excluded.
    """
    value_cols = [name for name in old_df.columns if name not in key]
    old_df, new_df = (
        df.dropna(subset=list(key)).withColumn("_present", F.lit(True))
        for df in (old_df, new_df)
    )
    changes = get_matching_labels(
        {
            name: ~named(f"{name}_old").eqNullSafe(named(f"{name}_new"))
            for name in value_cols
        }
    )
    status = (
        F.when(F.col("_present_old").isNull(), "added")
        .when(F.col("_present_new").isNull(), "removed")
        .when(F.size(changes) > 0, "changed")
    )
    diff_df = join_suffixed(old_df, new_df, key, ("_old", "_new"), "full").withColumn(
        "status", status
    )
    return diff_df.dropna(subset="status").select(
        *key,
        "status",
        F.when(F.col("status") == "changed", F.array_join(changes, ",")).alias(
            "changed_columns"
        ),
        *(named(name + suffix) for name in value_cols for suffix in ("_old", "_new")),
    )


def compare_value_sets(
    first_df: DataFrame, second_df: DataFrame, column: str
) -> DataFrame:
    """Flag which tables contain each distinct value, and add the second set's overall ``verdict`` to every row."""
    values_df = compare_row_counts(
        first_df.select(column), second_df.select(column)
    ).select(
        column,
        (F.col("old_count") > 0).alias("in_first"),
        (F.col("new_count") > 0).alias("in_second"),
    )
    verdict = _set_verdict(
        missing=F.count_if(~F.col("in_second")), extra=F.count_if(~F.col("in_first"))
    )
    return values_df.withColumn("verdict", values_df.agg(verdict).scalar())


def check_value_sets(
    expected_df: DataFrame, candidates: Mapping[str, DataFrame | None], column: str
) -> DataFrame:
    """Report each candidate table's shape and validate its distinct values in one column.

    A candidate that is ``None`` was never delivered and gets the verdict ``missing``.
    """
    counts_df = (
        _compare_candidate_counts(expected_df.select(column), candidates)
        .groupBy("candidate")
        .agg(
            F.sum("new_count").alias("row_count"),
            F.count_if(F.col("new_count") == 0).alias("missing_names"),
            F.count_if(F.col("old_count") == 0).alias("extra_names"),
        )
    )
    report_df = _describe_candidates(expected_df, candidates).join(
        counts_df, "candidate", "left"
    )
    report_df = report_df.withColumns(
        _counts_if_delivered("row_count", "missing_names", "extra_names")
    )
    verdict = F.when(
        F.col("delivered"), _set_verdict(F.col("missing_names"), F.col("extra_names"))
    )
    return report_df.select(
        "candidate",
        "row_count",
        "column_count",
        "has_index",
        "missing_names",
        "extra_names",
        verdict.otherwise("missing").alias("verdict"),
    )


def check_subsets(
    expected_df: DataFrame,
    candidates: Mapping[str, DataFrame | None],
    subset_col: str,
    subsets: Sequence[str],
) -> DataFrame:
    """Reconcile candidate tables row by row against the expected table, separately for each value of ``subset_col``.

    The verdict is the first that applies of ``missing`` (the candidate is ``None``), ``rows_differ``,
    ``columns_differ``, ``content_differs`` and ``match``. Row order and a leading index column are ignored.
    """
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    counts_df = (
        _compare_candidate_counts(expected_df, candidates)
        .groupBy("candidate", subset_col)
        .agg(
            F.sum(old_count).alias("expected_rows"),
            F.sum(new_count).alias("candidate_rows"),
            F.count_if(new_count == 0).alias("missing_rows"),
            F.count_if(old_count == 0).alias("extra_rows"),
            F.bool_or(old_count != new_count).alias("differs"),
        )
    )
    subsets_df = _describe_candidates(expected_df, candidates).withColumn(
        subset_col, F.explode(F.lit(list(subsets)))
    )
    report_df = join_lookup(subsets_df, counts_df, ["candidate", subset_col]).fillna(
        0, "expected_rows"
    )
    report_df = report_df.withColumns(
        _counts_if_delivered("candidate_rows", "missing_rows", "extra_rows")
    )
    verdict = (
        F.when(~F.col("delivered"), "missing")
        .when(F.col("candidate_rows") != F.col("expected_rows"), "rows_differ")
        .when(F.col("column_count") != len(expected_df.columns), "columns_differ")
        .when(F.col("differs"), "content_differs")
        .otherwise("match")
    )
    return report_df.select(
        "candidate",
        subset_col,
        "expected_rows",
        "candidate_rows",
        "missing_rows",
        "extra_rows",
        verdict.alias("verdict"),
    )


def compare_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row in both tables, using one aggregation so duplicates are combined before the shuffle."""
    union_df = union_tagged({"old": old_df, "new": new_df}, "_side")
    return union_df.groupBy(*map(named, old_df.columns)).agg(
        *(
            F.count_if(F.col("_side") == side).alias(f"{side}_count")
            for side in ("old", "new")
        )
    )


def _compare_candidate_counts(
    expected_df: DataFrame, candidates: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Apply ``compare_row_counts`` to each candidate, cast to the expected schema with missing columns as null."""
    baseline_df = expected_df.withColumn(
        "candidate", F.explode(F.lit(list(candidates)))
    )

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns = (
            (named(column) if column in df.columns else F.lit(None))
            .try_cast(data_type)
            .alias(column)
            for column, data_type in expected_df.dtypes
        )
        return df.select(*columns, F.lit(name).alias("candidate"))

    aligned_dfs = [
        align_schema(name, df) for name, df in candidates.items() if df is not None
    ]
    return compare_row_counts(
        baseline_df, union_tables(aligned_dfs) if aligned_dfs else baseline_df.limit(0)
    )


def _describe_candidates(
    expected_df: DataFrame, candidates: Mapping[str, DataFrame | None]
) -> DataFrame:
    rows = [
        (
            (name, False, None, None)
            if df is None
            else (name, True, len(drop_index_column(df).columns), has_index_column(df))
        )
        for name, df in candidates.items()
    ]
    schema = "candidate string, delivered boolean, column_count int, has_index boolean"
    return inline_table(expected_df.sparkSession, rows, schema)


def _counts_if_delivered(*names: str) -> dict[str, Column]:
    return {name: F.when(F.col("delivered"), F.zeroifnull(name)) for name in names}


def _set_verdict(missing: Column, extra: Column) -> Column:
    return (
        F.when(extra > missing, "more")
        .when(extra < missing, "fewer")
        .when(extra > 0, "different")
        .otherwise("equal")
    )

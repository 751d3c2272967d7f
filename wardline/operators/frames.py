"""Helpers for selecting, renaming and cleaning columns, and for unioning DataFrames."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.functions.names import INDEX_HEADERS, named, safe_name
from wardline.functions.numbers import flag, nan_to_null, row_sum
from wardline.functions.parsing import (
    infer_compatible_types,
    is_missing_marker,
    parse_as,
)
from wardline.functions.text import map_lookup


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as model coefficients. Reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_tables(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str, allow_missing_columns: bool = False
) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_tables(
        (df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()),
        allow_missing_columns,
    )


def with_pushdown_barrier(columns: Iterable[Column]) -> Column:
    """Wrap named columns for a ``select`` so that predicate pushdown cannot inline them into later filters.

    Parsing expressions are large and expensive: duplicated in a filter, they make the generated code too large for
    the JVM to compile. Spark does not push filters through a generator's output, so this uses a single-row generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def columns_matching(df: DataFrame, pattern: str, negate: bool = False) -> list[str]:
    """Return the column names that contain a regex match, or those that do not if ``negate`` is set."""
    return [name for name in df.columns if bool(re.search(pattern, name)) != negate]


def normalize_names(df: DataFrame, suffix: str = "") -> DataFrame:
    """Strip an exact suffix from the column names and convert them to snake case. Raise on name collisions."""
    names = [safe_name(name.removesuffix(suffix)) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def has_index_column(df: DataFrame) -> bool:
    """Return whether the first column is an exported row index. Spark names an unnamed first column ``_c0``."""
    return safe_name(df.columns[0]) in map(safe_name, (*INDEX_HEADERS, "_c0"))


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the leading row index column, if present."""
    return df.drop(df.columns[0]) if has_index_column(df) else df


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(named(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type from ``infer_compatible_types`` that fits all of its values.

    Types are inferred in one scan. Missing-value markers such as ``NA`` are ignored during inference and become
    null in converted columns. A column with no values remains a string.
    """
    if not (string_cols := [name for name, dtype in df.dtypes if dtype == "string"]):
        return df
    value = F.col("value")
    unpivoted = df.select(
        F.posexplode(F.array(*map(named, string_cols))).alias("position", "value")
    )
    type_checks = (
        F.bool_and(is_compatible).alias(dtype)
        for dtype, is_compatible in infer_compatible_types(value).items()
    )
    compatibility = (
        unpivoted.where(~is_missing_marker(value)).groupBy("position").agg(*type_checks)
    )
    narrowest_type = F.coalesce(
        *(F.when(F.col(dtype), dtype) for dtype in compatibility.columns[1:])
    )
    inferred_types = (
        compatibility.select("position", narrowest_type.alias("kind"))
        .dropna()
        .collect()
    )
    return df.withColumns(
        {
            string_cols[pos]: parse_as(named(string_cols[pos]), dtype)
            for pos, dtype in inferred_types
        }
    )


def replace_values(
    df: DataFrame, replacements: Mapping[str, str | None], count_col: str
) -> DataFrame:
    """Replace exact matches in every string column, without chaining, and count changes per row in ``count_col``."""
    replacements = {old: new for old, new in replacements.items() if old != new}
    matches = {
        name: named(name).isin(list(replacements))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    replaced = {
        name: F.when(is_match, map_lookup(named(name), replacements)).otherwise(
            named(name)
        )
        for name, is_match in matches.items()
    }
    return df.withColumns(
        replaced | {count_col: row_sum([F.lit(0), *map(flag, matches.values())])}
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the sorted, distinct non-null values of each string column in one scan.

    Use only for values that the driver needs anyway, because each becomes a column, a coefficient or a directory.
    """
    pairs = (
        df.unpivot([], list(columns), "column", "value").dropna().distinct().collect()
    )
    return {
        name: sorted(value for column, value in pairs if column == name)
        for name in columns
    }

"""Counts, rates and descriptive statistics. Each operator scans its input once and aggregates before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import format_utc_timestamp
from wardline.functions.names import named
from wardline.functions.numbers import (
    all_of,
    non_finite_to_null,
    percent,
    plain_decimal,
)
from wardline.functions.text import count_label, format_range
from wardline.operators.frames import inline_table


def unpivot_numeric_columns(
    df: DataFrame, variables: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``variable`` and ``value`` rows, replacing non-finite values with null."""
    values = (
        non_finite_to_null(named(name).cast("double")).alias(name) for name in variables
    )
    return df.select(*ids, *values).unpivot(
        list(ids), [named(name) for name in variables], "variable", "value"
    )


def summarize_numeric_columns(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's count, mean and sample standard deviation (two decimals), range and distinct count."""
    value = F.col("value")
    stats_df = (
        unpivot_numeric_columns(df, variables)
        .groupBy("variable")
        .agg(
            F.count(value).alias("value_count"),
            F.round(F.avg(value), 2).alias("mean"),
            F.round(F.stddev_samp(value), 2).alias("sd"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            format_range(F.min(value), F.max(value)).alias("value_range"),
            F.count_distinct(value).alias("distinct_values"),
        )
    )
    variables_df = inline_table(
        df.sparkSession, [(name,) for name in variables], "variable string"
    )
    return variables_df.join(stats_df, "variable", "left").fillna(
        0, ["value_count", "distinct_values"]
    )


def compute_grouped_stats(
    df: DataFrame, variables: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each variable in each group."""
    return (
        unpivot_numeric_columns(df, variables, by)
        .groupBy("variable", *by)
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sd"),
        )
    )


def value_counts(
    df: DataFrame, variables: Sequence[str], keep_nulls: bool = True
) -> DataFrame:
    """Return the ``frequency`` of each ``category`` of each ``variable``, with categories formatted as strings."""
    dtypes = dict(df.dtypes)
    formatted_df = df.select(
        *(
            _format_as_string(named(name), dtypes[name]).alias(name)
            for name in variables
        )
    )
    long_df = formatted_df.unpivot(
        [], [named(name) for name in variables], "variable", "category"
    )
    filtered_df = long_df if keep_nulls else long_df.dropna()
    return filtered_df.groupBy("variable", "category").agg(
        F.count("*").alias("frequency")
    )


def count_by_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Count rows for several grouping sets in one pass. ``tabulation`` lists each row's grouping columns."""
    columns = list(
        dict.fromkeys(name for grouping in grouping_sets for name in grouping)
    )
    labels = (
        F.when(
            all_of(F.grouping(name) == int(name not in grouping) for name in columns),
            ",".join(grouping),
        )
        for grouping in grouping_sets
    )
    counts_df = df.groupingSets(
        [list(grouping) for grouping in grouping_sets], *columns
    ).agg(F.coalesce(*labels).alias("tabulation"), F.count("*").alias("frequency"))
    return counts_df.select("tabulation", *columns, "frequency")


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    other_col: str,
) -> DataFrame:
    """Build a zero-filled contingency table.

    ``aliases`` maps values to output column names; ``other_col`` counts nulls and all other values.
    """
    value = named(pivot_col)
    return df.groupBy(*by).agg(
        *(F.count_if(value == level).alias(name) for level, name in aliases.items()),
        F.count_if(value.isNull() | ~value.isin(*aliases)).alias(other_col),
    )


def compute_conditional_rates(
    df: DataFrame, measures: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """For each named (condition, population) pair, compute the rate of population rows that meet the condition."""
    counts = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count_if(condition & population).alias("numerator"),
            F.count_if(population).alias("denominator"),
        )
        for name, (condition, population) in measures.items()
    )
    rates_df = df.agg(F.array(*counts).alias("rates")).select(F.inline("rates"))
    return rates_df.withColumn(
        "percent", percent(F.col("numerator"), F.col("denominator")).cast("double")
    )


def compute_category_shares(
    df: DataFrame, by: Sequence[str], category: str, count: str
) -> DataFrame:
    """Return each category's row count, ``share`` and chart ``label`` within its group. Assumes low cardinality."""
    total = F.sum(count).over(Window.partitionBy(*by))
    counts_df = df.groupBy(*by, category).agg(F.count("*").alias(count))
    return counts_df.withColumns(
        {"share": F.col(count) / total, "label": count_label(F.col(count), total)}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count and mode, with ties going to the smallest string.

    Values are counted in their native type, and only the distinct values are converted to strings.
    """
    columns = [named(name) for name in df.columns]
    column_name = F.coalesce(
        *(F.when(F.grouping(named(name)) == 0, name) for name in df.columns)
    )
    value_str = F.coalesce(
        *(_format_as_string(named(name), data_type) for name, data_type in df.dtypes)
    )
    counts_df = (
        df.groupingSets([[column] for column in columns], *columns)
        .agg(column_name.alias("_column"), F.count("*").alias("_rows"))
        .select(
            F.col("_column").alias("column_name"),
            value_str.alias("value"),
            F.col("_rows").alias("rows"),
        )
    )
    has_value = F.col("value").isNotNull()
    profile_df = counts_df.groupBy("column_name").agg(
        F.sum(F.when(~has_value, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(has_value, F.struct(-F.col("rows"), "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(has_value, F.col("rows"))).alias("top_count"),
    )
    schema_df = inline_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return schema_df.join(profile_df, "column_name", "left").fillna(0)


def _format_as_string(value: Column, data_type: str) -> Column:
    """Format a value as a human-readable string; non-finite numbers become null."""
    if data_type in ("double", "float"):
        return plain_decimal(non_finite_to_null(value))
    return (
        format_utc_timestamp(value)
        if data_type == "timestamp"
        else value.cast("string")
    )

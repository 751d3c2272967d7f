"""Data preparation and descriptive statistics jobs for the PTSD study."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.study import (
    CATEGORICAL_COVARIATES,
    CONTINUOUS_COVARIATES,
    OUTCOMES,
    SCALE_RANGES,
    build_analytic_table,
    clip_scales,
    with_outcomes,
)
from wardline.functions.questionnaires import (
    LENIENT_MINIMUMS,
    PTSD_CLUSTERS,
    PTSD_ITEM_PATTERN,
    PUBLISHED_MINIMUMS,
    Questionnaire,
)
from wardline.operators.distributions import (
    GRID_POINTS,
    box_stats,
    density_curves,
    histogram,
)
from wardline.operators.encoding import Design
from wardline.operators.frames import columns_matching
from wardline.operators.sampling import DEFAULT_SEED, TEST_SHARE, train_test_split
from wardline.operators.summaries import (
    compute_grouped_stats,
    unpivot_numeric_columns,
    summarize_numeric_columns,
    count_by_grouping_sets,
    value_counts,
)
from wardline.sources.store import Store, publish_to_catalog
from wardline.sources.tables import read_raw_table, read_table


def ptsd_analytic_table(
    spark: SparkSession,
    data_dir: str,
    *,
    study: str | None = None,
    table_name: str = "ptsd_analytic",
    output: str | None = None,
) -> DataFrame:
    """Build the analytic table from raw study records: score outcomes, one-hot encode categories, drop item columns.

    ``study`` overrides the default source, e.g. with CSV files. Writes ``analytic`` and ``outcome_counts``, and
    registers ``analytic`` in the catalog as ``table_name``.
    """
    with Store(spark, output).commit() as commit:
        analytic_df = commit.write(
            "analytic",
            build_analytic_table(read_table(spark, data_dir, "study_cohort", study)),
        )
        commit.write(
            "outcome_counts",
            count_by_grouping_sets(analytic_df, [[outcome] for outcome in OUTCOMES]),
        )
    publish_to_catalog(analytic_df, table_name, commit.path("analytic"))
    return analytic_df


def questionnaire_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    item_pattern: str = PTSD_ITEM_PATTERN,
    clusters: Mapping[str, Sequence[int]] = PTSD_CLUSTERS,
    minimums: Sequence[int] = LENIENT_MINIMUMS,
    strict_minimums: Sequence[int] = PUBLISHED_MINIMUMS,
) -> DataFrame:
    """Score the PTSD checklist: totals, endorsed items per cluster, and screens at lenient and published thresholds."""
    questionnaire = Questionnaire(item_pattern, clusters)
    screens = {
        "screen": questionnaire.screen(minimums),
        "screen_strict": questionnaire.screen(strict_minimums),
    }
    score_columns = (
        score.alias(name) for name, score in (questionnaire.scores() | screens).items()
    )
    return read_raw_table(spark, data_dir, "study_cohort").select("uid", *score_columns)


def questionnaire_item_counts(
    spark: SparkSession, data_dir: str, *, items: str = "^(ptsd|phq)_q[0-9]+_"
) -> DataFrame:
    """Count the answers to each questionnaire item, including missing and out-of-range values.

    ``items`` is a regular expression that matches the item column names.
    """
    study_df = read_raw_table(spark, data_dir, "study_cohort")
    return value_counts(study_df, columns_matching(study_df, items)).toDF(
        "item", "answer", "frequency"
    )


def study_clip_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Mapping[str, Sequence[float]] = SCALE_RANGES,
) -> DataFrame:
    """Clip the scale scores to their valid ranges, preserving missing values."""
    return clip_scales(
        _read_study_cohort(spark, data_dir).select("uid", *ranges), ranges
    )


def ptsd_numeric_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTINUOUS_COVARIATES,
) -> DataFrame:
    """Compute summary statistics for the continuous covariates."""
    return summarize_numeric_columns(_read_study_cohort(spark, data_dir), variables)


def study_category_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("alc_abuse", *CATEGORICAL_COVARIATES),
) -> DataFrame:
    """Compute value counts for the categorical covariates, including missing values."""
    return value_counts(_read_study_cohort(spark, data_dir), variables)


def study_outcome_counts(
    spark: SparkSession, data_dir: str, *, by: str = "income_cat"
) -> DataFrame:
    """Cross-tabulate the two outcomes, overall and grouped by the ``by`` column."""
    grouping_sets = [
        ["ptsd"],
        ["srb"],
        ["ptsd", "srb"],
        [by, "ptsd"],
        [by, "ptsd", "srb"],
    ]
    counts_df = count_by_grouping_sets(
        with_outcomes(_read_study_cohort(spark, data_dir)), grouping_sets
    )
    return counts_df.select("tabulation", by, *OUTCOMES, "frequency")


def study_grouped_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTINUOUS_COVARIATES,
) -> DataFrame:
    """Compute the count, mean and standard deviation of each continuous covariate by outcome group."""
    return compute_grouped_stats(
        with_outcomes(_read_study_cohort(spark, data_dir)), variables, OUTCOMES
    )


def study_box_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTINUOUS_COVARIATES,
) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of each continuous covariate by outcome group."""
    unpivoted_df = unpivot_numeric_columns(
        with_outcomes(_read_study_cohort(spark, data_dir)), variables, OUTCOMES
    )
    return box_stats(unpivoted_df, ["variable", *OUTCOMES])


def study_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTINUOUS_COVARIATES,
    bins: int = 10,
) -> DataFrame:
    """Compute a histogram of each continuous covariate by outcome group."""
    unpivoted_df = unpivot_numeric_columns(
        with_outcomes(_read_study_cohort(spark, data_dir)), variables, OUTCOMES
    )
    return histogram(unpivoted_df, ["variable", *OUTCOMES], bins)


def study_density_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTINUOUS_COVARIATES,
    bandwidth_rule: str = "scott",
    points: int = GRID_POINTS,
) -> DataFrame:
    """Compute a kernel density estimate for each continuous covariate."""
    unpivoted_df = unpivot_numeric_columns(
        _read_study_cohort(spark, data_dir), variables
    )
    return density_curves(unpivoted_df, ["variable"], bandwidth_rule, points).drop(
        "curve"
    )


def study_design_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = ("ptsd_rx", "income_cat"),
    output: str | None = None,
) -> DataFrame:
    """Build a regression design matrix with an intercept and dummy-encoded categories, dropping each first level.

    Returns the matrix in long format and writes ``wide``: the study rows plus one column per term, with sanitized
    column names.
    """
    complete_cases_df = _read_study_cohort(spark, data_dir).dropna(
        subset=list(categories)
    )
    design = Design.discover(complete_cases_df, [], categories, drop_first=True)
    with Store(spark, output).commit() as commit:
        commit.write("wide", design.wide(complete_cases_df))
    return design.long(complete_cases_df, ["uid"])


def study_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Return a reproducible random train/test split of the study. The model jobs use the same split."""
    return _read_study_cohort(spark, data_dir).select(
        "uid", train_test_split(F.col("uid"), test_share, seed).alias("split")
    )


def _read_study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_cohort")

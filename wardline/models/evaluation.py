"""Exact accuracy, AUC and ROC curves for DataFrames with ``score``, ``predicted`` and label columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import uniform_hash
from wardline.models.examples import Examples
from wardline.models.linear import LinearModel
from wardline.operators.ordering import running_totals
from wardline.operators.sampling import DEFAULT_SEED
from wardline.scratch import materialize

# Permutation importance permutes values within random blocks of about this many rows.
PERMUTATION_BLOCK_ROWS = 1_000


def score_counts(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives``, ``negatives`` and ``correct`` predictions per group and distinct score.

    Every metric in this module derives from these counts. They are materialized because they are read several times
    and scoring can be expensive.
    """
    outcomes = {
        "positives": F.lit(1),
        "negatives": F.lit(0),
        "correct": F.col("predicted"),
    }
    counts = (
        F.count_if(F.col(label_col) == value).alias(name)
        for name, value in outcomes.items()
    )
    return materialize(
        scored_df.dropna(subset="score").groupBy(*group_cols, "score").agg(*counts)
    )


def accuracy_and_auc(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, ``correct`` predictions, ``accuracy`` and ``auc`` per group."""
    return metrics_from_ranked_scores(
        rank_scores(score_counts(scored_df, label_col, group_cols), group_cols),
        group_cols,
    )


def roc_curve(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as the ``threshold``."""
    return roc_points(
        rank_scores(score_counts(scored_df, label_col, group_cols), group_cols),
        group_cols,
    )


def rank_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative ``true_positives`` and ``false_positives`` at or above each score to ``score_counts`` output."""
    sums = {"true_positives": F.col("positives"), "false_positives": F.col("negatives")}
    return running_totals(counts_df, group_cols, [-F.col("score")], sums)


def metrics_from_ranked_scores(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``accuracy_and_auc`` metrics from the output of ``rank_scores``.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting half.
    It is computed from a running count of negatives over the distinct scores, which avoids a cross join.
    """
    negatives_below = F.col("false_positives_total") - F.col("false_positives")
    concordant_pairs = F.sum(
        F.col("positives") * (negatives_below + F.col("negatives") / 2)
    )
    totals_df = ranked_df.groupBy(*group_cols).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("positives", "negatives", "correct")
        ),
        concordant_pairs.alias("won_pairs"),
    )
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    metrics = {
        "accuracy": F.try_divide("correct", positives + negatives),
        "auc": F.try_divide("won_pairs", positives * negatives),
    }
    return totals_df.withColumns(metrics).drop("won_pairs")


def roc_points(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``roc_curve`` points from the output of ``rank_scores``."""
    return ranked_df.select(
        *group_cols,
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "true_positives_total").alias("tpr"),
        F.try_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def permutation_importance(
    model: LinearModel, examples: Examples, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the test set ``accuracy_drop`` and ``auc_drop`` caused by permuting each predictor.

    Test rows are assigned to random blocks and values are circularly shifted by one row within each block, which
    permutes a column without a global sort. All predictors share a single shuffle and scoring pass.
    """
    num_blocks = 1 + examples.test_count // PERMUTATION_BLOCK_ROWS
    random_key = uniform_hash(seed, F.col("uid"), F.lit("permutation"))
    block_window = Window.partitionBy(F.floor(random_key * num_blocks)).orderBy(
        random_key, "uid"
    )
    x = F.col("x")
    entry = F.col("entry")
    level_index = F.col("level_no")
    original = F.struct(x, F.array(*model.effects(x)).alias("effects"))
    permuted = F.coalesce(
        F.lead(original).over(block_window), F.first(original).over(block_window)
    )
    paired_df = examples.test.select(
        label_col,
        model.margin(x).alias("margin"),
        original.alias("own"),
        permuted.alias("donor"),
    )
    original_effect, permuted_effect = (
        F.zeroifnull(
            F.when(
                level_index.isNull() | (row["x"][entry] == level_index),
                row["effects"][entry],
            )
        )
        for row in map(F.col, ("own", "donor"))
    )
    # Expand each test row to one row per predictor, plus an unpermuted baseline row with a null term.
    scored_df = model.score(
        examples.design.per_term(paired_df),
        F.col("margin") + (permuted_effect - original_effect),
    )
    metrics_df = accuracy_and_auc(scored_df, label_col, ["term"])
    term = F.col("term")
    metric_drops = (
        (
            F.max(F.when(term.isNull(), F.col(metric))).over(Window.partitionBy())
            - F.col(metric)
        ).alias(f"{metric}_drop")
        for metric in ("accuracy", "auc")
    )
    return metrics_df.select(term.alias("predictor"), *metric_drops).dropna(
        subset="predictor"
    )

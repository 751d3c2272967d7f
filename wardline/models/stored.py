"""Logistic models persisted as coefficient tables, which later runs can load and apply to new data using joins.

A model has one row per term, with a ``kind`` of ``intercept``, ``number`` or ``category``. A categorical predictor
has a row for each ``level`` seen in training, plus a fallback row for unseen levels with a null level and a zero
coefficient. Scoring needs only this table, so a model can also be inspected or applied in plain SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardline.functions.names import named
from wardline.functions.numbers import any_of, non_finite_to_null, row_sum
from wardline.models.linear import fit_logistic, logistic
from wardline.operators.encoding import Design
from wardline.operators.frames import inline_table
from wardline.operators.joins import join_lookup
from wardline.scratch import discarding_intermediates, materialize
from wardline.sources.schemas import to_ddl
from wardline.sources.store import Store

TERMS_SCHEMA = {
    "outcome": "string",
    "kind": "string",
    "predictor": "string",
    "level": "string",
    "coefficient": "double",
}
INTERCEPT = "intercept"
NUMBER = "number"
CATEGORY = "category"
# Status of a scored row: a missing predictor, a level not seen in training, or neither.
INCOMPLETE = "incomplete"
UNSEEN = "unseen"
COMPLETE = "ok"


@discarding_intermediates()
def fit_terms(rows: DataFrame, outcome: str, predictors: Sequence[str]) -> DataFrame:
    """Fit a regularized logistic regression for a 0/1 outcome and return its terms as a ``TERMS_SCHEMA`` table.

    Numeric columns are used unscaled and all others are treated as categorical. Only complete cases are used; if
    there are none, every probability is 0.5. With a single class there is no finite optimum, and the model predicts
    that class with probability 1.
    """
    if not predictors or len({outcome, *predictors}) <= len(predictors):
        raise ValueError(
            "a model needs at least one predictor, each named once and none of them its outcome"
        )
    kinds = {
        name: (
            NUMBER if isinstance(rows.schema[name].dataType, NumericType) else CATEGORY
        )
        for name in predictors
    }
    # Alias the predictors by position to avoid name collisions with columns added during fitting.
    predictor_by_alias = {f"predictor_{i}": name for i, name in enumerate(predictors)}
    value_cols = (
        _value(name, kinds[name]).alias(alias)
        for alias, name in predictor_by_alias.items()
    )
    complete_df = rows.select(
        named(outcome).cast("double").alias("label"), *value_cols
    ).dropna()
    weighted_df = materialize(complete_df.groupBy(*complete_df.columns).count())

    numeric_cols = [
        alias for alias, name in predictor_by_alias.items() if kinds[name] == NUMBER
    ]
    categorical_cols = [
        alias for alias in predictor_by_alias if alias not in numeric_cols
    ]
    design = Design.discover(weighted_df, numeric_cols, categorical_cols)
    model = fit_logistic(
        design.encode(weighted_df),
        design,
        "label",
        weighted_df.agg(F.sum("count")).first()[0],
        "count",
    )

    terms = [(INTERCEPT, None, None, model.intercept)]
    terms += [
        (NUMBER, predictor_by_alias[alias], None, model.coefficients[alias])
        for alias in numeric_cols
    ]
    for alias in categorical_cols:
        level_terms = zip(
            design.levels[alias],
            map(model.coefficients.get, design.indicator_names(alias)),
            strict=True,
        )
        terms += [
            (CATEGORY, predictor_by_alias[alias], *term)
            for term in [*level_terms, (None, 0.0)]
        ]
    return inline_table(
        rows.sparkSession, [(outcome, *term) for term in terms], to_ddl(TERMS_SCHEMA)
    )


def predict_from_terms(
    terms_df: DataFrame, rows: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Score rows, returning ``passthrough_cols``, ``status``, the ``probability`` of 1 and the ``predicted`` class.

    Rows with a null or non-finite predictor are ``incomplete`` and get a null probability. Rows with an unknown
    level are ``unseen``, and that level contributes zero to the margin. Scoring needs only the predictor columns.
    Levels are looked up with a join, so there is no limit on cardinality.
    """
    effects, value_cols, unseen_flags = [], {}, []
    base_terms = (
        terms_df.filter(F.col("level").isNull()).orderBy("kind", "predictor").collect()
    )
    if missing := [
        term.predictor
        for term in base_terms
        if term.predictor not in (None, *rows.columns)
    ]:
        raise ValueError(f"the rows to score lack the predictors {missing}")
    for i, term in enumerate(base_terms):
        value_cols[f"value_{i}"] = (
            F.lit(1.0) if term.kind == INTERCEPT else _value(term.predictor, term.kind)
        )

    scored_df = rows.select(
        F.struct(*passthrough_cols).alias("kept"),
        *(value.alias(name) for name, value in value_cols.items()),
    )
    for name, term in zip(value_cols, base_terms, strict=True):
        if term.kind == CATEGORY:
            levels_df = terms_df.filter(
                (F.col("predictor") == term.predictor) & F.col("level").isNotNull()
            )
            scored_df = join_lookup(
                scored_df,
                levels_df.select("level", "coefficient").toDF(name, f"{name}_effect"),
                [name],
            )
            effects.append(F.coalesce(f"{name}_effect", F.lit(term.coefficient)))
            unseen_flags.append(F.isnull(f"{name}_effect"))
        else:
            effects.append(F.col(name) * term.coefficient)

    is_incomplete = any_of(map(F.isnull, value_cols))
    probability = F.when(~is_incomplete, logistic(row_sum(effects, skip_nulls=False)))
    return scored_df.withColumn("probability", probability).select(
        "kept.*",
        F.when(is_incomplete, INCOMPLETE)
        .when(any_of(unseen_flags), UNSEEN)
        .otherwise(COMPLETE)
        .alias("status"),
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("predicted"),
    )


class ModelStore(Store):
    """A directory-backed model store. Saving a model supersedes earlier versions for the same outcome only."""

    def save(self, outcome: str, terms_df: DataFrame) -> DataFrame:
        """Commit a model and return its persisted terms."""
        with self.commit(f"model-{outcome}") as commit:
            return commit.write("terms", terms_df.coalesce(1))

    def has(self, outcome: str, predictors: Sequence[str]) -> bool:
        """Return whether a model exists for this outcome and its latest version uses exactly these predictors."""
        predictors_df = (
            self.read("terms", self.labelled(f"model-{outcome}")[-1:], TERMS_SCHEMA)
            .select("predictor")
            .distinct()
        )
        return {predictor for (predictor,) in predictors_df.collect()} == {
            None,
            *predictors,
        }

    def load(self, outcome: str) -> DataFrame:
        """Load the terms of the latest model for an outcome."""
        if not (versions := self.labelled(f"model-{outcome}")):
            raise FileNotFoundError(f"{self.path} holds no model of {outcome}")
        return self.read("terms", versions[-1:], TERMS_SCHEMA)

    def outcomes(self) -> list[str]:
        """Return a sorted list of the outcomes that have a saved model."""
        return sorted(
            outcome
            for (outcome,) in self.history("terms")
            .select("outcome")
            .distinct()
            .collect()
        )


def _value(predictor: str, kind: str) -> Column:
    return (
        non_finite_to_null(named(predictor).try_cast("double"))
        if kind == NUMBER
        else named(predictor).cast("string")
    )

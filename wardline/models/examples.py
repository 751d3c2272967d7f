"""Training and test data preparation for the models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.encoding import Design
from wardline.operators.sampling import DEFAULT_SEED, TEST_SHARE, train_test_split
from wardline.scratch import materialize_with_counts


def with_features(df: DataFrame, design: Design) -> DataFrame:
    """Assemble the encoded ``x`` into a Spark ML ``features`` vector column, using sparse vectors where smaller."""
    x = F.col("x")
    numeric_cols = {f"_number_{i}": x[i] for i in range(len(design.numeric))}
    # OneHotEncoder reads the cardinality from the column metadata. It drops the last index, which means "no level".
    level_cols = {}
    for column, level_index in design.level_numbers(x).items():
        if num_levels := len(design.levels[column]):
            name = f"_level_{len(level_cols)}"
            level_cols[name] = level_index.alias(
                name,
                metadata={"ml_attr": {"type": "nominal", "num_vals": num_levels + 1}},
            )
    indicator_cols = [f"{name}_indicators" for name in level_cols]
    inputs_df = df.withColumns(numeric_cols).select("*", *level_cols.values())
    if level_cols:
        inputs_df = (
            OneHotEncoder(inputCols=list(level_cols), outputCols=indicator_cols)
            .fit(inputs_df)
            .transform(inputs_df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, *indicator_cols], outputCol="features"
    ).transform(inputs_df)
    return assembled_df.drop(*numeric_cols, *level_cols, *indicator_cols)


def as_matrix(x: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow batch of ``x`` arrays to a NumPy matrix with one row per example."""
    values = np.asarray(pa.chunked_array(x).combine_chunks().flatten())
    return values.reshape(len(x), len(values) // max(len(x), 1))


@dataclass(frozen=True)
class Examples:
    """Complete cases with ``uid``, ``split``, binary labels and the encoded ``x``, materialized for reuse."""

    rows: DataFrame
    design: Design
    row_count: int
    train_count: int
    train_positives: Mapping[str, int]

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        label_cols: Sequence[str],
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        test_share: float = TEST_SHARE,
        seed: int = DEFAULT_SEED,
        drop_first: bool = False,
    ) -> Self:
        """Drop rows with missing predictors, encode categorical columns and split into train and test by ``uid``."""
        complete_df = df.dropna(subset=[*numeric_cols, *categorical_cols])
        design = Design.discover(
            complete_df, numeric_cols, categorical_cols, drop_first
        )
        split = train_test_split(F.col("uid"), test_share, seed).alias("split")
        encoded_df = design.encode(complete_df).select("uid", split, *label_cols, "x")
        is_train = F.col("split") == "train"
        conditions = [
            F.lit(True),
            is_train,
            *(is_train & (F.col(label_col) == 1) for label_col in label_cols),
        ]
        encoded_df, (row_count, train_count, *positive_counts) = (
            materialize_with_counts(encoded_df, *conditions)
        )
        return cls(
            encoded_df,
            design,
            row_count,
            train_count,
            dict(zip(label_cols, positive_counts, strict=True)),
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    @property
    def test_count(self) -> int:
        return self.row_count - self.train_count

    def has_both_classes(self, label_col: str) -> bool:
        """Return whether the training set has both positive and negative examples for this label."""
        return 0 < self.train_positives[label_col] < self.train_count

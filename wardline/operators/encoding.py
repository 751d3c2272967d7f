"""One-hot encoding and regression design matrices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import named, sanitize_headers
from wardline.functions.numbers import flag
from wardline.operators.frames import distinct_values, inline_table
from wardline.operators.joins import join_lookup

INTERCEPT = "intercept"


def one_hot(value: Column, names: Mapping[str, str]) -> list[Column]:
    """Return one indicator column per level, aliased using ``names``. Nulls and unknown values encode as all zeros."""
    return [flag(value == level).alias(name) for level, name in names.items()]


@dataclass(frozen=True)
class Design:
    """The terms of a regression: unchanged numeric columns, plus a ``column=level`` indicator per listed level.

    Supports any cardinality, because rows store one level index per categorical column instead of its indicators.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def discover(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: bool = False,
    ) -> Self:
        """Infer the levels from the data, in code point order. ``drop_first`` makes the first the reference level."""
        levels = distinct_values(df, categorical) if categorical else {}
        return cls(
            tuple(numeric),
            {column: values[int(drop_first) :] for column, values in levels.items()},
        )

    def indicator_names(self, column: str) -> list[str]:
        """Return the term names for one categorical column."""
        return [f"{column}={level}" for level in self.levels[column]]

    @property
    def names(self) -> list[str]:
        """The names of all terms, excluding the intercept."""
        return [
            *self.numeric,
            *(name for column in self.levels for name in self.indicator_names(column)),
        ]

    def encode(self, df: DataFrame, output_col: str = "x") -> DataFrame:
        """Add an array column of the numeric values followed by the level index of each categorical column.

        Indices are zero-based. Unlisted values, such as the reference level, get the index after the last level.
        """
        level_indices = {}
        for column, levels in self.levels.items():
            index_col = f"_level_no_{len(level_indices)}"
            lookup_df = inline_table(
                df.sparkSession, enumerate(levels), "number int, level string"
            ).toDF(index_col, column)
            df, level_indices[index_col] = join_lookup(
                df, lookup_df, [column]
            ), F.coalesce(index_col, F.lit(len(levels)))
        features = F.array(*map(named, self.numeric), *level_indices.values()).cast(
            "array<double>"
        )
        return df.withColumn(output_col, features).drop(*level_indices)

    def level_numbers(self, x: Column) -> dict[str, Column]:
        """Extract each categorical column's level index from an encoded array."""
        return {
            column: x[index].cast("int")
            for index, column in enumerate(self.levels, len(self.numeric))
        }

    def per_term(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``term``, with its encoded array index (``entry``) and ``level_no``.

        Each input row also produces one extra row in which these three columns are null.
        """
        positions = [(index, None) for index in range(len(self.numeric))]
        for index, levels in enumerate(self.levels.values(), len(self.numeric)):
            positions += [(index, level_no) for level_no in range(len(levels))]
        rows = [
            (term_no, name, *pos)
            for term_no, (name, pos) in enumerate(
                zip(self.names, positions, strict=True), 1
            )
        ]
        terms = inline_table(
            df.sparkSession, rows, "term_no int, term string, entry int, level_no int"
        )
        exploded = df.withColumn(
            "term_no", F.explode(F.sequence(F.lit(0), F.lit(len(rows))))
        )
        return join_lookup(exploded, terms, ["term_no"]).drop("term_no")

    def wide(self, df: DataFrame) -> DataFrame:
        """Add a column for the intercept and for each indicator, using sanitized column names."""
        exprs = ["1"]
        for index, levels in enumerate(self.levels.values(), len(self.numeric)):
            exprs += [
                f"int(_encoded[{index}] = {level_no})"
                for level_no in range(len(levels))
            ]
        names = sanitize_headers(
            [INTERCEPT, *self.names[len(self.numeric) :]], df.columns
        )
        aliased_exprs = (
            f"{expr} AS `{name}`" for expr, name in zip(exprs, names, strict=True)
        )
        return (
            self.encode(df, "_encoded").selectExpr("*", *aliased_exprs).drop("_encoded")
        )

    def long(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the design matrix in long format, one row per key and ``term``, including the intercept and zeros."""
        entry = F.col("_encoded")[F.col("entry")]
        level_no = F.col("level_no")
        value = F.when(F.col("term").isNull(), 1).when(
            level_no.isNotNull(), flag(entry == level_no)
        )
        return self.per_term(
            self.encode(df, "_encoded").select(*key, "_encoded")
        ).select(
            *key,
            F.coalesce("term", F.lit(INTERCEPT)).alias("term"),
            (value.otherwise(entry) if self.numeric else value).alias("term_value"),
        )

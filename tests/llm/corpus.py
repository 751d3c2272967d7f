"""Test helpers for building synthetic texts and small document tables."""

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import ARROW_TYPES, assert_same_rows
from wardline.operators.frames import inline_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc doc_order doc_digest fingerprint component first items item_id size offset target taken weight rank "
    "start end seed position window signature codes removed_spans rest is_cut score label ticket draw length a.b "
    "vector dots cluster distance left parts part scope spans units form digest pattern own next place slice"
).split()


def generate_words(
    seed: object,
    count: int,
    syllables: str = "ba ko mi tu ren sal dor vi ne pha qui zo",
) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(count)]


def join_words(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def create_texts_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return inline_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_covered_positions(spans: Iterable[tuple[int, int]]) -> set[int]:
    return {position for start, end in spans for position in range(start, end)}


def assert_matches_duckdb(
    result: DataFrame, sql: str, data_dir: str, table: str
) -> None:
    """Assert that ``result`` has the columns, types and rows DuckDB returns for ``sql`` on a table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    assert [(name, ARROW_TYPES[dtype]) for name, dtype in result.dtypes] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)

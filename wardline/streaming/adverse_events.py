"""Monitor incoming adverse event report archives for an ingredient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardline.clinical.adverse_events import INGREDIENT
from wardline.plans.archives import extract_from_archives
from wardline.scratch import new_scratch_path
from wardline.sources.archives import ARCHIVES
from wardline.sources.inbox import file_problems, path_matches, read_folder
from wardline.sources.store import Store
from wardline.streaming.running import (
    BATCHES,
    RowHistory,
    build_foreach_batch_writer,
    run_available_now,
    stream_table,
)

_COUNTS = {
    "report_period": "string",
    "ingredient": "string",
    "drug_lines": "bigint",
    "cases": "bigint",
}


def stream_adverse_event_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
    ingredient: str = INGREDIENT,
    batches: int = BATCHES,
    archives_per_batch: int = 10_000,
    output: str | None = None,
) -> DataFrame:
    """Maintain running counts of the drug lines and cases that mention an ingredient as archives arrive.

    Reads ``archives_per_batch`` archives at a time from ``folder`` if set, otherwise the inbox table in ``batches``.
    """
    output = output or new_scratch_path(spark)
    if folder:
        archives = read_folder(spark, folder, pattern, archives_per_batch)
    else:
        archives = stream_table(spark, data_dir, "inbox_files", output, batches).filter(
            path_matches(pattern)
        )
    run_available_now(build_watch_writer(archives, output, ingredient))
    return get_watch_store(spark, output).latest("counts", _COUNTS)


def get_watch_store(spark: SparkSession, output: str) -> Store:
    """Return the store where each batch appends to ``extract`` and ``problems`` and replaces ``counts``."""
    return Store(spark, f"{output}/table")


def build_watch_writer(
    archives: DataFrame, output: str, ingredient: str = INGREDIENT
) -> DataStreamWriter:
    """Build an idempotent writer that increments drug line and case counts, deduplicating cases per quarter."""
    store = get_watch_store(archives.sparkSession, output)
    group_cols = ["report_period", "ingredient"]
    seen_cases = RowHistory(
        output, [*group_cols, "caseid"], F.crc32(F.col("report_period").cast("binary"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.labelled(f"batch-{batch_id}"):
            return
        extracted, blocks = extract_from_archives(batch_df, ingredient)
        drug_lines = extracted.select(
            "report_period", F.lower("prod_ai").alias("ingredient"), "caseid"
        )
        new_cases = seen_cases.add(drug_lines.dropna(subset="caseid"), batch_id).filter(
            "is_new"
        )
        increments = drug_lines.select(*group_cols, F.lit(1), F.lit(0)).union(
            new_cases.select(*group_cols, F.lit(0), F.lit(1))
        )
        counts = (
            store.latest("counts", _COUNTS)
            .union(increments)
            .groupBy(*group_cols)
            .sum("drug_lines", "cases")
            .toDF(*_COUNTS)
        )
        with store.commit(f"batch-{batch_id}") as commit:
            commit.write_all(
                extract=extracted, problems=file_problems(blocks), counts=counts
            )

    return build_foreach_batch_writer(archives, output, process_batch)

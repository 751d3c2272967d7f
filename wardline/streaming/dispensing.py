"""Streaming views of dispensing machine activity and stock that tolerate late and duplicate uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardline.clinical.inventory import (
    EVENT_ORDER,
    SLOT_KEY,
    summarize_activity,
    latest_readings,
    get_stock_readings,
)
from wardline.functions.dates import to_epoch_day
from wardline.scratch import new_scratch_path
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Store
from wardline.sources.upserts import UpsertTable
from wardline.streaming.running import (
    BATCHES,
    RowHistory,
    TotalsTable,
    build_foreach_batch_writer,
    run_available_now,
    stream_table,
)

# Number of days covered by each partition of the transaction history.
DAYS_PER_PART = 7

_DAY = {"machine_id": "bigint", "txn_day": "date"}
_DAILY_COUNTS = _DAY | dict.fromkeys(
    ("transaction_count", "withdrawals", "refills", "zero_balances"), "bigint"
)
_READING = {
    name: TABLE_SCHEMAS["dispense_log"][name]
    for name in (*SLOT_KEY, *EVENT_ORDER, "amt_remaining")
}


def stream_daily_stockouts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Update each machine's daily withdrawal and stock-out counts as transactions stream in."""
    output = output or new_scratch_path(spark)
    run_available_now(
        build_daily_counts_writer(
            stream_table(spark, data_dir, "dispense_log", output, batches), output
        )
    )
    return get_daily_counts_table(spark, output).read()


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of current stock levels per machine and medication."""
    output = output or new_scratch_path(spark)
    run_available_now(
        build_stock_writer(
            stream_table(spark, data_dir, "dispense_log", output, batches), output
        )
    )
    stock_levels = (
        stock(spark, output).read().withColumn("is_empty", F.col("amt_remaining") <= 0)
    )
    return stock_levels.select(
        *SLOT_KEY,
        "transaction_id",
        "txn_day",
        "amt_remaining",
        "is_empty",
        "last_refill_day",
    )


def get_daily_counts_table(spark: SparkSession, output: str) -> TotalsTable:
    """Return the table of counts per machine and day."""
    return TotalsTable(spark, output, _DAILY_COUNTS, list(_DAY))


def build_daily_counts_writer(log: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that deduplicates transactions across batches and counts them by event date."""
    counts_table = get_daily_counts_table(log.sparkSession, output)
    history = RowHistory(
        output, list(_DAY), F.floor(to_epoch_day(F.col("txn_day")) / DAYS_PER_PART)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.update(
            summarize_activity(history.add(batch_df, batch_id), *_DAY), batch_id
        )

    return build_foreach_batch_writer(
        log.select("transaction_id", *_DAY, "txn_type", "amt_remaining"),
        output,
        process_batch,
    )


def stock(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table holding the latest stock reading per machine and medication."""
    return UpsertTable(
        Store(spark, f"{output}/table"),
        {**_READING, "last_refill_day": "date"},
        SLOT_KEY,
        latest_readings,
    )


def build_stock_writer(log: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that upserts the latest readings. The merge uses event order, so no row history is needed."""
    stock_table = stock(log.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stock_table.upsert(f"batch-{batch_id}", latest_readings(batch_df))

    return build_foreach_batch_writer(get_stock_readings(log), output, process_batch)

"""Contact list history across numbered runs, stored as a change log.

Each event holds an entry and the ``run_no`` that added it (``change`` 1) or removed it (-1), so storage grows with
the number of changes, not the number of runs. Entries are compared using exact, null-safe equality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.bmi_cohorts import CONTACT_LIST

EVENT_SCHEMA = {**CONTACT_LIST, "run_no": "int", "change": "int"}


def compute_change_events(
    previous_events: DataFrame, new_lists: DataFrame, run_no: int
) -> DataFrame:
    """Return the change events that update the current state to ``new_lists``, which may contain duplicates."""
    entries = previous_events.unionByName(
        new_lists.select(*CONTACT_LIST), allowMissingColumns=True
    ).groupBy(*CONTACT_LIST)
    change = F.bool_or(F.isnull("run_no")).cast("int") - F.zeroifnull(F.sum("change"))
    return entries.agg(
        F.lit(run_no).alias("run_no"), change.cast("int").alias("change")
    ).filter(F.col("change") != 0)


def get_lists_as_of_run(events: DataFrame, run_no: int) -> DataFrame:
    """Reconstruct the contact lists as of ``run_no``."""
    net_changes = (
        events.filter(F.col("run_no") <= run_no)
        .groupBy(*CONTACT_LIST)
        .agg(F.sum("change").alias("balance"))
    )
    return net_changes.filter(F.col("balance") > 0).drop("balance")


def build_validity_intervals(events: DataFrame, latest_run: int) -> DataFrame:
    """Return one row per entry and validity interval, from ``first_run`` to ``last_run`` inclusive."""
    removal_run = F.lead("run_no", 1, latest_run + 1).over(
        Window.partitionBy(*CONTACT_LIST).orderBy("run_no")
    )
    intervals = events.withColumns(
        {"first_run": F.col("run_no"), "last_run": removal_run - 1}
    )
    return intervals.filter(F.col("change") > 0).select(
        *CONTACT_LIST, "first_run", "last_run"
    )

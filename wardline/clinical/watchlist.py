"""An indexed store of adverse-event drug lines that supports ingredient search and counts without scanning the lines.

Each load commits these tables for the quarters it adds:

- ``lines``: the drug lines, sorted by product name (``prod_ai``) to cluster each name in few files;
- ``names``: line counts per product name and file;
- ``grams``: a trigram index of the names;
- ``cases``: the exact set of case IDs per name.

A search looks up names in the index, then uses their case ID sets for counts or reads their files for lines.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.clinical.adverse_events import compute_quarter_digests
from wardline.functions.dates import is_period
from wardline.functions.text import map_lookup
from wardline.operators.frames import inline_table
from wardline.operators.id_sets import (
    ID_SET_SCHEMA,
    first_appearances,
    build_id_sets,
    range_totals,
)
from wardline.operators.joins import join_lookup
from wardline.operators.text_search import (
    TRIGRAM_INDEX,
    search_rows_by_terms,
    build_trigram_index,
)
from wardline.scratch import materialize
from wardline.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from wardline.sources.store import Commit, Store

# Searches skip data at file level, so cap the lines per file and set a minimum file count for the largest quarter.
MAX_LINES_PER_FILE = 2_000_000
MIN_FILES_PER_QUARTER = 8

_LOAD_KEY_SCHEMA = {"report_period": "string", "load_no": "int"}
_QUARTERS_SCHEMA = {**_LOAD_KEY_SCHEMA, "digest": "string"}
_NAMES_SCHEMA = {
    **_LOAD_KEY_SCHEMA,
    "prod_ai": "string",
    "file_name": "string",
    "drug_lines": "bigint",
}
_CASES_SCHEMA = {**_LOAD_KEY_SCHEMA, "prod_ai": "string", **ID_SET_SCHEMA}


class IndexedDrugLines:
    """Searchable drug lines backed by a store. Each quarter is read from the latest load that wrote it."""

    def __init__(self, store: Store):
        self.store = store
        self._read_contents()

    @property
    def periods(self) -> list[str]:
        """The stored quarters in chronological order."""
        return sorted(self._load_of)

    def add(self, lines: DataFrame) -> None:
        """Load the quarters in ``lines`` in a single commit, leaving other quarters unchanged.

        An existing quarter is skipped if its lines are unchanged and replaced otherwise. Lines whose
        ``report_period`` is not a valid quarter are dropped.
        """
        lines = lines.filter(is_period(F.col("report_period")))
        period = F.col("report_period")
        pending = dict(
            set(compute_quarter_digests(lines).collect()) - self._digest_of.items()
        )
        if not pending:
            return
        max_quarter_lines = max(
            int(digest.partition(":")[0]) for digest in pending.values()
        )
        lines_per_file = min(
            math.ceil(max_quarter_lines / MIN_FILES_PER_QUARTER), MAX_LINES_PER_FILE
        )
        with self.store.commit("load") as commit:
            stored = _write_lines(
                commit, lines.filter(period.isin(*pending)), lines_per_file
            )
            by_file = stored.groupBy(*_LOAD_KEY_SCHEMA, "prod_ai", "file_name")
            names = commit.write("names", by_file.agg(F.count("*").alias("drug_lines")))
            quarters = [
                (quarter, commit.number, digest) for quarter, digest in pending.items()
            ]
            commit.write_all(
                grams=build_trigram_index(names, "prod_ai").orderBy("gram"),
                cases=build_id_sets(
                    stored, [*_LOAD_KEY_SCHEMA, "prod_ai"], "caseid"
                ).sortWithinPartitions("prod_ai"),
                quarters=inline_table(
                    self.store.spark, quarters, to_ddl(_QUARTERS_SCHEMA)
                ).coalesce(1),
            )
        self._read_contents()

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Find product names containing each ``term``, by quarter and file, as input to ``counts`` and ``lines``."""
        index = self.store.read("grams", list(self._loads.values()), TRIGRAM_INDEX)
        return materialize(
            search_rows_by_terms(
                self._current("names", _NAMES_SCHEMA), "prod_ai", index, terms
            )
        )

    def counts(self, matches: DataFrame, terms: Sequence[str]) -> DataFrame:
        """Count drug lines, distinct product names, distinct cases and first-seen cases per term and quarter range."""
        periods = F.lit(self.periods).cast("array<string>")
        step = (
            (F.array_position(periods, F.col("report_period")) - 1)
            .cast("int")
            .alias("step")
        )
        names = matches.groupBy("term", "prod_ai", "report_period", step).agg(
            F.sum("drug_lines").alias("amount")
        )
        case_id_sets = self._current("cases", _CASES_SCHEMA).join(
            names.drop("amount"), ["prod_ai", "report_period"]
        )
        cases = materialize(first_appearances(case_id_sets, ["term"]))

        in_any_range = {"earliest_start": F.lit(0), "latest_start": F.col("step")}
        last_seen = F.lag("step", 1, -1).over(
            Window.partitionBy("term", "prod_ai").orderBy("step")
        )
        totals = range_totals(
            inline_table(
                self.store.spark,
                [(term,) for term in dict.fromkeys(terms)],
                "term string",
            ),
            len(self.periods),
            drug_lines=names.withColumns(in_any_range),
            product_names=names.withColumns(
                in_any_range | {"earliest_start": last_seen + 1, "amount": F.lit(1)}
            ),
            cases=cases,
            new_cases=cases.filter(F.col("earliest_start") == 0).withColumns(
                in_any_range
            ),
        )
        from_period = periods[F.col("start")].alias("from_period")
        to_period = periods[F.col("step")].alias("to_period")
        return totals.select(
            "term",
            from_period,
            to_period,
            "drug_lines",
            "product_names",
            "cases",
            "new_cases",
        )

    def lines(self, matches: DataFrame) -> DataFrame:
        """Return the full drug lines, once per matching ``term``, reading only files that contain a match."""
        spark = self.store.spark
        schema = to_ddl(TABLE_SCHEMAS["drug_reports"])
        # Safe to collect: this is no larger than the file listing Spark keeps for any scan of these files.
        files = (
            matches.select("load_no", "report_period", "file_name").distinct().collect()
        )
        paths = [
            f"{self._loads[load_no].path('lines')}/quarter={quarter}/{name}"
            for load_no, quarter, name in files
        ]
        stored = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else inline_table(spark, [], schema)
        )
        terms = matches.groupBy("prod_ai").agg(F.collect_set("term").alias("terms"))
        return join_lookup(stored, terms, ["prod_ai"], "inner").select(
            F.explode("terms").alias("term"), *stored.columns
        )

    def _read_contents(self) -> None:
        history = sorted(self.store.history("quarters", _QUARTERS_SCHEMA).collect())
        self._load_of = {quarter: load_no for quarter, load_no, _ in history}
        self._digest_of = {quarter: digest for quarter, _, digest in history}
        self._loads = {
            commit.number: commit
            for commit in self.store.commits()
            if commit.number in self._load_of.values()
        }

    def _current(self, table_name: str, schema: Schema) -> DataFrame:
        df = self.store.read(table_name, list(self._loads.values()), schema)
        return df.filter(
            F.col("load_no") == map_lookup(F.col("report_period"), self._load_of)
        )


def _write_lines(commit: Commit, lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Write the lines sorted, and return those with a non-null product name, adding ``file_name`` and ``load_no``."""
    sort_keys = ("quarter", "prod_ai", "caseid")
    # Salt with the input partition ID so that even duplicate lines can be spread across tasks.
    salted = lines.withColumns(
        {"quarter": F.col("report_period"), "origin": F.spark_partition_id()}
    )
    ordered = (
        salted.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    ordered.write.option("maxRecordsPerFile", lines_per_file).parquet(
        commit.path("lines"), partitionBy="quarter"
    )
    stored = lines.sparkSession.read.schema(lines.schema).parquet(commit.path("lines"))
    return stored.select(
        "*", "_metadata.file_name", F.lit(commit.number).alias("load_no")
    ).dropna(subset="prod_ai")

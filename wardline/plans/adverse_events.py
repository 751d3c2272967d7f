"""Jobs that process adverse-event drug lines.

They read the ``drug_reports`` table or, if ``loaded`` is set, the output of ``adverse_event_archive_load``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.adverse_events import (
    FISCAL_YEAR,
    INGREDIENT,
    build_case_series,
    build_case_sketches,
    classify_names,
    compute_co_occurrence_lift,
    estimate_cases,
    count_by_fiscal_period,
    extract_ingredient_lines,
    find_matching_products,
    merge_quarterly_sketches,
    newest_versions,
    compute_quarter_digests,
    normalize_reported_names,
)
from wardline.clinical.watchlist import IndexedDrugLines
from wardline.functions.dates import get_fiscal_year_periods
from wardline.operators.frames import inline_table
from wardline.operators.reconcile import check_value_sets
from wardline.operators.sketches import find_frequent_values
from wardline.operators.spelling import cluster_spelling_variants
from wardline.operators.text_search import RULES
from wardline.plans.archives import adverse_event_archive_load, read_loaded_lines
from wardline.scratch import discarding_intermediates, materialize
from wardline.sources.archives import ARCHIVES, read_unpacked_tables
from wardline.sources.csv_tables import write_csv
from wardline.sources.schemas import TABLE_SCHEMAS, to_ddl
from wardline.sources.store import Store
from wardline.sources.tables import read_delivery, read_source, read_table
from wardline.sources.upserts import UpsertTable

# Covers full names, a substring spanning two words, very short terms, and a literal wildcard character.
WATCHED_TERMS = ("phenytoin", "veltramunab", "n velorate", "ph", "y", "pheny_oin")

_DIGESTS = {"report_period": "string", "digest": "string"}


def adverse_event_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    unpacked: str | None = None,
    ingredient: str = INGREDIENT,
    fiscal_year: int = FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Extract a fiscal year's drug lines that mention an ingredient.

    Set ``unpacked`` to read text files such as ``reports/*/DRUG*.txt`` instead of a table. Writes ``extract``
    as CSV, and ``rows_per_quarter``.
    """
    lines = (
        read_unpacked_tables(spark, unpacked)
        if unpacked
        else _read_drug_lines(spark, data_dir, loaded)
    )
    extract = extract_ingredient_lines(lines, ingredient, fiscal_year)
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("report_period") == period).alias(period)
        for period in get_fiscal_year_periods(fiscal_year)
    )
    with Store(spark, output).commit() as commit:
        write_csv(extract.observe(observation, *count_exprs), commit.path("extract"))
        nonzero_counts = [
            (period, count) for period, count in observation.get.items() if count
        ]
        rows_per_quarter = inline_table(
            spark, nonzero_counts, "report_period string, row_count bigint"
        )
        commit.write("rows_per_quarter", rows_per_quarter.coalesce(1))
    return extract


@discarding_intermediates()
def adverse_event_case_series(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
    loaded: str | None = None,
    ingredient: str = INGREDIENT,
    output: str | None = None,
) -> DataFrame:
    """Load new archives, then list the cases across all reports whose latest version mentions an ingredient.

    Archives are loaded into ``loaded``, which also records unreadable archives and unexpected headers, and are
    unioned with ``drug_reports``. Writes ``cases`` and a CSV copy, ``cases_csv``.
    """
    loaded = Store(spark, loaded).path
    adverse_event_archive_load(
        spark, data_dir, folder=folder, pattern=pattern, output=loaded
    )
    lines = _read_drug_lines(spark, data_dir).unionByName(
        _read_drug_lines(spark, data_dir, loaded)
    )
    with Store(spark, output).commit() as commit:
        cases = commit.write("cases", build_case_series(lines, ingredient))
        write_csv(cases, commit.path("cases_csv"))
    return cases


def adverse_event_extract_check(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Mapping[str, str],
    ingredient: str = INGREDIENT,
    fiscal_year: int = FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Validate the shape and ingredient names of delivered extracts, and check for an extra index column.

    ``deliveries`` maps each extract's name to its path.
    """
    candidates = {name: read_delivery(spark, path) for name, path in deliveries.items()}
    return validate_extracts(
        extract_ingredient_lines(
            _read_drug_lines(spark, data_dir), ingredient, fiscal_year
        ),
        candidates,
        output,
    )


@discarding_intermediates()
def drug_report_version_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert quarterly reports into a table of each case's latest version, so that no case is counted twice.

    Quarters are applied in order, one commit each. A previously applied quarter is skipped unless its lines have
    changed. The input is scanned twice, regardless of the number of quarters.
    """
    lines = _read_drug_lines(spark, data_dir, loaded)
    cases_table = get_current_cases_table(Store(spark, output))
    period = F.col("report_period")
    pending_quarters = (
        compute_quarter_digests(lines)
        .subtract(cases_table.attached("digests", _DIGESTS))
        .orderBy(period)
        .collect()
    )
    if pending_quarters:
        is_pending = (
            period.isin([quarter.report_period for quarter in pending_quarters])
            | period.isNull()
        )
        partitioned_lines = materialize(
            lines.filter(is_pending).withColumn("part", F.xxhash64(period)),
            partition_by=["part"],
        )
        for quarter in pending_quarters:
            digest = inline_table(spark, [quarter], to_ddl(_DIGESTS))
            quarter_lines = partitioned_lines.filter(
                F.col("part") == F.xxhash64(F.lit(quarter.report_period))
            )
            cases_table.upsert(
                f"quarter-{quarter.report_period}", quarter_lines, digests=digest
            )
    cases_table.compact_if_outgrown()
    return cases_table.read()


@discarding_intermediates()
def adverse_event_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    load: bool = True,
    loaded: str | None = None,
    terms: Sequence[str] = WATCHED_TERMS,
    extract_terms: Sequence[str] = (INGREDIENT,),
    first_period: str = "0000Q1",
    last_period: str = "9999Q4",
    output: str | None = None,
) -> DataFrame:
    """Maintain an indexed store of drug lines, and count lines, names and cases per watchlist term and quarter range.

    New and changed quarters are added to ``store`` first, unless ``load`` is false. Writes ``counts`` (exact for every
    range within the given periods, computed from stored summaries) and the ``lines`` matching ``extract_terms``.
    """
    index = IndexedDrugLines(Store(spark, store))
    if load:
        index.add(_read_drug_lines(spark, data_dir, loaded))
    matches = index.search([*terms, *extract_terms])
    term = F.col("term")
    period = F.col("report_period")
    counts = index.counts(
        matches.filter(term.isin(*terms) & (period <= last_period)), terms
    )
    with Store(spark, output).commit() as commit:
        return commit.write_all(
            counts=counts.filter(
                (F.col("from_period") >= first_period)
                & (F.col("to_period") <= last_period)
            ),
            lines=index.lines(
                matches.filter(
                    term.isin(*extract_terms)
                    & period.between(first_period, last_period)
                )
            ),
        )["counts"]


@discarding_intermediates()
def drug_rule_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: str,
    table: str | None = None,
    text_column: str = "drugname",
    label_column: str | None = "prod_ai",
    output: str | None = None,
) -> DataFrame:
    """Classify reported drug names by the first matching wildcard rule in an ordered rule table of any size.

    ``rules`` has ``rule_no``, ``pattern`` and ``label`` columns. Set ``table`` to classify a text column of another
    table, such as diagnosis code descriptions. Leave ``label_column`` empty for unlabelled input. Writes ``names``.
    """
    lines = read_source(spark, table) if table else _read_drug_lines(spark, data_dir)
    with Store(spark, output).commit() as commit:
        return commit.write(
            "names",
            classify_names(
                lines, read_source(spark, rules, RULES), text_column, label_column
            ),
        )


def ingredient_name_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    ingredient: str = INGREDIENT,
) -> DataFrame:
    """List all ingredient values that match a search term, so the term can be reviewed before extracting."""
    return find_matching_products(_read_drug_lines(spark, data_dir, loaded), ingredient)


def ingredient_fiscal_counts(
    spark: SparkSession, data_dir: str, *, loaded: str | None = None
) -> DataFrame:
    """Count drug lines and cases for every active ingredient by fiscal year and quarter."""
    return count_by_fiscal_period(_read_drug_lines(spark, data_dir, loaded))


def ingredient_co_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    ingredient: str = INGREDIENT,
) -> DataFrame:
    """Find the ingredients co-reported with a given ingredient, and their lift over the overall reporting rate."""
    return compute_co_occurrence_lift(
        _read_drug_lines(spark, data_dir, loaded), ingredient
    )


def approx_cases_per_ingredient(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate each ingredient's distinct cases per quarter and overall; overall rows have a null period.

    Writes ``sketches``, which ``merge_quarterly_sketches`` and ``estimate_cases`` can use for any range of quarters.
    """
    with Store(spark, output).commit() as commit:
        sketches = commit.write(
            "sketches", build_case_sketches(_read_drug_lines(spark, data_dir, loaded))
        )
    return estimate_cases(
        sketches.unionByName(
            merge_quarterly_sketches(sketches), allowMissingColumns=True
        )
    )


def approx_frequent_drug_names(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str | None = None,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the drug names that appear in at least ``min_share`` of all lines, with approximate counts."""
    return find_frequent_values(
        normalize_reported_names(_read_drug_lines(spark, data_dir, loaded)),
        "drug_name",
        min_share,
    )


def drug_name_spelling_groups(
    spark: SparkSession, data_dir: str, *, loaded: str | None = None
) -> DataFrame:
    """Cluster misspelt and variant drug names, and suggest each cluster's most frequent spelling as canonical."""
    return cluster_spelling_variants(
        normalize_reported_names(_read_drug_lines(spark, data_dir, loaded)), "drug_name"
    )


def get_current_cases_table(store: Store) -> UpsertTable:
    """Return the upsert table of cases, in which a newer version replaces all lines of an older one."""
    return UpsertTable(
        store, TABLE_SCHEMAS["drug_reports"], ["caseid"], newest_versions
    )


def validate_extracts(
    expected: DataFrame,
    candidates: Mapping[str, DataFrame | None],
    output: str | None = None,
) -> DataFrame:
    """Return a validation result per candidate. Writes ``verdicts`` and ``expected_names`` (expected ingredients)."""
    results = check_value_sets(expected, candidates, "prod_ai")
    with Store(expected.sparkSession, output).commit() as commit:
        return commit.write_all(
            verdicts=results, expected_names=expected.select("prod_ai").distinct()
        )["verdicts"]


def _read_drug_lines(
    spark: SparkSession, data_dir: str, loaded: str | None = None
) -> DataFrame:
    if loaded:
        return read_loaded_lines(Store(spark, loaded)).drop("file_path")
    return read_table(spark, data_dir, "drug_reports")

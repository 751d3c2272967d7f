"""Transformations for the drug lines of adverse-event reports.

A case (``caseid``) has one or more report versions (``primaryid``, higher is newer), each with its own full
drug list. ``prod_ai`` holds a drug's active ingredients, separated by backslashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import (
    fiscal_quarter,
    fiscal_year,
    is_period,
    period_start,
    get_fiscal_year_periods,
)
from wardline.functions.drugs import ingredients_of
from wardline.functions.names import named
from wardline.functions.text import blank_to_null, contains_ignore_case, normalize_text
from wardline.operators.joins import join_lookup
from wardline.operators.sketches import distinct_estimate, distinct_sketch
from wardline.operators.text_search import find_first_matching_rules
from wardline.scratch import materialize

INGREDIENT = "phenytoin"
FISCAL_YEAR = 2020
PRIMARY_SUSPECT = "PS"
SECONDARY_SUSPECT = "SS"


def contains_ingredient(ingredient: str) -> Column:
    """Check whether ``prod_ai`` contains the ingredient as a case-insensitive substring."""
    return contains_ignore_case(F.col("prod_ai"), ingredient)


def extract_ingredient_lines(
    lines: DataFrame, ingredient: str = INGREDIENT, year: int = FISCAL_YEAR
) -> DataFrame:
    """Filter lines by fiscal year and ingredient, keeping all columns, duplicates and versions."""
    return lines.filter(
        F.col("report_period").isin(get_fiscal_year_periods(year))
        & contains_ingredient(ingredient)
    )


def compute_quarter_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` per quarter from the row count and the sum of row hashes."""
    line_hash = F.xxhash64(*lines.columns, *map(F.isnull, lines.columns)).cast(
        "decimal(28,0)"
    )
    return lines.groupBy("report_period").agg(
        F.concat_ws(":", F.count("*"), F.sum(line_hash)).alias("digest")
    )


def find_matching_products(lines: DataFrame, ingredient: str = INGREDIENT) -> DataFrame:
    """Count lines and cases for each ``prod_ai`` containing the ingredient, and flag combination products."""
    counts = (
        lines.filter(contains_ingredient(ingredient))
        .groupBy("prod_ai")
        .agg(
            F.count("*").alias("drug_lines"), F.count_distinct("caseid").alias("cases")
        )
    )
    return counts.withColumn(
        "is_combination", F.size(ingredients_of(F.col("prod_ai"))) > 1
    )


def normalize_reported_names(lines: DataFrame) -> DataFrame:
    """Return the normalized free-text ``drug_name`` of each line, dropping blank names."""
    return lines.select(normalize_text(F.col("drugname")).alias("drug_name")).filter(
        F.col("drug_name") != ""
    )


def classify_names(
    lines: DataFrame, rules: DataFrame, text_column: str, label_column: str | None
) -> DataFrame:
    """Count total and unlabeled lines per normalized ``drug_name`` and join the first matching rule, ignoring case."""
    drug_name = blank_to_null(normalize_text(named(text_column)))
    label = blank_to_null(F.trim(named(label_column))) if label_column else F.lit(None)
    count_exprs = F.count("*").alias("drug_lines"), F.count_if(label.isNull()).alias(
        "unlabeled_lines"
    )
    name_counts = materialize(
        lines.groupBy(drug_name.alias("drug_name"))
        .agg(*count_exprs)
        .dropna(subset="drug_name")
    )
    rule_matches = find_first_matching_rules(
        name_counts, "drug_name", rules.withColumn("pattern", F.lower("pattern"))
    )
    return name_counts.join(rule_matches, "drug_name", "left")


def newest_versions(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each case's latest version, from that version's latest report period."""
    version_columns = ["primaryid", "report_period"]
    latest = (
        lines.groupBy("caseid")
        .agg(F.max(F.struct(*version_columns)).alias("newest"))
        .select("caseid", "newest.*")
    )
    return join_lookup(
        lines, latest, ["caseid", *version_columns], "left_semi"
    ).distinct()


def build_case_series(lines: DataFrame, ingredient: str = INGREDIENT) -> DataFrame:
    """Return one row per case whose latest version contains the ingredient, with that version's other products."""
    is_match = F.coalesce(contains_ingredient(ingredient), F.lit(False))
    valid_lines = lines.dropna(subset=["caseid", "primaryid"])
    # Few cases contain the ingredient, so semi-join first to avoid shuffling the lines of all other cases.
    case_lines = join_lookup(
        valid_lines,
        materialize(valid_lines.filter(is_match).select("caseid").distinct()),
        ["caseid"],
        "left_semi",
    )
    versions = case_lines.groupBy("caseid", "primaryid").agg(
        F.min("report_period").alias("first_period"),
        F.bool_or(is_match).alias("matches"),
        (
            F.count_if(
                is_match & F.col("role_cod").isin(PRIMARY_SUSPECT, SECONDARY_SUSPECT)
            )
            > 0
        ).alias("suspect"),
        F.sort_array(
            F.collect_set(F.when(~is_match, blank_to_null(F.col("prod_ai"))))
        ).alias("others"),
    )
    cases = versions.groupBy("caseid").agg(
        F.max_by(
            F.struct("primaryid", "matches", "suspect", "others"), "primaryid"
        ).alias("newest"),
        F.count("*").alias("versions"),
        F.min("first_period").alias("first_period"),
    )
    other_products = blank_to_null(F.array_join("newest.others", "; ")).alias(
        "other_products"
    )
    columns = (
        "caseid",
        "newest.primaryid",
        "versions",
        "first_period",
        "newest.suspect",
        other_products,
    )
    return cases.filter("newest.matches").select(*columns)


def count_by_fiscal_period(lines: DataFrame) -> DataFrame:
    """Count distinct lines and cases per individual ingredient, fiscal year and fiscal quarter."""
    ingredient_lines = lines.distinct().select(
        "report_period",
        "caseid",
        "role_cod",
        F.explode(ingredients_of(F.col("prod_ai"))).alias("ingredient"),
    )
    cases = ingredient_lines.groupBy("ingredient", "report_period", "caseid").agg(
        F.count("*").alias("lines"),
        F.bool_or(F.col("role_cod") == PRIMARY_SUSPECT).alias("suspected"),
    )
    counts = cases.groupBy("ingredient", "report_period").agg(
        F.sum("lines").alias("drug_lines"),
        F.count("*").alias("cases"),
        F.count_if("suspected").alias("primary_suspect_cases"),
    )
    start_date = period_start(F.col("report_period"))
    return counts.filter(is_period(F.col("report_period"))).select(
        "ingredient",
        fiscal_year(start_date).alias("fiscal_year"),
        fiscal_quarter(start_date).alias("fiscal_quarter"),
        "drug_lines",
        "cases",
        "primary_suspect_cases",
    )


def compute_co_occurrence_lift(
    lines: DataFrame, ingredient: str = INGREDIENT
) -> DataFrame:
    """Compute each co-reported ingredient's ``lift``: its share of target reports over its share of all reports.

    Reports containing the target ingredient are flagged, which avoids generating all ingredient pairs.
    """
    ingredient_col = F.col("ingredient")
    ingredient_lines = lines.withColumn(
        "ingredient", F.explode_outer(ingredients_of(F.col("prod_ai")))
    )
    reports = ingredient_lines.groupBy("primaryid").agg(
        F.bool_or(contains_ingredient(ingredient)).alias("is_target"),
        F.collect_set(
            F.when(~contains_ignore_case(ingredient_col, ingredient), ingredient_col)
        ).alias("others"),
    )
    # Append a null ingredient to every report so the same aggregation also produces the totals.
    null_ingredient = F.lit(None).cast("string")
    exploded = reports.select(
        "is_target",
        F.explode(F.array_append("others", null_ingredient)).alias("ingredient"),
    )
    counts = materialize(
        exploded.groupBy(ingredient_col).agg(
            F.count_if("is_target").alias("shared_reports"),
            F.count("*").alias("all_reports"),
        )
    )
    target_share, overall_share = (
        F.try_divide(
            name, counts.filter(ingredient_col.isNull()).agg(F.sum(name)).scalar()
        )
        for name in counts.columns[1:]
    )
    co_occurrences = counts.filter(
        ingredient_col.isNotNull() & (F.col("shared_reports") > 0)
    )
    return co_occurrences.withColumn("lift", target_share / overall_share)


def build_case_sketches(lines: DataFrame) -> DataFrame:
    """Count lines and build a mergeable HLL ``sketch`` of cases per quarter and normalized, unsplit ``prod_ai``."""
    return (
        lines.withColumn("ingredient", normalize_text(F.col("prod_ai")))
        .filter(F.col("ingredient") != "")
        .groupBy("ingredient", "report_period")
        .agg(
            F.count("*").alias("drug_lines"),
            distinct_sketch(F.col("caseid")).alias("sketch"),
        )
    )


def merge_quarterly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge quarterly sketches into one per ingredient, counting each case once across quarters."""
    return sketches.groupBy("ingredient").agg(
        F.sum("drug_lines").alias("drug_lines"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_cases(sketches: DataFrame) -> DataFrame:
    """Replace ``sketch`` with its estimated distinct case count, ``approx_cases``."""
    return sketches.withColumn("approx_cases", distinct_estimate(F.col("sketch"))).drop(
        "sketch"
    )

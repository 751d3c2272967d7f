"""Tests that n-gram search agrees with brute-force term and pattern matching. All names are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.made_files import write_files
from tests.support import assert_same_rows, get_physical_plan, settings, write_tables
from wardline.operators import text_search
from wardline.operators.frames import inline_table
from wardline.operators.text_search import (
    RULES,
    generate_candidate_pairs,
    find_first_matching_rules,
    search_rows_by_terms,
    build_trigram_index,
)
from wardline.plans.adverse_events import drug_rule_classification
from wardline.sources.schemas import to_ddl


def create_names_df(spark, names):
    return inline_table(spark, [(name,) for name in names], "name string")


def generate_names(rng, count):
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(6, 14))) for _ in range(count)
    ]


def assert_matches_reference_first_match(spark, names, rules):
    compiled_rules = [
        (
            re.compile(
                "".join(
                    {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
                ),
                re.S,
            ),
            rule_no,
            label,
        )
        for rule_no, label, pattern in sorted(
            (rule_no, label, pattern) for rule_no, pattern, label in rules
        )
    ]
    first_matches = (
        next(
            ((name, *rule) for regex, *rule in compiled_rules if regex.fullmatch(name)),
            None,
        )
        for name in set(names)
    )
    rules_df = inline_table(
        spark,
        [*rules, (None, "%", "no number"), (0, None, "no pattern")],
        to_ddl(RULES),
    )
    matched_df = find_first_matching_rules(
        create_names_df(spark, [*names, None]), "name", rules_df
    )
    assert_same_rows(matched_df, filter(None, first_matches))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(matched_df)
    )


def test_finds_first_match_among_ten_thousand_ordered_rules(spark):
    rng = random.Random(0)
    names = generate_names(rng, 1500)
    templates = ["%{}{}%", "{}%{}%", "%{}_{}%", "%{}%{}", "{}{}"]
    stems = (
        name[rng.randrange(2) :]
        for name in rng.choices(names + generate_names(rng, 9000), k=10_000)
    )
    rules = [
        (i, rng.choice(templates).format(stem[:3], stem[rng.choice([3, 4]) :]), stem)
        for i, stem in enumerate(stems)
    ]
    assert_matches_reference_first_match(spark, names, rules)


@pytest.mark.parametrize("seed", [1, 2])
def test_edge_case_patterns_match_across_many_buckets(spark, monkeypatch, seed):
    monkeypatch.setattr(text_search, "TEXTS_PER_LANE", 5)
    rng = random.Random(seed)
    alphabet = [*"aaaB\n\r\\.*[$(?é😀 ", "\\E"]
    names = [
        "".join(rng.choices([*alphabet, *"%_"], k=rng.randrange(9))) for _ in range(600)
    ]
    patterns = (
        "".join(rng.choices([*alphabet, *"%%%%__"], k=rng.randint(3, 6)))
        for _ in range(700)
    )
    rules = [
        (rng.randrange(300), pattern, f"label {i}")
        for i, pattern in enumerate(patterns)
        if pattern.strip("%_")
    ]
    rules += [
        (50, "__", "two"),
        (90, "___%_%___", "seven or more"),
        (250, "%_____", "five or more"),
        (7, "", "empty"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_reference_first_match(spark, names, rules)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    rules_df = inline_table(
        spark,
        [(1, "%a" * 40 + "%b_", "never"), (2, "%a" * 40 + "%b", "always")],
        to_ddl(RULES),
    )
    assert (
        find_first_matching_rules(
            create_names_df(spark, ["a" * 20_000 + "b"]), "name", rules_df
        )
        .first()
        .label
        == "always"
    )


def test_candidate_pairs_use_rarest_ngram_of_each_pattern(spark):
    texts_df = spark.range(1000, 3000).select(
        F.format_string("common salt %d", "id").alias("text")
    )
    patterns_df = texts_df.select(
        F.format_string("%%%s%%", "text").alias("pattern"),
        F.col("text").alias("literal"),
    )
    assert generate_candidate_pairs(texts_df, patterns_df).count() == 2000


def test_trigram_index_search_matches_full_scan(spark):
    rng = random.Random(3)
    names = [
        "".join(rng.choices("aAb_%\n É😀", k=rng.randrange(10))) for _ in range(400)
    ]
    terms = ["".join(rng.choices("aB_%\n é😀", k=rng.randint(1, 5))) for _ in range(80)]
    names_df = create_names_df(spark, [*names, None])
    expected = [
        (name, term)
        for name in names
        for term in set(terms)
        if term.lower() in name.lower()
    ]
    assert_same_rows(
        search_rows_by_terms(
            names_df, "name", build_trigram_index(names_df, "name"), terms
        ),
        expected,
    )


def test_csv_rules_classify_any_text_column(spark, tmp_path):
    reports = [
        (" Tramadol HCL", "TRAMADOL"),
        ("tramadol hcl", " "),
        ("TRAMODOL", None),
        ("aspirin", "A"),
        ("", "B"),
    ]
    codes = [
        {"long_description": text} for text in ("Poisoning by tramadol", "Other", None)
    ]
    data_dir = write_tables(
        tmp_path,
        drug_reports=[
            {"drugname": name, "prod_ai": ingredient} for name, ingredient in reports
        ],
        icd_codes=codes,
    )
    rules_dir = write_files(
        tmp_path / "rules",
        {"a.csv": "Label,Rule No,Pattern\nopioid,10,%TRAM_DOL%\nsalt,9,%hcl\n"},
    )
    assert_same_rows(
        drug_rule_classification(spark, data_dir, rules=rules_dir),
        [
            ("tramadol hcl", 2, 1, 9, "salt"),
            ("tramodol", 1, 1, 10, "opioid"),
            ("aspirin", 1, 0, None, None),
        ],
    )
    options = {
        "table": f"{data_dir}/icd_codes.parquet",
        "text_column": "long_description",
        "label_column": None,
    }
    assert_same_rows(
        drug_rule_classification(spark, "unused", rules=rules_dir, **options),
        [("poisoning by tramadol", 1, 1, 10, "opioid"), ("other", 1, 1, None, None)],
    )

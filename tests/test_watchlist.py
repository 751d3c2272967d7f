"""Tests for exact distinct counts over ranges of stored ID sets and for data skipping in the indexed store."""

import random
from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, write_tables
from wardline.clinical.adverse_events import contains_ingredient
from wardline.clinical.watchlist import IndexedDrugLines
from wardline.operators.frames import inline_table
from wardline.operators.id_sets import first_appearances, build_id_sets, range_totals
from wardline.plans.adverse_events import adverse_event_watchlist
from wardline.plans.adverse_events_sql import ADVERSE_EVENT_WATCHLIST
from wardline.scratch import materialize
from wardline.sources.store import Store
from wardline.sources.tables import read_table

EDGE_IDS = [
    -(2**63),
    1 - 2**63,
    -32769,
    -32768,
    -32767,
    -1,
    0,
    1,
    32767,
    32768,
    32769,
    2**63 - 1,
    None,
]


def test_range_counts_are_exact_for_dense_sparse_negative_and_extreme_ids(spark):
    rng = random.Random(0)
    pools = {
        "dense": range(-9000, 9000),
        "sparse": EDGE_IDS + [rng.getrandbits(64) - 2**63 for _ in range(40)],
    }
    sizes = {"dense": [9000, 30, 0, 9000, 500, 0], "sparse": [0, 30, 30, 0, 200, 5]}
    samples = {
        (name, step): rng.choices(pools[name], k=size)
        for name in pools
        for step, size in enumerate(sizes[name])
    }
    df = inline_table(
        spark,
        [(*key, id_) for key in samples for id_ in samples[key]],
        "name string, step int, id bigint",
    )
    id_sets_df = materialize(build_id_sets(df, ["name", "step"], "id"))
    assert id_sets_df.filter("bitmap IS NOT NULL").count() == 4

    groups_df = inline_table(
        spark, [("dense",), ("sparse",), ("absent",)], "name string"
    )
    expected = [
        (
            name,
            first,
            last,
            len(
                {
                    id_
                    for step in range(first, last + 1)
                    for id_ in samples.get((name, step), ())
                }
                - {None}
            ),
        )
        for name in (*pools, "absent")
        for first, last in combinations_with_replacement(range(6), 2)
    ]
    assert_same_rows(
        range_totals(groups_df, 6, ids=first_appearances(id_sets_df, ["name"])),
        expected,
    )


def test_quarters_load_out_of_order_and_queries_skip_files(
    spark, sample_data, tmp_path
):
    lines_df = read_table(spark, sample_data, "drug_reports")
    store = Store(spark, tmp_path)
    indexed_lines = IndexedDrugLines(store)
    for batch_df in (
        lines_df.filter(F.col("report_period") >= "2020Q2"),
        lines_df,
        lines_df,
    ):
        indexed_lines.add(batch_df)
    assert [
        len(list(tmp_path.glob(f"{commit.number:06d}*/lines/quarter=*")))
        for commit in store.commits()
    ] == [3, 5]

    matched_df = indexed_lines.lines(
        indexed_lines.search([rare_term := "Mindavole Sodium"])
    )
    assert_same_rows(
        matched_df.drop("term"), lines_df.filter(contains_ingredient(rare_term))
    )
    files = list(tmp_path.glob("*/lines/*/*.parquet"))
    assert (
        0 < sum("/lines/" in path for path in matched_df.inputFiles()) < len(files) / 2
    )

    for file in files:
        file.write_text("deliberately unreadable")
    counts_df = adverse_event_watchlist(
        spark, "unused", store=store.path, load=False, extract_terms=[]
    )
    assert_matches_sql(counts_df, ADVERSE_EVENT_WATCHLIST, sample_data)


def test_corrected_quarter_overwrites_stored_quarter(spark, tmp_path):
    def run_watchlist(subdir, lines, **options):
        rows = [
            {"report_period": period, "caseid": case_id, "prod_ai": name}
            for period, case_id, name in lines
        ]
        data_dir = write_tables(tmp_path / subdir, drug_reports=rows)
        term_options = {"terms": ["x"], "extract_terms": ["x"]}
        return adverse_event_watchlist(
            spark, data_dir, store=f"{tmp_path}/store", **term_options, **options
        )

    valid_lines = [
        ("2020Q1", 1, "X"),
        ("2020Q3", 1, "X"),
        ("2020Q3", 3, "X"),
        ("2020Q4", 4, "X"),
    ]
    run_watchlist("first", [*valid_lines, ("2020Q2", 9, "wrong X")])
    corrected_lines = [
        ("2020Q2", 2, "X"),
        ("2020Q2", 2, "X"),
        ("2020Q2", 2, "ax"),
        ("2020Q2", 5, None),
    ]
    assert_same_rows(
        run_watchlist(
            "second",
            corrected_lines,
            first_period="2020Q2",
            last_period="2020Q3",
            output=f"{tmp_path}/out",
        ).drop("term"),
        [
            ("2020Q2", "2020Q2", 3, 2, 1, 1),
            ("2020Q2", "2020Q3", 5, 2, 3, 2),
            ("2020Q3", "2020Q3", 2, 1, 2, 1),
        ],
    )
    assert sorted(
        row.caseid for row in Store(spark, tmp_path / "out").latest("lines").collect()
    ) == [1, 2, 2, 2, 3]

"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows, run_sql
from wardline import cli
from wardline.sources.store import Store


def test_option_types_are_inferred_from_job_signature():
    options = [
        "--factors",
        '{"oxycodone": 1.5}',
        "--keep-unknown-units",
        "--first",
        "first.csv",
    ]
    args = cli.build_parser().parse_args(["rx_clean_feeds", "data", *options])
    assert (args.factors, args.keep_unknown_units, args.first) == (
        {"oxycodone": 1.5},
        True,
        "first.csv",
    )
    args = cli.build_parser().parse_args(
        ["elastic_net_cross_validation", "data", "--strengths", "1", "0.5"]
    )
    assert (args.strengths, args.folds) == ([1.0, 0.5], 5)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_passes_options_to_job(spark, awkward_data, tmp_path, capsys):
    cli.main(
        [
            "ptsd_eligible_patients",
            awkward_data,
            "--codes",
            "001",
            "--min-age",
            "40",
            "--output",
            str(tmp_path),
        ]
    )
    expected = run_sql(
        "SELECT DISTINCT patient_id FROM diagnoses WHERE icd_code = '001' AND age >= 40",
        awkward_data,
    )
    assert_same_rows(
        Store(spark, tmp_path).latest("eligible_patients").select("patient_id"),
        expected,
    )
    assert "youngest_age" in capsys.readouterr().out


def test_writes_result_to_store_and_csv(spark, awkward_data, tmp_path):
    cli.main(
        [
            "highest_bmi_patients",
            awkward_data,
            "--count",
            "3",
            "--output",
            f"{tmp_path}/out",
            "--csv",
            f"{tmp_path}/csv",
        ]
    )
    assert Store(spark, tmp_path / "out").latest("result").count() == 3
    assert spark.read.csv(f"{tmp_path}/csv", header=True).count() == 3

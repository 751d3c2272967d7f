"""Every job with a reference SQL query returns the same columns, types and rows as that query."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql
from wardline.cli import discover_jobs
from wardline.session import run_concurrently


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            statements[name] = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


STATEMENTS = _collect_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_data, awkward_data, empty_data, name):
    def assert_job_matches_sql(data_dir: str) -> None:
        try:
            assert_matches_sql(
                discover_jobs()[name](spark, data_dir), STATEMENTS[name], data_dir
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, assert_job_matches_sql, [sample_data, awkward_data, empty_data]
    )

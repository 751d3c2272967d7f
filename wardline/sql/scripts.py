"""Run Spark SQL scripts against the library's tables.

Statements are passed to Spark unchanged, except that ``CREATE [OR REPLACE] TABLE name AS query`` (CTAS) writes
its result to the run's output instead of the warehouse. Later statements can query it by name, and the next run's
result supersedes it.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wardline.filesystem import StoragePath
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Commit
from wardline.sources.tables import read_source, read_table, resolve_table_path

_COMMENT = r"--[^\n]*+|/\*.*?\*/"
_QUOTED = (
    r"""\b[rR](?:'[^']*+'|"[^"]*+")|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
)
_STATEMENT = re.compile(
    rf"(?:\s|{_COMMENT})*+((?:{_COMMENT}|{_QUOTED}|[^;])*+)(?:;|\Z)", re.DOTALL
)
_CTAS_STATEMENT = re.compile(
    r"CREATE\s+(?:OR\s+REPLACE\s+)?TABLE\s+([a-z]\w*)\s+AS\b(.*)",
    re.DOTALL | re.IGNORECASE,
)


def register_tables(
    spark: SparkSession,
    data_dir: str,
    sources: Mapping[str, str] | None = None,
    names: Collection[str] = tuple(TABLE_SCHEMAS),
) -> None:
    """Register temp views for the declared ``names`` found in ``data_dir`` and for all ``sources``, declared or not."""
    table_paths = {
        name: path
        for name in names
        if StoragePath(
            spark, path := resolve_table_path(spark, data_dir, name)
        ).exists()
    }
    for name, source in (table_paths | dict(sources or {})).items():
        df = (
            read_table(spark, data_dir, name, source)
            if name in TABLE_SCHEMAS
            else read_source(spark, source)
        )
        df.createOrReplaceTempView(name)


def find_referenced_tables(script: str) -> list[str]:
    """Return the declared tables a script may reference. Registering only these avoids parsing unused CSV files."""
    return [
        name
        for name in TABLE_SCHEMAS
        if re.search(rf"\b{name}\b", script, re.IGNORECASE)
    ]


def split_statements(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons inside quotes and comments."""
    return [statement.strip() for statement in _STATEMENT.findall(script) if statement]


def run_script(
    spark: SparkSession,
    script: str,
    commit: Commit,
    parameters: Mapping[str, object] | None = None,
) -> list[str]:
    """Run the statements in order and return the names of the tables written to the commit.

    A CTAS result is written under its table name unless a later statement replaces it. Replaced tables and all other
    results are named ``result_<statement number>``. ``parameters`` binds named parameter markers such as ``:cutoff``.
    """
    statements = list(map(_parse_ctas, split_statements(script)))
    output_tables = []
    for number, (name, query) in enumerate(statements, start=1):
        is_final = name and name not in dict(statements[number:])
        try:
            if (result_df := spark.sql(query, dict(parameters or {}))).columns:
                output_tables.append(name if is_final else f"result_{number}")
                commit.write(output_tables[-1], result_df).createOrReplaceTempView(
                    name or output_tables[-1]
                )
        except PySparkException as error:
            error.add_note(f"in statement {number} of the script")
            raise
    return output_tables


def _parse_ctas(statement: str) -> tuple[str | None, str]:
    match = _CTAS_STATEMENT.fullmatch(statement)
    return (match[1].lower(), match[2]) if match else (None, statement)

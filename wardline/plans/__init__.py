"""Batch jobs, one module per subject area.

Every job takes a SparkSession and the directory containing the input tables, and returns its result as a DataFrame.
Jobs with an ``output`` parameter also commit their results and reports there (see ``sources.store``), or to
shared scratch space if it is not given. A companion ``<module>_sql`` module provides a reference implementation
in DuckDB SQL, and the tests check that both produce the same results.
"""

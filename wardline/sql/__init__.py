"""Spark SQL interface to the tables and clinical measures, for analysts who use SQL rather than Python."""

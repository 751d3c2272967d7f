"""Readers and writers for tables with declared schemas, incoming files, and atomically committed outputs."""

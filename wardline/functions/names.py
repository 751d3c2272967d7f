"""Helpers for quoting SQL identifiers and sanitizing column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headers that dataframe libraries produce when they write the row index to a CSV file.
INDEX_HEADERS = ("", "Unnamed: 0")

_UNSAFE_CHARS_PATTERN = "[^a-z0-9]+"


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_table_identifier(name: str) -> str:
    """Quote a ``table`` or ``database.table`` name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def safe_name(header: str) -> str:
    """Convert a header to snake case, e.g. ``Height (cm)`` to ``height_cm``."""
    return re.sub(_UNSAFE_CHARS_PATTERN, "_", header.lower()).strip("_")


def safe_name_of(header: Column) -> Column:
    """Apply the ``safe_name`` conversion to a column of headers."""
    return F.btrim(
        F.regexp_replace(F.lower(header), _UNSAFE_CHARS_PATTERN, "_"), F.lit("_")
    )


def sanitize_headers(headers: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Sanitize each header, adding a numeric suffix if it collides with an earlier name or one in ``taken``."""
    used = {name.lower() for name in taken}
    names = []
    for header in headers:
        name = stem = safe_name(header) or "column"
        suffix = 1
        while name in used:
            suffix += 1
            name = f"{stem}_{suffix}"
        used.add(name)
        names.append(name)
    return names

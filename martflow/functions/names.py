"""Quoting for column names from file headers or configuration, which may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name. Dots are not treated as nested field access."""
    return col(quote_identifier(name))

"""Text expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(text: Column | str) -> Column:
    """Trim spaces, lowercase ASCII letters and convert empty strings to null.

    Non-ASCII letters keep their case, so the result does not depend on the locale or Unicode version.
    """
    lowercased = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(lowercased, F.lit(""))


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_strings(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(map(sql_string, values))

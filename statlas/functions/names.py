"""Helpers for escaping Spark SQL identifiers and literals and sanitizing column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so dots, spaces and special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format `text` as a SQL string literal. Braces are also escaped to prevent `${name}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def double_literal(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"{float(value)!r}D"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def make_unique_column_names(
    labels: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each label to a unique, sanitized column name.

    Spark resolves names case-insensitively, so labels that differ only in case or punctuation get a numeric
    suffix: `A.B` and `a.b` become `A_B` and `a_b_2`.
    """
    used_names = {name.lower() for name in reserved}
    name_by_label = {}
    for label in labels:
        base_name = re.sub(r"\W", "_", label, flags=re.ASCII)
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        name_by_label[label] = name
    return name_by_label

"""Split validated rows into accepted and rejected DataFrames."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """Accepted and rejected rows, which together account for every input row."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def by_reason(cls, validated_df: DataFrame) -> ValidationResult:
        """Split on the `reason` column, which is null for valid rows and is kept only on rejected rows."""
        has_reason = F.col("reason").isNotNull()
        return cls(
            validated_df.filter(~has_reason).drop("reason"),
            validated_df.filter(has_reason),
        )

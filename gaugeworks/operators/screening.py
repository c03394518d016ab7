"""Row-level validation that splits valid rows from rejected rows and records rejection reasons."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

# Maps each rejection reason to the condition that a valid row must satisfy.
Checks = Mapping[str, Column]


def required(*columns: str) -> dict[str, Column]:
    """Build a not-null check for each of the given columns."""
    return {f"no_{name}": col(name).isNotNull() for name in columns}


def passes(checks: Checks) -> Column:
    return reduce(operator.and_, checks.values())


def first_failure_reason(checks: Checks) -> Column:
    """Return the rejection reason of the first failed check, or null if all checks pass."""
    return coalesce(
        *(when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def filter_valid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    return df.filter(passes(checks))


def filter_rejected_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows ``filter_valid_rows`` drops, with the first failed check as ``reason``."""
    return df.withColumn("reason", first_failure_reason(checks)).filter(
        "reason IS NOT NULL"
    )

"""Row-level validation that separates valid rows from rows to quarantine."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one, and rejected rows have a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst inlines a projected column's expression into every predicate it pushes down. Predicates
    on generator output cannot be pushed down, so the columns are emitted by a single-element generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def validate_rows(
    df: DataFrame, reject_rules: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, using the first matching rule's name as the ``reason``."""
    is_valid = reduce(
        operator.and_, (~rule.eqNullSafe(True) for rule in reject_rules.values())
    )
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_valid).withColumn(
            "reason", first_matching_condition(reject_rules)
        ),
    )

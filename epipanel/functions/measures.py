"""Outcome formulas for history rows, and the dashboard's measures as aggregate expressions.

Every measure is computed from a ratio of sums, so it is valid at any grouping level::

    history.groupBy("date", "country_group").agg(*growth_measures(), *positivity_measures())

Counts are cumulative: group by date, or use the snapshot, to avoid summing across dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.functions.numbers import (
    nth_root,
    positive_or_null,
    strict_greatest,
    strict_least,
)

# Dashboard periods mapped to their lag in history rows.
PERIODS = {"day": 1, "week": 7}
GROWTH_METRICS = ("active", "confirmed", "deaths", "recovered")


def probably_recovered(
    confirmed: Column, lagged_confirmed: Column, recovered: Column, deaths: Column
) -> Column:
    """Estimate unreported recoveries: cases in ``lagged_confirmed`` that still have no reported outcome."""
    return strict_greatest(
        strict_least(lagged_confirmed, confirmed) - recovered - deaths, F.lit(0)
    )


def active_cases(confirmed: Column, *outcomes: Column) -> Column:
    """Return confirmed cases minus all outcomes. Negative if a provider over-reports outcomes."""
    return confirmed - sum(outcomes[1:], outcomes[0])


def per_100k(count: Column, population: Column) -> Column:
    """Return the count per 100,000 people; null unless the population is positive."""
    return count.cast("double") * 100_000 / positive_or_null(population)


def growth_rate(current: Column, previous: Column, days: int) -> Column:
    """Return the compound daily growth rate; 0 for a zero baseline, null if the root is undefined."""
    ratio = F.coalesce(F.try_divide(current, previous), F.lit(1.0))
    return (ratio if days == 1 else nth_root(ratio, days)) - 1


def doubling_days(current: Column, previous: Column, days: int) -> Column:
    """Return the doubling time in days at the current growth rate; null unless the count increased."""
    return F.when(
        current > previous,
        F.try_divide(days * F.log(F.lit(2.0)), F.log(F.try_divide(current, previous))),
    )


def aggregate_growth_rate(metric: str, lag: int) -> Column:
    """Return an aggregate for a group's daily growth in ``metric`` over the last ``lag`` history rows."""
    return growth_rate(F.sum(metric), F.sum(f"lag_{lag}_{metric}"), lag)


def aggregate_positivity_rate(
    lag: int | None = None, where: Column | None = None
) -> Column:
    """Return an aggregate for cases per test, overall or over the last ``lag`` rows; null without tests."""

    def sum_metric(metric: str) -> Column:
        value = (
            F.col(metric)
            if lag is None
            else F.col(metric) - F.col(f"lag_{lag}_{metric}")
        )
        return F.sum(value if where is None else F.when(where, value))

    return F.try_divide(sum_metric("confirmed"), sum_metric("tested"))


def growth_measures() -> list[Column]:
    """Return the eight growth measures, named ``growth_<period>_<metric>``."""
    return [
        aggregate_growth_rate(metric, lag).alias(f"growth_{period}_{metric}")
        for period, lag in PERIODS.items()
        for metric in GROWTH_METRICS
    ]


def positivity_measures() -> list[Column]:
    """Return the three test positivity rates, named ``positivity_<period>``."""
    return [
        aggregate_positivity_rate(lag).alias(f"positivity_{period}")
        for period, lag in {"total": None, **PERIODS}.items()
    ]

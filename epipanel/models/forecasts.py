"""Forecast next week's new cases with a model trained on all locations and evaluated on the last week.

An example is one location at one forecast origin. Its features use only counts up to the origin.
The latest origin, a week before the last day, is held out. The model trains on earlier origins at
weekly intervals, whose labels are all known by the held-out origin.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.numbers import clip_lower
from epipanel.models.linear import (
    commit_with_metrics,
    fit_linear,
    mean_absolute_log_error,
)
from epipanel.operators.packed import day_index, increase_over_span
from epipanel.plans.cases import LOCATION
from epipanel.plans.pipeline import confirmed_series
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store

# The features look back four weeks, plus two days to fill in missing values.
LOOKBACK_DAYS = 30

# A surge is a week with at least SURGE_MIN_CASES new cases and over SURGE_FACTOR times the previous week's.
SURGE_MIN_CASES = 20
SURGE_FACTOR = 1.25

TRENDS = ("trend_1", "trend_2", "trend_3", "recent_trend", "stalled")
FEATURES = (
    "level",
    "noise",
    "pending",
    "has_pending",
    "reversal",
    "trust",
    *TRENDS,
    *(f"trusted_{name}" for name in TRENDS),
)


def build_weekly_examples(series: DataFrame) -> DataFrame:
    """Build one example per location and forecast origin.

    Each row has a ``held_out`` flag, the new cases in the week before (``last_week``) and after
    (``actual``) the origin, and the features.

    Features are on a log scale. ``level`` is last week's cases with missing values filled in, plus the
    cases still ``pending`` because the origin's count was underreported. Trends are week-over-week
    changes, also included weighted by ``trust``, which increases with the case count.
    """
    origin = F.col("origin")
    latest_origin = F.date_sub(F.try_element_at("days", F.lit(-1)), 7)
    earliest_origin = F.least(
        F.date_add(F.get("days", 0), LOOKBACK_DAYS), latest_origin
    )
    origins = series.withColumn(
        "origin",
        F.explode(
            F.sequence(latest_origin, earliest_origin, F.expr("INTERVAL -7 DAYS"))
        ),
    )

    def lagged_count(lag: int) -> Column:
        return F.get("counts", F.col("slot") - lag)

    def filled_count(lag: int) -> Column:
        return F.greatest(*(lagged_count(lag + offset) for offset in range(3)))

    def clipped_increase(later: Column, earlier: Column) -> Column:
        return F.greatest(later - earlier, F.lit(0))

    weekly_counts = origins.withColumn("slot", day_index(F.col("days"), origin)).select(
        *LOCATION,
        (origin == latest_origin).alias("held_out"),
        increase_over_span(origin, 7).alias("last_week"),
        increase_over_span(F.date_add(origin, 7), 7).alias("actual"),
        *(
            clipped_increase(filled_count(7 * week), filled_count(7 * week + 7)).alias(
                f"week_{week}"
            )
            for week in range(4)
        ),
        *(
            clipped_increase(filled_count(7 * week), filled_count(7 * week + 3)).alias(
                f"closing_days_{week}"
            )
            for week in range(2)
        ),
        clipped_increase(filled_count(0), lagged_count(0)).alias("shortfall"),
        lagged_count(0).eqNullSafe(lagged_count(1)).cast("double").alias("stalled"),
    )

    def log_ratio(later: Column | str, earlier: Column | str) -> Column:
        return F.log1p(later) - F.log1p(earlier)

    def trend(later: str, earlier: str) -> Column:
        return F.least(F.greatest(log_ratio(later, earlier), F.lit(-1.0)), F.lit(1.0))

    baseline = F.when(F.col("week_0") > 0, F.col("week_0")).otherwise(F.col("week_1"))
    expected = baseline + F.col("shortfall")
    features = {
        "level": F.log1p(expected),
        "noise": log_ratio("last_week", expected),
        "pending": log_ratio(expected, baseline),
        "has_pending": (F.col("shortfall") > 0).cast("double"),
        "reversal": log_ratio("week_1", baseline),
        "trust": 1 - 1 / F.sqrt(1 + baseline / SURGE_MIN_CASES),
        **{
            f"trend_{week}": trend(f"week_{week - 1}", f"week_{week}")
            for week in (1, 2, 3)
        },
        "recent_trend": trend("closing_days_0", "closing_days_1"),
    }
    weighted_trends = {
        f"trusted_{name}": F.col("trust") * F.col(name) for name in TRENDS
    }
    examples = weekly_counts.withColumns(features).withColumns(weighted_trends)
    return examples.select(*LOCATION, "held_out", "last_week", "actual", *FEATURES)


def forecast_weekly_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each location's predicted and actual new cases for the held-out last week.

    The committed version's notes record the errors of the model and of a naive baseline that repeats
    the previous week.
    """
    train_df, test_df = _train_test_split(spark, data_dir)
    model = fit_linear(train_df, FEATURES, F.log1p("actual") - F.col("level"))
    predicted = clip_lower(F.expm1(F.col("level") + model.score())).alias("predicted")

    draft = Store(spark, output_dir).begin()
    forecasts = draft.replace(
        "forecasts", test_df.select(*LOCATION, "last_week", "actual", predicted)
    )
    metrics = forecasts.agg(
        mean_absolute_log_error(F.col("predicted"), F.col("actual")).alias(
            "model_error"
        ),
        mean_absolute_log_error(F.col("last_week"), F.col("actual")).alias(
            "baseline_error"
        ),
    )
    return commit_with_metrics(draft, metrics.first().asDict(), model).read("forecasts")


def predict_surge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each location's surge probability and actual outcome for the held-out last week.

    The committed version's notes record the area under the ROC curve.
    """
    train_df, test_df = _train_test_split(spark, data_dir)
    is_surge = (F.col("actual") >= SURGE_MIN_CASES) & (
        F.col("actual") > SURGE_FACTOR * F.col("last_week")
    )
    model = fit_linear(train_df, FEATURES, is_surge, "binomial")
    probability = (1 / (1 + F.exp(-model.score()))).alias("probability")

    draft = Store(spark, output_dir).begin()
    warnings = draft.replace(
        "surge_warnings",
        test_df.select(*LOCATION, is_surge.alias("surged"), probability),
    )
    labelled_df = warnings.withColumn("label", F.col("surged").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return commit_with_metrics(draft, {"area_under_roc": auc}, model).read(
        "surge_warnings"
    )


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    examples = stage(
        build_weekly_examples(confirmed_series(Inputs(spark, data_dir))), "examples"
    )
    return examples.filter(~F.col("held_out")), examples.filter("held_out")

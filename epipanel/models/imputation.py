"""Impute missing current test counts with a model trained on the locations that report them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.numbers import clip_lower
from epipanel.models.linear import (
    LinearModel,
    commit_with_metrics,
    fit_linear,
    mean_absolute_log_error,
)
from epipanel.plans.pipeline import Pipeline
from epipanel.session import run_concurrently
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store

PREDICTORS = ("population", "confirmed", "recovered", "deaths")
FOLDS = 5

# The logarithm of a count that still fits in 64 bits. Capping at it keeps extreme extrapolations finite.
MAX_LOG_TESTS = 43.0


def impute_tests(snapshot: DataFrame) -> tuple[DataFrame, LinearModel]:
    """Predict ``tested_reported`` for snapshot rows with a positive population, using log-log regression.

    Locations with the same ``iso3`` code share a label, so folds are grouped by code to avoid leakage.
    Labelled rows get out-of-fold predictions. Other rows are scored by the model trained on all
    labelled rows, which is also returned.
    """
    features = {f"log_{name}": F.log1p(clip_lower(F.col(name))) for name in PREDICTORS}
    is_labelled = F.col("labelled")
    fold = F.col("fold")
    features_df = snapshot.filter(F.col("population") > 0).withColumns(
        {
            **features,
            "labelled": F.col("tested_reported") > 0,
            "fold": F.pmod(F.xxhash64("iso3"), F.lit(FOLDS)),
        }
    )
    examples = stage(
        features_df.select("lu_id", "tested_reported", is_labelled, fold, *features),
        "tests",
    )

    def fit(train_filter: Column) -> LinearModel:
        return fit_linear(
            examples.filter(train_filter), list(features), F.log1p("tested_reported")
        )

    train_filters = [
        is_labelled,
        *(is_labelled & (fold != fold_id) for fold_id in range(FOLDS)),
    ]
    full_model, *fold_models = run_concurrently(
        snapshot.sparkSession,
        *(partial(fit, train_filter) for train_filter in train_filters),
    )
    out_of_fold_scores = [
        F.when(is_labelled & (fold == fold_id), model.score())
        for fold_id, model in enumerate(fold_models)
    ]
    score = F.least(
        F.coalesce(*out_of_fold_scores, full_model.score()), F.lit(MAX_LOG_TESTS)
    )
    predicted = clip_lower(F.expm1(score)).alias("predicted_tests")
    return (
        examples.select("lu_id", "tested_reported", is_labelled, predicted),
        full_model,
    )


def impute_unreported_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each current location's test count from its population and case counts.

    The committed version's notes record the held-out error and the error of a baseline that always
    predicts the median.
    """
    predictions, model = impute_tests(
        Pipeline.from_folder(spark, data_dir).snapshot("iso3", "population")
    )
    draft = Store(spark, output_dir).begin()
    labelled_df = draft.replace("imputed_tests", predictions).filter("labelled")
    median = labelled_df.agg(F.percentile_approx("tested_reported", 0.5)).scalar()
    metrics = labelled_df.withColumn("median", median).agg(
        mean_absolute_log_error(
            F.col("predicted_tests"), F.col("tested_reported")
        ).alias("model_error"),
        mean_absolute_log_error(F.col("median"), F.col("tested_reported")).alias(
            "baseline_error"
        ),
    )
    return commit_with_metrics(draft, metrics.first().asDict(), model).read(
        "imputed_tests"
    )

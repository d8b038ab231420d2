"""Streaming jobs for the testing feed: daily totals, test estimates and lateness monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import parse_iso_day, utc_date
from epipanel.plans.feed import (
    CODE_DAY_KEY,
    TEST_COLUMNS,
    bucketed_estimates,
    daily_totals,
    validate_feed,
)
from epipanel.plans.pipeline import Pipeline
from epipanel.session import run_concurrently, get_shuffle_partitions
from epipanel.sources.inputs import BATCH_BYTES, read_stream
from epipanel.sources.scratch import stage, workspace
from epipanel.sources.store import Draft, Store
from epipanel.streaming.sinks import write_stream_to_store

TOTALS_SCHEMA = "iso_code string, date date, tested_reported double, feed_rows bigint, last_fetched_at timestamp"
ESTIMATES_SCHEMA = ", ".join(
    ["lu_id bigint", "date date", *(f"{name} bigint" for name in TEST_COLUMNS)]
)

MONITOR_WINDOW = "6 hours"

# A row is expected to arrive no later than the day after its report date.
USUAL_DELAY_DAYS = 1


def maintain_daily_totals(feed_df: DataFrame, store: Store) -> DataFrame:
    """Update ``daily_totals`` and ``daily_totals_quarantine`` from the feed stream and return the totals."""

    def aggregate_totals(totals_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("tested_reported", "feed_rows"))
        return totals_df.groupBy(*CODE_DAY_KEY).agg(
            *sums, F.max("last_fetched_at").alias("last_fetched_at")
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df, invalid_df = validate_feed(batch_df)
        totals_df = daily_totals(valid_df, F.max("fetched_at").alias("last_fetched_at"))
        with workspace(store.spark, "batch") as materialize:
            run_concurrently(
                store.spark,
                lambda: draft.merge(
                    "daily_totals",
                    materialize(totals_df),
                    CODE_DAY_KEY,
                    aggregate_totals,
                ),
                lambda: draft.append("daily_totals_quarantine", invalid_df),
            )

    write_stream_to_store(store, "daily_totals", feed_df, process_batch)
    return store.read("daily_totals", if_absent=TOTALS_SCHEMA)


def maintain_test_estimates(
    feed_df: DataFrame, pipeline: Pipeline, store: Store
) -> DataFrame:
    """Update ``test_estimates`` from the feed stream and return the table.

    ``pipeline`` provides the locations. A single row can change estimates anywhere in its ISO code's series, so
    each micro-batch is added to the stored totals and the estimates for the affected codes are recomputed.
    """
    location_codes_df = stage(pipeline.locations().select("lu_id", "iso3"), "codes")
    num_buckets = max(get_shuffle_partitions(store.spark), pipeline.cases_width)

    def aggregate_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*CODE_DAY_KEY).agg(
            F.sum("tested_reported").alias("tested_reported")
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with workspace(store.spark, "batch") as materialize:
            batch_totals_df = materialize(daily_totals(batch_df).drop("feed_rows"))
            batch_codes_df = batch_totals_df.select(
                F.col("iso_code").alias("iso3")
            ).distinct()
            affected_df, totals_df = run_concurrently(
                store.spark,
                lambda: materialize(
                    pipeline.keys.iso3.join(
                        location_codes_df, batch_codes_df, ["lu_id"], "left_semi"
                    )
                ),
                lambda: draft.merge(
                    "code_totals",
                    batch_totals_df,
                    ["iso_code"],
                    aggregate_totals,
                    num_buckets,
                    CODE_DAY_KEY,
                ),
            )
            table = draft.tables.get("test_estimates")
            estimates_df = bucketed_estimates(
                affected_df,
                totals_df,
                pipeline.keys,
                table.buckets if table else num_buckets,
            )
            if table:
                draft.replace_keys(
                    "test_estimates", affected_df.select("lu_id"), estimates_df
                )
            else:
                draft.replace("test_estimates", estimates_df, ["lu_id"], num_buckets)

    write_stream_to_store(
        store, "test_estimates", validate_feed(feed_df).accepted, process_batch
    )
    return store.read("test_estimates", if_absent=ESTIMATES_SCHEMA)


def maintain_feed_lateness(feed_df: DataFrame, store: Store) -> DataFrame:
    """Update ``feed_lateness`` from the feed stream and return the table."""
    report_date = F.when(F.isnotnull("iso_code"), parse_iso_day(F.col("report_date")))
    delay_days = F.datediff(utc_date(F.col("fetched_at")), report_date).cast("long")
    delays_df = feed_df.select("fetched_at", delay_days.alias("delay"))
    windowed_df = delays_df.groupBy(
        F.window("fetched_at", MONITOR_WINDOW)["start"].alias("window_start")
    ).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(F.isnull("delay")).alias("unusable_rows"),
        F.count_if(F.col("delay") > USUAL_DELAY_DAYS).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )

    def process_batch(draft: Draft, all_windows_df: DataFrame) -> None:
        draft.replace("feed_lateness", all_windows_df.hint("rebalance"))

    # Complete mode is safe here: state grows by only four rows per day, regardless of feed volume.
    write_stream_to_store(
        store, "feed_lateness", windowed_df, process_batch, "complete"
    )
    return store.read("feed_lateness", if_absent=windowed_df.schema)


def stream_feed_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update test totals per ISO code and day, including arbitrarily late rows."""
    return maintain_daily_totals(
        read_stream(spark, data_dir, "testing_feed", batch_bytes),
        Store(spark, output_dir),
    )


def stream_test_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each location's test estimates as new reports arrive."""
    feed_df = read_stream(spark, data_dir, "testing_feed", batch_bytes)
    return maintain_test_estimates(
        feed_df, Pipeline.from_folder(spark, data_dir), Store(spark, output_dir)
    )


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Monitor feed volume, invalid rows and reporting delay in six-hour tumbling windows.

    A row is late if it was fetched more than one day after its report date.
    """
    return maintain_feed_lateness(
        read_stream(spark, data_dir, "testing_feed", batch_bytes),
        Store(spark, output_dir),
    )

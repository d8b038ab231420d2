"""Streaming jobs for provider revisions, which can arrive late, out of order and more than once.

Revisions are deduplicated against a stored table of those already processed. A streaming
``dropDuplicates`` would send every copy of a revision to one task, whereas a per-batch ``distinct``
removes duplicates before the shuffle. The table is committed atomically with the results.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.jobs.incremental import (
    HISTORY_STREAM,
    apply_history_revisions,
    initialize_history,
)
from epipanel.jobs.merges import quarantine_revisions
from epipanel.operators.joins import skew_aware_join
from epipanel.operators.screening import first_matching_condition
from epipanel.operators.spans import merge_close_spans
from epipanel.plans.cases import CELL_KEY, LOCATION
from epipanel.plans.pipeline import province_series
from epipanel.plans.revisions import (
    pick_starting_value,
    validate_cell_revisions,
    latest_cell_revisions,
)
from epipanel.session import run_concurrently
from epipanel.sources.inputs import BATCH_BYTES, Inputs, read_stream
from epipanel.sources.scratch import stage, workspace
from epipanel.sources.store import Draft, Store
from epipanel.streaming.sinks import write_stream_to_store

SESSION_GAP = dt.timedelta(minutes=30)

# A large change is at least LARGE_CHANGE_CASES and more than 1 / LARGE_CHANGE_ONE_IN of the published value.
LARGE_CHANGE_CASES = 10
LARGE_CHANGE_ONE_IN = 10

CELL_SCHEMA = "metric string, country_region string, province_state string, date date"
REVISED_CELLS_SCHEMA = f"{CELL_SCHEMA}, cumulative bigint, revision_id bigint, issued_at timestamp, revisions bigint"
ALERTS_SCHEMA = (
    f"revision_id bigint, alert string, {CELL_SCHEMA}, published bigint, revised bigint"
)
SESSIONS_SCHEMA = (
    "country_region string, session_start timestamp, session_end timestamp, revisions bigint, "
    "oldest_date date, newest_date date"
)


def maintain_revised_cells(revisions_df: DataFrame, store: Store) -> DataFrame:
    """Upsert a stream of series revisions into ``revised_cells`` and return the table."""

    def select_latest(df: DataFrame) -> DataFrame:
        latest_df = latest_cell_revisions(df, F.sum("revisions").alias("total"))
        return latest_df.select(
            *CELL_KEY,
            "cumulative",
            "revision_id",
            "issued_at",
            F.col("total").alias("revisions"),
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df, invalid_df = validate_cell_revisions(batch_df)
        new_df, _ = run_concurrently(
            store.spark,
            lambda: draft.append_unseen(
                "revised_cells_seen", valid_df.distinct(), "revision_id"
            ),
            lambda: quarantine_revisions(draft, "revised_cells", invalid_df),
        )
        with workspace(store.spark, "batch") as materialize:
            draft.merge(
                "revised_cells",
                materialize(select_latest(new_df.withColumn("revisions", F.lit(1)))),
                LOCATION,
                select_latest,
            )

    write_stream_to_store(store, "revised_cells", revisions_df, process_batch)
    return store.read("revised_cells", if_absent=REVISED_CELLS_SCHEMA)


def maintain_revision_sessions(revisions_df: DataFrame, store: Store) -> DataFrame:
    """Update ``revision_sessions`` from a stream of series revisions and return the table.

    A session window would send all of a country's revisions to one task and require a watermark.
    Instead, each micro-batch is pre-aggregated into tumbling windows the length of the session gap. A window
    cannot span two sessions, so merging a country's few windows with its stored sessions is exact.
    """
    valid_df = validate_cell_revisions(revisions_df).accepted.select(
        "revision_id", "country_region", "issued_at", "date"
    )
    key_cols = ["country_region"]

    def merge_sessions(spans_df: DataFrame) -> DataFrame:
        agg_funcs = {"revisions": F.sum, "oldest_date": F.min, "newest_date": F.max}
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return merge_close_spans(
            spans_df, key_cols, "session_start", "session_end", SESSION_GAP, *aggregates
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df = draft.append_unseen(
            "revision_sessions_seen", batch_df.distinct(), "revision_id"
        )
        windowed_df = new_df.groupBy(
            *key_cols, F.window("issued_at", f"{SESSION_GAP.seconds} seconds")
        ).agg(
            F.min("issued_at").alias("session_start"),
            F.max("issued_at").alias("session_end"),
            F.count("*").alias("revisions"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
        )
        with workspace(store.spark, "batch") as materialize:
            draft.merge(
                "revision_sessions",
                materialize(windowed_df.drop("window")),
                key_cols,
                merge_sessions,
            )

    write_stream_to_store(store, "revision_sessions", valid_df, process_batch)
    return store.read("revision_sessions", if_absent=SESSIONS_SCHEMA)


def restatement_alerts(valid_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return alerts for revisions that have an unknown location, null out a published cell or make a large change.

    ``valid_df`` must already be validated and deduplicated.
    """
    joined_df = skew_aware_join(
        valid_df,
        published_df.withColumn("known", F.lit(True)),
        LOCATION,
        ["revision_id"],
        "left",
    )
    comparison_df = pick_starting_value(joined_df).withColumnsRenamed(
        {"starting_value": "published", "cumulative": "revised"}
    )
    published = F.col("published")
    revised = F.col("revised")
    abs_change = F.abs(revised - published)
    rules = {
        "unknown_location": F.isnull("known"),
        "blanked": revised.isNull() & published.isNotNull(),
        "large_change": (abs_change >= LARGE_CHANGE_CASES)
        & (abs_change * LARGE_CHANGE_ONE_IN > F.abs(published)),
    }
    flagged_df = comparison_df.select(
        "revision_id",
        first_matching_condition(rules).alias("alert"),
        *CELL_KEY,
        published,
        revised,
    )
    return flagged_df.dropna(subset=["alert"])


def maintain_restatement_alerts(
    revisions_df: DataFrame, published_df: DataFrame, store: Store
) -> DataFrame:
    """Append to ``restatement_alerts`` from a stream of series revisions and return the table."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df = draft.append_unseen(
            "restatement_alerts_seen", batch_df.distinct(), "revision_id"
        )
        draft.append("restatement_alerts", restatement_alerts(new_df, published_df))

    write_stream_to_store(
        store,
        "restatement_alerts",
        validate_cell_revisions(revisions_df).accepted,
        process_batch,
    )
    return store.read("restatement_alerts", if_absent=ALERTS_SCHEMA)


def maintain_dashboard(
    series_revisions_df: DataFrame, feed_revisions_df: DataFrame, store: Store
) -> DataFrame:
    """Update an initialized ``history`` and its ``snapshot`` from both revision streams and return the snapshot.

    The streams are unioned into one query, so the store has a single writer and each refresh commits one version.
    """
    revisions_df = series_revisions_df.select(
        F.struct("*").alias("series")
    ).unionByName(
        feed_revisions_df.select(F.struct("*").alias("feed")), allowMissingColumns=True
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        staged_df = draft.replace("last_arrivals", batch_df, compact=True)
        apply_history_revisions(
            draft,
            *(
                staged_df.filter(F.isnotnull(kind)).select(f"{kind}.*")
                for kind in ("series", "feed")
            ),
        )

    write_stream_to_store(store, HISTORY_STREAM, revisions_df, process_batch)
    return store.read("snapshot")


def stream_series_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the latest value of each revised case cell as revisions arrive."""
    return maintain_revised_cells(
        read_stream(spark, data_dir, "series_revisions", batch_bytes),
        Store(spark, output_dir),
    )


def stream_revision_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each country's revisions by issue time and report the date range revised in each session."""
    return maintain_revision_sessions(
        read_stream(spark, data_dir, "series_revisions", batch_bytes),
        Store(spark, output_dir),
    )


def stream_restatement_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit one alert per revision that nulls out a published cell, makes a large change or has an unknown location.

    A large change is at least 10 cases and over 10% of the published value. Revisions are compared with
    the wide tables as fetched, not with each other, so the result does not depend on their order.
    """
    published_df = stage(province_series(Inputs(spark, data_dir)), "published-series")
    revisions_df = read_stream(spark, data_dir, "series_revisions", batch_bytes)
    return maintain_restatement_alerts(
        revisions_df, published_df, Store(spark, output_dir)
    )


def stream_refresh_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Refresh the dashboard snapshot and its history as revisions arrive.

    After a new fetch of the providers' tables, or a full refresh into the same store, the history
    is reinitialized and all revisions are replayed.
    """
    store = Store(spark, output_dir)
    initialize_history(store, data_dir)
    streams = (
        read_stream(spark, data_dir, name, batch_bytes)
        for name in ("series_revisions", "feed_revisions")
    )
    return maintain_dashboard(*streams, store)

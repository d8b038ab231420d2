"""Materialize revisions into the provider tables, so the logs need not be replayed indefinitely.

In a materialized wide table, null only means that a location has no record for that day, and the
columns are marked accordingly. Readers treat such cells as missing, whereas an empty provider cell counts as 0.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.jobs.merges import merge_cells, quarantine_revisions
from epipanel.operators.joins import measure_keys, null_safe_join_condition
from epipanel.operators.latest import latest_per_key
from epipanel.operators.packed import apply_deltas, unpack
from epipanel.operators.wide import pivot_to_wide
from epipanel.plans.cases import (
    LOCATION,
    METRICS,
    WIDE_TABLES,
    located,
    validate_wide_rows,
)
from epipanel.plans.feed import REPORTER_DAY_KEY, validate_feed
from epipanel.plans.pipeline import province_series, read_wide_rows
from epipanel.plans.revisions import REVISION_ORDER, cell_changes, series_changes
from epipanel.session import run_concurrently
from epipanel.sources.inputs import Inputs, get_table_metadata
from epipanel.sources.provider_files import WIDE_HEADERS
from epipanel.sources.scratch import stage_bucketed
from epipanel.sources.store import Draft, Store, Version

REVISED_TABLES = (*WIDE_TABLES, "testing_feed")

# The latest applied revision per key. These take precedence over older revisions that arrive late.
SERIES_REVISIONS_TABLE = "folded_series_revisions"
FEED_REVISIONS_TABLE = "folded_feed_revisions"

# Valid dates have one canonical format, so revisions can join on the date string. Invalid rows never match.
_FEED_KEY = ("iso_code", "location_name", "report_date")


def materialize_revisions(store: Store, data_dir: str) -> Version:
    """Apply the revisions in ``data_dir`` to the store's four tables, starting over if the source tables changed."""
    inputs = Inputs(store.spark, data_dir)
    draft = store.begin()
    source_metadata = get_table_metadata(store.spark, data_dir, REVISED_TABLES)
    if draft.sources.get("folded") == source_metadata:
        inputs = load_revised_inputs(draft, data_dir)
    else:
        draft.drop(SERIES_REVISIONS_TABLE, FEED_REVISIONS_TABLE)
        draft.replace(
            "quarantined_series",
            validate_wide_rows(read_wide_rows(inputs).packed()).rejected,
        )
        draft.sources["folded"] = source_metadata
    run_concurrently(
        store.spark,
        partial(_materialize_series_revisions, draft, inputs),
        partial(_materialize_feed_revisions, draft, inputs),
    )
    return draft.commit()


def load_revised_inputs(version: Version, data_dir: str) -> Inputs:
    """Return the inputs in ``data_dir``, with the provider tables replaced by the materialized ones in ``version``."""
    return Inputs(
        version.store.spark,
        data_dir,
        **{name: version.read(name) for name in REVISED_TABLES},
    )


def fold_revisions_into_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the wide tables and the feed with all revisions applied, and return their cells and rows.

    The four tables are committed atomically and the inputs are not modified. Revisions can be applied
    in batches, in any order, and reapplying them is idempotent.
    """
    revised_inputs = load_revised_inputs(
        materialize_revisions(Store(spark, output_dir), data_dir), data_dir
    )
    table_name = F.concat(F.lit("wide_"), "source").alias("table_name")
    cells = unpack(
        read_wide_rows(revised_inputs).packed(),
        [table_name, *LOCATION],
        cumulative="counts",
    )
    total_tests = F.when(~F.isnan("total_tests"), F.col("total_tests")).alias(
        "total_tests"
    )
    feed_rows = revised_inputs["testing_feed"].select(
        F.lit("testing_feed").alias("table_name"), *_FEED_KEY, total_tests, "fetched_at"
    )
    return cells.unionByName(feed_rows, allowMissingColumns=True)


def _materialize_series_revisions(draft: Draft, inputs: Inputs) -> None:
    series, new_revisions = run_concurrently(
        inputs.spark,
        lambda: stage_bucketed(province_series(inputs), "series", LOCATION),
        lambda: merge_cells(draft, SERIES_REVISIONS_TABLE, inputs["series_revisions"]),
    )
    deltas = series_changes(cell_changes(new_revisions, series))
    revised_series = stage_bucketed(
        apply_deltas(series, deltas, LOCATION), "revised-series", LOCATION
    )

    def write_wide_table(metric: str, table: str) -> None:
        coordinates = (
            located(inputs[table])
            .groupBy(*LOCATION)
            .agg(F.max(F.struct("lat", "lon")).alias("place"))
        )
        wide_df = pivot_to_wide(
            revised_series.filter(F.isnotnull(metric)).select(*LOCATION, f"{metric}.*"),
            LOCATION,
        )
        with_coordinates = wide_df.join(
            coordinates.select(*LOCATION, "place.*"), list(LOCATION), "left"
        )
        draft.replace(
            table,
            with_coordinates.select(*WIDE_HEADERS, *wide_df.columns[len(LOCATION) :]),
        )

    run_concurrently(
        inputs.spark,
        *(
            partial(write_wide_table, *args)
            for args in zip(METRICS, WIDE_TABLES, strict=True)
        ),
    )


def _materialize_feed_revisions(draft: Draft, inputs: Inputs) -> None:
    feed, (valid_revisions, invalid_revisions) = inputs["testing_feed"], validate_feed(
        inputs["feed_revisions"]
    )
    latest_revisions = latest_per_key(valid_revisions, REPORTER_DAY_KEY, REVISION_ORDER)
    new_revisions, (join_key,), _ = run_concurrently(
        inputs.spark,
        partial(
            draft.upsert_newer,
            FEED_REVISIONS_TABLE,
            latest_revisions,
            REPORTER_DAY_KEY,
            REVISION_ORDER,
        ),
        partial(measure_keys, feed, _FEED_KEY),
        partial(quarantine_revisions, draft, FEED_REVISIONS_TABLE, invalid_revisions),
    )
    unchanged_rows, superseded_rows = (
        join_key.join(
            feed,
            new_revisions.select(*_FEED_KEY),
            ["fetched_at", F.spark_partition_id()],
            how,
            match_nulls=True,
        )
        for how in ("left_anti", "left_semi")
    )
    passthrough_cols = [
        name
        for name in feed.columns
        if name not in (*_FEED_KEY, "total_tests", "fetched_at")
    ]
    # Both joins read the same columns, so Spark can reuse a single shuffle of the feed.
    payload_agg = F.max(F.struct(*passthrough_cols, "total_tests", "fetched_at")).alias(
        "rest"
    )
    old_payloads = superseded_rows.groupBy(*_FEED_KEY).agg(payload_agg).alias("old")
    active_revisions = (
        new_revisions.filter(~F.col("withdrawn"))
        .alias("new")
        .join(old_payloads, null_safe_join_condition("new", "old", _FEED_KEY), "left")
    )
    upserts = active_revisions.select(
        "new.*",
        *(f"rest.{name}" for name in passthrough_cols),
        F.col("received_at").alias("fetched_at"),
    )
    draft.replace(
        "testing_feed",
        upserts.select(*feed.columns).unionByName(unchanged_rows),
        compact=True,
    )

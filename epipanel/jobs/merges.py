"""Jobs that merge revisions and patches into stored tables.

Each stored row records the revision that set it and is only replaced by a newer one, so merges are
idempotent and independent of revision order and batching. A merge rewrites only the affected
buckets. Each table is initialized from the provider tables and reinitialized when those are refetched.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.jobs.ingest import load_new_files
from epipanel.operators.joins import measure_keys, update_from
from epipanel.operators.latest import latest_per_key, filter_newer_records
from epipanel.operators.spans import build_validity_intervals
from epipanel.plans.cases import CELL_KEY, LOCATION, WIDE_TABLES, cells, fill_province
from epipanel.plans.deliveries import LINE_KEY, LOOKUP_FILES
from epipanel.plans.dimension import assign_delivered_ids, assign_lookup_ids
from epipanel.plans.feed import (
    CODE_DAY_KEY,
    REPORTER_DAY_KEY,
    add_hot_key_salt,
    estimate_tests,
    interpolate_tests_geometric,
    rekey_by_location,
    validate_feed,
)
from epipanel.plans.pipeline import Pipeline, province_series
from epipanel.plans.revisions import (
    REVISION_ORDER,
    add_starting_value,
    validate_cell_revisions,
    baseline_reports,
    add_empty_revision_columns,
    latest_cell_revisions,
    latest_report_revisions,
)
from epipanel.session import run_concurrently, get_shuffle_partitions
from epipanel.sources.inputs import Inputs, get_table_metadata
from epipanel.sources.scratch import stage
from epipanel.sources.store import Draft, Store


def merge_cells(
    draft: Draft, table: str, revisions: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Merge series revisions into a cell table and return the changed cells.

    If ``num_buckets`` is set, a new table is bucketed by location. Revisions are deduplicated
    under the same partitioning, unless a location is a hot key.
    """
    valid, invalid = validate_cell_revisions(revisions)
    if num_buckets and not measure_keys(valid, LOCATION, width=num_buckets)[0].parts:
        valid = valid.repartition(num_buckets, *LOCATION)
    bucket_by = LOCATION if num_buckets else ()
    merge = partial(
        draft.upsert_newer,
        table,
        latest_cell_revisions(valid),
        CELL_KEY,
        REVISION_ORDER,
        bucket_by,
        num_buckets,
    )
    return run_concurrently(
        draft.store.spark, merge, partial(quarantine_revisions, draft, table, invalid)
    )[0]


def merge_reports(
    draft: Draft, table: str, revisions: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Merge feed revisions into a reporter-day table, salting ``hot_keys``, and return the changed rows."""
    valid, invalid = validate_feed(revisions)
    merge = partial(
        draft.upsert_newer,
        table,
        add_hot_key_salt(latest_report_revisions(valid), hot_keys),
        REPORTER_DAY_KEY,
        REVISION_ORDER,
    )
    return run_concurrently(
        draft.store.spark, merge, partial(quarantine_revisions, draft, table, invalid)
    )[0]


def merge_lookup_rows(draft: Draft, table: str, delivered: DataFrame) -> DataFrame:
    """Upsert delivered rows into the lookup. Existing uids keep their surrogate id; new uids get the next ones."""
    stored = draft.read(table)
    latest = filter_newer_records(
        latest_per_key(fill_province(delivered), ["uid"], LINE_KEY),
        stored,
        ["uid"],
        LINE_KEY,
    )
    changed = assign_delivered_ids(stored, latest)
    return draft.replace_keys(table, changed.select("uid"), changed)


def quarantine_revisions(draft: Draft, table: str, rejected: DataFrame) -> None:
    """Append rejected revisions to ``<table>_quarantine``, deduplicating repeated deliveries."""
    draft.append_unseen(f"{table}_quarantine", rejected.distinct(), "revision_id")


def cell_versions(inputs: Inputs) -> DataFrame:
    """Return every historical value of each revised cell with its validity interval."""
    valid = validate_cell_revisions(inputs["series_revisions"]).accepted.fillna(
        {"cumulative": 0}
    )
    revised = latest_per_key(valid, [*CELL_KEY, "issued_at"], ["revision_id"])
    baseline = add_starting_value(
        valid.select(*CELL_KEY).distinct(), province_series(inputs)
    ).dropna()
    versions = revised.unionByName(
        add_empty_revision_columns(
            baseline.withColumnRenamed("starting_value", "cumulative")
        )
    )
    return build_validity_intervals(
        stage(versions.drop("revision_id"), "cell-entries"),
        CELL_KEY,
        "issued_at",
        "cumulative",
    )


def merge_series_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert restated and new case cells into the stored province-level panel.

    Returns the full panel, with the ``revision_id`` that last set each cell, if any.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    num_buckets = max(get_shuffle_partitions(spark), Pipeline(inputs).cases_width)

    def build_initial_panel() -> DataFrame:
        return add_empty_revision_columns(
            cells(
                province_series(inputs, num_buckets).repartition(num_buckets, *LOCATION)
            )
        )

    _start(
        store,
        "panel",
        data_dir,
        WIDE_TABLES,
        build_initial_panel,
        LOCATION,
        num_buckets,
    )
    draft = store.begin()
    merge_cells(draft, "panel", inputs["series_revisions"])
    return draft.commit().read("panel").drop("issued_at")


def merge_feed_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections, additions and withdrawals to the stored testing feed.

    A revision replaces the whole total for its reporter and day. Withdrawn rows are kept as tombstones
    and filtered from the result, so an older revision cannot restore them.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    _start(
        store,
        "feed",
        data_dir,
        ["testing_feed"],
        lambda: baseline_reports(inputs["testing_feed"]),
        CODE_DAY_KEY,
    )
    draft = store.begin()
    merge_reports(draft, "feed", inputs["feed_revisions"])
    return (
        draft.commit()
        .read("feed")
        .filter(~F.col("withdrawn"))
        .drop("withdrawn", "issued_at")
    )


def merge_lookup_stable_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered lookup files into the stored lookup, preserving existing surrogate ids.

    Ids based on file position would shift with every insert and break the stored history. ``outcome``
    records whether a row was kept, replaced or inserted. Reinitializing would also reassign ids, so
    this raises ``ValueError`` if ``location_lookup`` has changed since the store was initialized.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)

    def build_initial_lookup() -> DataFrame:
        if "lookup" in store:
            raise ValueError(
                f"{store.root} began with another location_lookup; deliver its changes as lookup files"
            )
        default_columns = {
            "outcome": F.lit("kept"),
            **dict.fromkeys(LINE_KEY, F.lit(None).cast("long")),
        }
        return assign_lookup_ids(inputs["location_lookup"]).withColumns(default_columns)

    _start(
        store, "lookup", data_dir, ["location_lookup"], build_initial_lookup, ["uid"]
    )
    return load_new_files(
        store, inputs["raw_file_lines"], LOOKUP_FILES, "lookup", merge_lookup_rows
    ).drop(*LINE_KEY)


def update_estimates_from_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite stored announced test counts with geometric estimates for locations with at least two reports.

    Rows outside the date range of a location's reports keep their value. ``overwritten`` flags the
    updated rows.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    store = Store(spark, output_dir)
    locations, totals = run_concurrently(
        spark,
        lambda: stage(pipeline.locations().select("lu_id", "iso3"), "locations"),
        lambda: stage(pipeline.feed_totals(), "feed-totals"),
    )
    join_keys = ["lu_id", "date"]

    def build_announced_estimates() -> DataFrame:
        announced = F.col("tested_announced").cast("double").alias("tested_estimated")
        estimates = rekey_by_location(locations, estimate_tests(totals), pipeline.keys)
        return estimates.select(
            *join_keys, announced, F.lit(False).alias("overwritten")
        )

    source_tables = [
        "wide_confirmed",
        "collapse_list",
        "location_lookup",
        "testing_feed",
    ]
    _start(store, "estimates", data_dir, source_tables, build_announced_estimates)
    interpolated = interpolate_tests_geometric(totals).filter(
        (F.col("reports") >= 2) & F.isnotnull("tested_geometric")
    )
    updates = rekey_by_location(locations, interpolated, pipeline.keys).select(
        *join_keys,
        F.col("tested_geometric").alias("tested_estimated"),
        F.lit(True).alias("overwritten"),
    )
    return store.publish(
        estimates=update_from(store.read("estimates"), updates, join_keys)
    ).read("estimates")


def series_cell_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each revised case cell with its validity interval (SCD Type 2).

    This supports point-in-time queries on the panel. ``valid_from`` is null for the initial value, and
    ``valid_to`` is null for the current one.
    """
    return (
        Store(spark, output_dir)
        .publish(cell_versions=cell_versions(Inputs(spark, data_dir)))
        .read("cell_versions")
    )


def _start(
    store: Store,
    table: str,
    data_dir: str,
    source_tables: Sequence[str],
    build_initial_rows: Callable[[], DataFrame],
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> None:
    """Publish a table's initial rows, unless it was already initialized from the current source tables."""
    draft = store.begin()
    source_metadata = get_table_metadata(store.spark, data_dir, source_tables)
    if draft.sources.get(table) != source_metadata:
        draft.replace(table, build_initial_rows(), bucket_by, num_buckets)
        draft.sources[table] = source_metadata
        draft.commit()

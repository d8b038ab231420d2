"""Incrementally refresh the stored history by recomputing only the locations affected by revisions.

The provider tables are read once and stored as hash-bucketed aggregates. A batch of revisions then
reads and rewrites only the buckets that contain its keys, at each of three levels::

    revised cells  ->  series (one packed row per location)  ->  history
    reports        ->  feed_totals (one row per code and day)  ->  history

An affected location's entire history is replaced, because one report changes estimates and lags on many
days. Apart from its buckets, a batch scans only the location list and the snapshot. The history is bucketed
like the series, unless so many lookup rows share one series that the skew requires bucketing by ``lu_id``.
Revised cells are also bucketed like the series. Reports are bucketed by code, and salted by day only for
codes that were hot keys at initialization.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import to_utc
from epipanel.jobs.folding import (
    SERIES_REVISIONS_TABLE,
    FEED_REVISIONS_TABLE,
    REVISED_TABLES,
    load_revised_inputs,
)
from epipanel.jobs.merges import merge_cells, merge_reports
from epipanel.operators.joins import union_copartitioned
from epipanel.operators.latest import latest_per_key, get_max_timestamp, filter_to_max
from epipanel.operators.packed import apply_deltas, align_series, disable_broadcast
from epipanel.operators.screening import first_matching_condition
from epipanel.plans.cases import CELL_KEY, LOCATION
from epipanel.plans.dimension import LookupKeys
from epipanel.plans.feed import (
    CODE_DAY_KEY,
    REPORTER_DAY_KEY,
    add_hot_key_salt,
    bucketed_totals,
    code_bucket_columns,
    hot_codes,
)
from epipanel.plans.history import bucketed_history, history_beside_cases
from epipanel.plans.pipeline import Pipeline, collapsed_rows, read_rows_to_collapse
from epipanel.plans.revisions import (
    REVISION_ORDER,
    RevisedPipeline,
    location_changes,
    baseline_reports,
    latest_report_revisions,
)
from epipanel.session import run_concurrently, get_shuffle_partitions
from epipanel.sources.inputs import Inputs, get_table_metadata
from epipanel.sources.scratch import stage, stage_bucketed
from epipanel.sources.store import Draft, Store, Table, Version

APPLIED_REVISIONS_TABLE = "applied_series_revisions"

# The stream that applies revisions to the history. It must be reset whenever the history is rebuilt.
HISTORY_STREAM = "dashboard"


def initialize_history(
    store: Store, data_dir: str, base_version: Version | None = None
) -> None:
    """Publish the initial aggregates, history and snapshot, unless the store was initialized from the same inputs.

    If ``base_version`` (written by ``materialize_revisions``) is given, its tables replace the provider
    tables and its revisions are recorded as applied.
    """
    spark, draft = store.spark, store.begin()
    source_metadata = get_table_metadata(
        spark,
        data_dir,
        ["location_lookup", "collapse_list", *([] if base_version else REVISED_TABLES)],
    )
    source_metadata["folded"] = base_version and base_version.draft_id
    if draft.sources.get("history") == draft.sources.get("snapshot") == source_metadata:
        return
    inputs = (
        load_revised_inputs(base_version, data_dir)
        if base_version
        else Inputs(spark, data_dir)
    )
    pipeline = Pipeline(inputs)
    collapse_list = inputs["collapse_list"]
    num_buckets = max(get_shuffle_partitions(spark), pipeline.width)
    hot_keys = hot_codes(inputs["testing_feed"], num_buckets)
    reports = baseline_reports(inputs["testing_feed"], num_buckets, hot_keys)
    draft.drop(APPLIED_REVISIONS_TABLE, HISTORY_STREAM)
    if base_version:
        draft.replace(
            APPLIED_REVISIONS_TABLE,
            base_version.read(SERIES_REVISIONS_TABLE),
            LOCATION,
            num_buckets,
            CELL_KEY,
        )
        applied_revisions = add_hot_key_salt(
            latest_report_revisions(base_version.read(FEED_REVISIONS_TABLE)), hot_keys
        )
        reports = latest_per_key(
            reports.unionByName(applied_revisions), REPORTER_DAY_KEY, REVISION_ORDER
        )

    def write_series() -> DataFrame:
        # Provinces of non-collapsed countries are locations themselves, so they are already in ``series``.
        draft.replace(
            "province_series",
            read_rows_to_collapse(inputs).sum_in_buckets(LOCATION, num_buckets),
            LOCATION,
            num_buckets,
        )
        return draft.replace(
            "series",
            collapsed_rows(inputs).sum_in_buckets(LOCATION, num_buckets),
            LOCATION,
            num_buckets,
        )

    def write_totals() -> DataFrame:
        stored_reports = draft.replace(
            "reports",
            reports,
            code_bucket_columns(hot_keys),
            num_buckets,
            REPORTER_DAY_KEY,
        )
        return draft.replace(
            "feed_totals",
            _aggregate_feed_totals(stored_reports, draft.tables["reports"]),
            ["iso_code"],
            num_buckets,
            CODE_DAY_KEY,
        )

    locations, series, totals, join_keys, _ = run_concurrently(
        spark,
        lambda: draft.replace(
            "locations",
            pipeline.numbered_lookup.select("lu_id", "iso2", "iso3", *LOCATION),
        ),
        write_series,
        write_totals,
        lambda: pipeline.keys,
        lambda: draft.replace("collapse_list", collapse_list),
    )
    bucket_by = ["lu_id"] if join_keys.location.parts else LOCATION
    history = draft.replace(
        "history",
        _build_history(locations, series, totals, join_keys, bucket_by, num_buckets),
        bucket_by,
        num_buckets,
    )
    draft.replace("snapshot", filter_to_max(history, "date"))
    draft.sources.update(
        history=source_metadata,
        snapshot=source_metadata,
        reports={"hot_codes": hot_keys},
    )
    draft.commit()


def apply_history_revisions(
    draft: Draft, series_revisions: DataFrame, feed_revisions: DataFrame
) -> None:
    """Apply a batch of revisions to the history and snapshot, recording affected locations in the ``touched`` table."""
    locations = draft.read("locations")
    changed_series, changed_codes, join_keys = run_concurrently(
        draft.store.spark,
        partial(_revise_series, draft, series_revisions),
        partial(_revise_feed_totals, draft, feed_revisions),
        partial(LookupKeys.measure, locations),
    )
    affected_locations = draft.replace(
        "touched",
        find_affected_locations(locations, changed_series, changed_codes, join_keys),
    )
    series, totals = run_concurrently(
        draft.store.spark,
        partial(
            draft.read_matching,
            "series",
            affected_locations.select(*LOCATION).distinct(),
        ),
        partial(
            draft.read_matching,
            "feed_totals",
            affected_locations.select(F.col("iso3").alias("iso_code")).distinct(),
        ),
    )
    history_table = draft.tables["history"]
    restated_rows = _build_history(
        affected_locations,
        series,
        totals,
        join_keys,
        history_table.bucket_by,
        history_table.buckets,
    )
    rewritten_rows = draft.replace_keys(
        "history",
        affected_locations.select(*dict.fromkeys(["lu_id", *history_table.bucket_by])),
        restated_rows,
    )
    _refresh_snapshot(draft, affected_locations, rewritten_rows)
    draft.sources["snapshot"] = draft.sources["history"]


def find_affected_locations(
    locations: DataFrame, cells: DataFrame, reports: DataFrame, join_keys: LookupKeys
) -> DataFrame:
    """Return the locations that match the changed ``cells`` by location or the changed ``reports`` by ISO code."""
    changed_series = (
        cells.select(*LOCATION).distinct().withColumn("cases_changed", F.lit(True))
    )
    changed_codes = (
        reports.select(F.col("iso_code").alias("iso3"))
        .distinct()
        .withColumn("tests_changed", F.lit(True))
    )
    flagged = join_keys.iso3.join(
        join_keys.location.join(locations, changed_series, ["lu_id"], "left"),
        changed_codes,
        ["lu_id"],
        "left",
    )
    return flagged.filter(F.col("cases_changed") | F.col("tests_changed")).fillna(False)


def diff_history(
    old: DataFrame, new: DataFrame, lying_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows added, removed or restated between ``old`` and ``new``, with their main metrics.

    Co-partitioned histories are compared without a shuffle. ``lying_by`` lists their partition
    columns, if other than ``lu_id``; a location must have the same values for them on both sides.
    """
    key_cols = ["lu_id", "date"]
    value_cols = [name for name in old.columns if name not in (*key_cols, *lying_by)]
    before, after = F.col("old"), F.col("new")
    sides = {"old": old, "new": new}
    unioned = union_copartitioned(
        *(
            sides[side].select(*lying_by, *key_cols, F.struct(*value_cols).alias(side))
            for side in sides
        )
    )
    paired = unioned.groupBy(*key_cols, *lying_by).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in sides)
    )
    change_kind = first_matching_condition(
        {"added": before.isNull(), "removed": after.isNull(), "restated": F.lit(True)}
    )
    num_changed_cols = reduce(
        lambda a, b: a + b,
        ((~before[name].eqNullSafe(after[name])).cast("int") for name in value_cols),
    )
    metric_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("confirmed", "tested", "active")
        for side in ("old", "new")
    ]
    return paired.filter(~before.eqNullSafe(after)).select(
        *key_cols,
        change_kind.alias("change_kind"),
        F.when(change_kind == "restated", num_changed_cols).alias("changed_columns"),
        *metric_cols,
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folded_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored daily history with both providers' revisions.

    The result equals a full rebuild on the revised inputs. Publishing is not gated on validation checks. With
    ``folded_dir``, the output of ``fold_revisions_into_tables``, the history is initialized from those tables.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    initialize_history(
        store, data_dir, Store(spark, folded_dir).latest() if folded_dir else None
    )
    draft = store.begin()
    apply_history_revisions(draft, inputs["series_revisions"], inputs["feed_revisions"])
    return draft.commit().read("history")


def restated_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published history rows that the revisions add, remove or restate.

    A row can be restated without being revised directly, because estimates and lags depend on other days.
    """
    inputs = Inputs(spark, data_dir)
    published = Pipeline(inputs)
    revised = RevisedPipeline.from_logs(
        inputs, inputs["series_revisions"], inputs["feed_revisions"]
    )
    # Double the partition count, since each task holds a partition of both histories.
    num_partitions = 2 * published.width
    old_history = published.history("iso3", width=num_partitions)
    new_history = revised.history(
        "iso3", locations=published.numbered_lookup, width=num_partitions
    )
    return diff_history(old_history, new_history, lying_by=["iso3"])


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Return a point-in-time dashboard snapshot, by default as of one day before the latest revision.

    Uses only feed rows fetched and revisions issued by ``as_of``, and dates up to its UTC date. The wide
    tables have no arrival timestamps, so each count is treated as available from its own date.
    """
    inputs = Inputs(spark, data_dir)
    series_log = inputs["series_revisions"]
    feed_log = inputs["feed_revisions"]
    if as_of is None:
        max_issued_at = get_max_timestamp(
            series_log.select("issued_at").union(feed_log.select("issued_at")),
            "issued_at",
        )
        if max_issued_at is None:
            return Pipeline(inputs).snapshot()
        as_of = max_issued_at - dt.timedelta(days=1)
    cutoff = to_utc(as_of)
    inputs_as_of = inputs.replacing(
        testing_feed=inputs["testing_feed"].filter(F.col("fetched_at") <= cutoff)
    )
    logs = (log.filter(F.col("issued_at") <= cutoff) for log in (series_log, feed_log))
    return RevisedPipeline.from_logs(inputs_as_of, *logs).snapshot(until=cutoff.date())


def _build_history(
    locations: DataFrame,
    series: DataFrame,
    totals: DataFrame,
    join_keys: LookupKeys,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    reporting_locations = join_keys.location.join(
        locations, disable_broadcast(series).select(*LOCATION), ["lu_id"], "left_semi"
    )
    build_fn = bucketed_history if "lu_id" in bucket_by else history_beside_cases
    return build_fn(
        reporting_locations,
        align_series(series, LOCATION),
        totals,
        join_keys,
        num_buckets,
    )


def _aggregate_feed_totals(reports: DataFrame, table: Table) -> DataFrame:
    return bucketed_totals(
        reports.filter(~F.col("withdrawn")), table.bucket_by, table.buckets
    )


def _revise_series(draft: Draft, revisions: DataFrame) -> DataFrame:
    """Upsert newer revisions and apply their deltas to the stored series. Returns the changed locations."""
    pre_merge_version = Version(
        draft.store, draft.number, draft.draft_id, dict(draft.tables)
    )
    num_buckets = draft.tables["series"].buckets
    changed_cells = merge_cells(draft, APPLIED_REVISIONS_TABLE, revisions, num_buckets)
    previous_value = None
    if APPLIED_REVISIONS_TABLE in pre_merge_version:
        changed_cells = stage(changed_cells, "changed-cells")
        previous_value = F.col("earlier")
        applied_revisions = pre_merge_version.read_matching(
            APPLIED_REVISIONS_TABLE, changed_cells.select(*CELL_KEY)
        )
        changed_cells = changed_cells.join(
            applied_revisions.select(*CELL_KEY, F.col("cumulative").alias("earlier")),
            list(CELL_KEY),
            "left",
        )
    revised_keys = changed_cells.select(*LOCATION).distinct()
    series, provinces = (
        draft.read_matching(name, revised_keys)
        for name in ("series", "province_series")
    )
    deltas = location_changes(
        changed_cells, series, provinces, draft.read("collapse_list"), previous_value
    )
    staged_deltas = stage_bucketed(deltas, "series-changes", LOCATION, num_buckets)
    changed_locations = staged_deltas.select(*LOCATION)
    draft.rewrite(
        "series",
        changed_locations,
        lambda df: apply_deltas(df, staged_deltas, LOCATION),
    )
    return changed_locations


def _revise_feed_totals(draft: Draft, revisions: DataFrame) -> DataFrame:
    """Recompute the totals for the (code, day) keys that have a newer revision, and return those keys.

    Totals are floating-point, so applying deltas would not give the exact 0 that means not reported.
    """
    reports_table = draft.tables["reports"]
    hot_keys = draft.sources.get("reports", {}).get("hot_codes", [])
    changed_reports = merge_reports(draft, "reports", revisions, hot_keys)
    changed_keys = stage(
        changed_reports.select(
            *dict.fromkeys([*CODE_DAY_KEY, *reports_table.bucket_by])
        ).distinct(),
        "changed-days",
    )
    draft.replace_keys(
        "feed_totals",
        changed_keys.select(*CODE_DAY_KEY),
        _aggregate_feed_totals(
            draft.read_matching("reports", changed_keys), reports_table
        ),
    )
    return changed_keys


def _refresh_snapshot(
    draft: Draft, affected_locations: DataFrame, rewritten_rows: DataFrame
) -> None:
    """Rebuild the snapshot from unaffected and restated rows. Scans the full history only if its date moves back."""
    old_snapshot = draft.read("snapshot")
    unaffected_rows = old_snapshot.join(affected_locations, "lu_id", "left_anti")
    candidates = unaffected_rows.union(
        rewritten_rows.join(affected_locations, "lu_id", "left_semi")
    )
    # No unaffected row is newer than the old snapshot, so the max date can be found without joining the rewritten rows.
    max_date_actions = (
        df.agg(F.max("date")).first
        for df in (old_snapshot, unaffected_rows.union(rewritten_rows))
    )
    (old_date,), (new_date,) = run_concurrently(draft.store.spark, *max_date_actions)
    if old_date and (new_date is None or new_date < old_date):
        draft.replace("snapshot", filter_to_max(draft.read("history"), "date"))
    else:
        draft.replace("snapshot", candidates.filter(F.col("date") == new_date))

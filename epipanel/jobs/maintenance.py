"""Version retention and file cleanup, to keep a store's size bounded.

Updates rewrite whole buckets and appended parts are merged as they accumulate, so the current version
is compact at every commit: each row is stored once. Storage growth comes from files that only
old versions reference.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.jobs.incremental import apply_history_revisions, initialize_history
from epipanel.jobs.refresh import checksums
from epipanel.plans.revisions import filter_to_first_issue_day
from epipanel.sources import filesystem
from epipanel.sources.inputs import Inputs
from epipanel.sources.store import Store

DEFAULT_RETAINED_VERSIONS = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceResult:
    """Retained versions (``kept``), storage usage before and after, and remaining orphaned folders (``unneeded``)."""

    kept: range
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    unneeded: list[str]


def run_maintenance(
    store: Store, keep: int = DEFAULT_RETAINED_VERSIONS
) -> MaintenanceResult:
    """Retire all but the latest ``keep`` versions, and delete data that no retained or rejected version references.

    Only folders written by this ``store`` instance in this run are deleted. Orphans from earlier runs are
    reported as ``unneeded`` for their owner to delete. Versions are retired before any folder is deleted,
    so retained versions stay readable if the run is interrupted. Must not run concurrently with a writer.
    """
    if keep < 1:
        raise ValueError("At least the current version must be kept")
    current = store.latest()
    usage_before = filesystem.get_path_metadata(store.spark, store.data_path(""))
    store.retire_through(current.number - keep)
    retained_versions = range(store.last_retired() + 1, current.number + 1)
    referenced = {
        folder
        for version in (*map(store.version, retained_versions), *store.refused())
        for folder in version.folders()
    }
    referenced_with_parents = referenced | {
        folder.partition("/bucket=")[0] for folder in referenced
    }
    for folder in sorted(store.written - referenced_with_parents):
        filesystem.remove_own_folder(store.spark, store.data_path(folder))
        store.written.remove(folder)

    bucket_parents = referenced_with_parents - referenced
    existing_folders = [
        *_listed(store, "*/*"),
        *(
            bucket
            for folder in bucket_parents
            for bucket in _listed(store, f"{folder}/*=*")
        ),
    ]
    orphaned_paths = sorted(
        store.data_path(folder)
        for folder in existing_folders
        if folder not in referenced_with_parents
    )
    usage_after = filesystem.get_path_metadata(store.spark, store.data_path(""))
    result = MaintenanceResult(
        retained_versions,
        usage_before["files"],
        usage_before["bytes"],
        usage_after["files"],
        usage_after["bytes"],
        orphaned_paths,
    )
    log.info("Maintained %s: %s", store.root, result)
    return result


def compact_and_retire_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = DEFAULT_RETAINED_VERSIONS,
) -> DataFrame:
    """Write three history versions (no revisions, the first day's, all), then retain only the latest ``keep``.

    Returns the retained versions, read back after maintenance and aggregated per location.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir).require_empty()
    revision_logs = inputs["series_revisions"], inputs["feed_revisions"]
    initialize_history(store, data_dir)
    for batch in (filter_to_first_issue_day(*revision_logs), revision_logs):
        draft = store.begin()
        apply_history_revisions(draft, *batch)
        draft.commit()
    retained_versions = run_maintenance(store, keep).kept
    histories = (
        store.version(number).read("history").withColumn("version_no", F.lit(number))
        for number in retained_versions
    )
    grouped = reduce(DataFrame.union, histories).groupBy("version_no", "lu_id")
    return grouped.agg(F.count("*").alias("history_rows"), *checksums())


def _listed(store: Store, pattern: str) -> list[str]:
    """List the paths under ``data`` that match a glob pattern, in the relative form used by manifests."""
    paths = filesystem.matches(store.spark, store.data_path(pattern))
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

"""Versioned Parquet store with atomic multi-table commits.

A job writes to its own directories, then commits a small manifest listing the directories of
every table. Readers use the latest manifest, so they see either all of a job's changes or none,
and a job that fails midway needs no rollback::

    <root>/data/<draft>/<table>/   Parquet files
    <root>/versions/<number>.json  one manifest per published version
    <root>/refused/<draft>.json    manifests of rejected drafts
    <root>/retired/<number>        marks this and all earlier versions as no longer readable

Updatable tables are hash-bucketed, with one directory per bucket. Updates are copy-on-write: only
the affected buckets are read and rewritten, and the rest are shared with the previous version, so
a read is always a plain scan. Only the changes are shuffled, not the existing rows.
A store supports one writer at a time; a commit based on a stale version fails.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epipanel.operators.joins import union_copartitioned
from epipanel.operators.latest import filter_newer_records
from epipanel.session import run_concurrently, get_shuffle_partitions
from epipanel.sources import filesystem
from epipanel.sources.parquet import COMPACT_WRITE_OPTIONS, read_buckets, write_buckets
from epipanel.sources.scratch import create_scratch_folder, stage_bucketed

# Compact this many similarly sized parts into one, so a table's part count grows logarithmically with its appends.
PARTS_PER_MERGE = 4

_INHERITED_KEYS = ("tables", "attachments", "sources", "checkpoints", "last_batches")


class RetiredVersionError(LookupError):
    """Raised when a requested version is retired and its files may have been deleted."""


@dataclass(frozen=True)
class Part:
    """A data directory holding either one ``bucket`` or the rows from a number of ``appends``."""

    folder: str
    bucket: int | None = None
    appends: int = 1


@dataclass(frozen=True)
class Table:
    """A table's manifest entry. If ``clustered``, each file name encodes its Spark bucket ID."""

    schema: str
    parts: list[Part]
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0
    sort_by: list[str] = field(default_factory=list)
    clustered: bool = False

    def bucket(self) -> Column:
        """Return the bucket ID expression. It matches Spark's shuffle hash, so each task writes one bucket."""
        return F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))

    def buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the given keys hash to."""
        return set(keys_df.agg(F.collect_set(self.bucket())).first()[0])

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it knows the partitioning matches."""
        return rows.repartition(self.buckets, *self.bucket_by)

    def select_keys(
        self, existing_df: DataFrame, keys_df: DataFrame, listed: bool
    ) -> DataFrame:
        """Return the existing rows with a null-safe match in ``keys_df``, or those without one if ``listed`` is false.

        A join would shuffle the existing rows unless it used only the bucket columns and was not null-safe.
        """
        union_df = union_copartitioned(
            existing_df, self.dealt(keys_df).withColumn("_key", F.lit(True))
        )
        flagged_df = union_df.withColumn(
            "_listed",
            F.max("_key").over(Window.partitionBy(*keys_df.columns)).isNotNull(),
        )
        return flagged_df.filter(
            F.isnull("_key") & (F.col("_listed") == listed)
        ).select(*existing_df.columns)


@dataclass
class Version:
    """A snapshot of a store at one commit.

    ``attachments`` are non-table files and directories. ``sources`` describes the inputs that
    a table was initialized from. ``checkpoints`` and ``last_batches`` track each stream's progress,
    and ``notes`` holds any commit metadata recorded by the job.
    """

    store: "Store"
    number: int
    draft_id: str
    tables: dict[str, Table] = field(default_factory=dict)
    attachments: dict[str, str] = field(default_factory=dict)
    sources: dict[str, Any] = field(default_factory=dict)
    checkpoints: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def load(store: "Store", manifest_path: str) -> "Version":
        """Load a version from its manifest."""
        manifest = json.loads(filesystem.read_text(store.spark, manifest_path))
        tables = {
            name: Table(**entry | {"parts": [Part(**part) for part in entry["parts"]]})
            for name, entry in manifest.pop("tables").items()
        }
        return Version(store, tables=tables, **manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.tables or name in self.attachments

    def path(self, name: str) -> str:
        """Return the path of an attachment."""
        return self.store.data_path(self.attachments[name])

    def folders(self) -> set[str]:
        """Return all paths under ``data`` that this version references."""
        return {
            *self.attachments.values(),
            *(part.folder for table in self.tables.values() for part in table.parts),
        }

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"Version {self.number} of {self.store.root} has no table {name!r}"
            )
        return self._scan(self.tables[name], self.tables[name].parts)

    def read_bucketed(self, name: str) -> DataFrame:
        """Read a table with its bucketing metadata, so a join on the bucket columns shuffles only the other side."""
        table = self.tables.get(name)
        return self._scan_bucketed(table, table.parts) if table else self.read(name)

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a bucketed table that match on every column of ``keys_df``, scanning only their buckets."""
        table = self.tables[name]
        return table.select_keys(
            self._scan_buckets(table, table.buckets_of(keys_df)), keys_df, listed=True
        )

    def _scan_buckets(self, table: Table, bucket_ids: set[int]) -> DataFrame:
        return self._scan_bucketed(
            table, [part for part in table.parts if part.bucket in bucket_ids]
        )

    def _scan_bucketed(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not (table.clustered and parts):
            return self._scan(table, parts)
        parents = {part.folder.rpartition("/")[0] for part in parts}
        folders = (
            parents
            if len(parents) == 1 and len(parts) == table.buckets
            else {part.folder for part in parts}
        )
        joined_folders = ",".join(sorted(folders))
        path = self.store.data_path(
            joined_folders if len(folders) == 1 else f"{{{joined_folders}}}"
        )
        return read_buckets(
            self.store.spark, path, table.schema, table.buckets, table.bucket_by
        )

    def _scan(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        paths = (self.store.data_path(part.folder) for part in parts)
        return self.store.spark.read.schema(table.schema).parquet(*paths)


class Draft(Version):
    """An uncommitted version that is still being written."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        bucket_by: Sequence[str] = (),
        num_buckets: int | None = None,
        sort_by: Sequence[str] = (),
        compact: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written data.

        With ``bucket_by``, whose columns must not be skewed, it has ``num_buckets`` buckets (by default one per
        shuffle partition) sorted by ``sort_by``. Bucketed and ``compact`` tables use the time series encoding.
        """
        bucket_count = (
            (num_buckets or get_shuffle_partitions(self.store.spark))
            if bucket_by
            else 0
        )
        table = Table(
            rows.schema.toDDL(),
            [],
            list(bucket_by),
            bucket_count,
            list(sort_by),
            clustered=bool(bucket_by),
        )
        parts = self._write(
            name, table, table.dealt(rows) if bucket_by else rows, compact
        )
        self.tables[name] = replace(table, parts=parts)
        self.sources.pop(name, None)
        return self.read_bucketed(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.store.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def drop(self, *names: str) -> None:
        """Remove the named tables, attachments and stream progress from the new version."""
        for name in names:
            for field_name in _INHERITED_KEYS:
                getattr(self, field_name).pop(name, None)

    def append(
        self, name: str, rows: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows.

        Compacted parts are sorted by ``sort_by`` to enable data skipping in range scans.
        """
        if name not in self:
            return self.replace(name, rows)
        table = self.tables[name]
        new_parts = self._write(name, table, rows)
        parts = [*table.parts, *new_parts]
        while [part.appends for part in parts[-PARTS_PER_MERGE:]] == [
            parts[-1].appends
        ] * PARTS_PER_MERGE:
            parts_df = self._scan(table, parts[-PARTS_PER_MERGE:])
            (compacted_part,) = self._write(
                name,
                table,
                parts_df.orderBy(*sort_by) if sort_by else parts_df.hint("rebalance"),
            )
            parts[-PARTS_PER_MERGE:] = [
                replace(compacted_part, appends=PARTS_PER_MERGE * parts[-1].appends)
            ]
        self.tables[name] = replace(table, parts=parts)
        return self._scan(table, new_parts)

    def append_unseen(self, name: str, rows: DataFrame, *key_cols: str) -> DataFrame:
        """Append the rows whose key is not already in the table. ``rows`` must be unique by key.

        The first key column must be an integer. The table is scanned only over that column's range in ``rows``.
        """
        if name in self:
            min_key, max_key = rows.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
            keys_in_range_df = (
                self.read(name)
                .filter(F.col(key_cols[0]).between(min_key, max_key))
                .select(*key_cols)
            )
            # Semi-joining the existing keys first lets Spark broadcast a small batch instead of shuffling the table.
            duplicate_keys_df = keys_in_range_df.join(
                rows.select(*key_cols), list(key_cols), "left_semi"
            )
            rows = rows.join(duplicate_keys_df, list(key_cols), "left_anti").select(
                *rows.columns
            )
        return self.append(name, rows, key_cols)

    def rewrite(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the buckets that ``keys_df`` hashes to, and return the rewritten buckets.

        The result is written without repartitioning, so ``transform`` should join or group on the bucket columns.
        """
        table = self.tables[name]
        bucket_ids = table.buckets_of(keys_df)
        return self._replace_buckets(
            name,
            bucket_ids,
            transform(table.dealt(self._scan_buckets(table, bucket_ids))),
        )

    def replace_keys(self, name: str, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Delete the rows matching ``keys_df`` and insert ``rows``.

        ``keys_df`` must be materialized and include every key in ``rows``. Returns all rows of the rewritten buckets.
        """
        table = self.tables[name]
        return self.rewrite(
            name,
            keys_df,
            lambda df: union_copartitioned(
                table.select_keys(df, keys_df, listed=False), table.dealt(rows)
            ),
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        bucket_by: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        num_buckets: int | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Merge ``rows`` into a table by applying ``combine`` to their union with the existing rows.

        ``rows`` must be materialized, and the grouping key of ``combine`` must include ``bucket_by``.
        A missing table is created with ``replace``. Returns all rows of the rewritten buckets.
        """
        if name not in self:
            return self.replace(name, combine(rows), bucket_by, num_buckets, sort_by)
        table = self.tables[name]
        return self.rewrite(
            name,
            rows,
            lambda df: combine(table.dealt(union_copartitioned(df, table.dealt(rows)))),
        )

    def upsert_newer(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        order_by: Sequence[str],
        bucket_by: Sequence[str] = (),
        num_buckets: int | None = None,
    ) -> DataFrame:
        """Upsert and return the rows that have a new key or are newer than the existing row by ``order_by``.

        A new table is bucketed on ``bucket_by`` and sorted by the key, or bucketed on the key if none is given.
        ``rows`` must be unique by key, and the key must functionally determine the table's bucket columns.
        """
        if name not in self:
            return self.replace(
                name,
                rows,
                bucket_by or key_cols,
                num_buckets,
                key_cols if bucket_by else (),
            )
        table = self.tables[name]
        key_cols = list(dict.fromkeys([*key_cols, *table.bucket_by]))
        incoming_df = stage_bucketed(
            table.dealt(rows), name, table.bucket_by, table.buckets
        )
        bucket_ids = table.buckets_of(incoming_df)
        existing_df = self._scan_buckets(table, bucket_ids)
        newer_df = filter_newer_records(incoming_df, existing_df, key_cols, order_by)
        union_df = table.dealt(
            union_copartitioned(
                existing_df, table.dealt(newer_df).withColumn("_new", F.lit(True))
            )
        )
        flagged_df = union_df.withColumn(
            "_replaced",
            F.lead("_new").over(Window.partitionBy(*key_cols).orderBy("_new")),
        )
        self._replace_buckets(
            name,
            bucket_ids,
            flagged_df.filter(F.isnull("_replaced")).select(*existing_df.columns),
        )
        return newer_df

    def attach(self, name: str) -> str:
        """Register an attachment, replacing any of the same name, and return a new path to write it to."""
        self.attachments[name] = f"{self.draft_id}/{name}"
        return self.path(name)

    def commit(self, **notes: Any) -> Version:
        """Publish the draft."""
        return self._record(self.store.manifest_path(self.number), notes)

    def refuse(self, **notes: Any) -> Version:
        """Record the draft as rejected without making it visible to readers."""
        return self._record(f"{self.store.root}/refused/{self.draft_id}.json", notes)

    def _replace_buckets(
        self, name: str, bucket_ids: set[int], rows: DataFrame
    ) -> DataFrame:
        table = self.tables[name]
        new_parts = self._write(name, table, rows) if bucket_ids else []
        self.tables[name] = replace(
            table,
            parts=[part for part in table.parts if part.bucket not in bucket_ids]
            + new_parts,
        )
        return self._scan(table, new_parts)

    def _write(
        self, name: str, table: Table, rows: DataFrame, compact: bool = False
    ) -> list[Part]:
        folder = f"{self.draft_id}/{name}-{uuid.uuid4().hex[:8]}"
        path, parts = self.store.data_path(folder), [Part(folder)]
        if table.buckets:
            bucketed_df = rows.withColumn("bucket", table.bucket())
            write_buckets(
                bucketed_df,
                path,
                table.buckets,
                table.bucket_by,
                table.sort_by,
                folders=["bucket"],
            )
            bucket_ids = (
                int(subdir.rpartition("=")[2])
                for subdir in filesystem.matches(self.store.spark, f"{path}/*=*")
            )
            parts = [
                Part(f"{folder}/bucket={bucket_id}", bucket_id)
                for bucket_id in bucket_ids
            ]
        else:
            rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(
                path
            )
        self.store.written.update([folder, *(part.folder for part in parts)])
        return parts

    def _record(self, path: str, notes: dict[str, Any]) -> Version:
        manifest = {
            name: getattr(self, name)
            for name in ("number", "draft_id", *_INHERITED_KEYS)
        }
        filesystem.create_text(
            self.store.spark,
            path,
            json.dumps({"notes": notes, **manifest}, default=asdict),
        )
        return Version.load(self.store, path)


class Store:
    """A directory of versioned tables. ``root`` defaults to a scratch directory.

    ``written`` tracks the directories under ``data`` created by this instance's drafts.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark, "store")
        self.written: set[str] = set()

    def __contains__(self, name: str) -> bool:
        version = self.current()
        return version is not None and name in version

    def manifest_path(self, version_number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/versions/{version_number:010d}.json"

    def data_path(self, folder: str) -> str:
        """Return the full path of a directory listed in a manifest."""
        return f"{self.root}/data/{folder}"

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        path = filesystem.last_glob_match(self.spark, f"{self.root}/versions/*.json")
        return Version.load(self, path) if path else None

    def latest(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing is published in {self.root}")
        return version

    def version(self, version_number: int) -> Version:
        """Load a published version. Version numbers start at 1."""
        if version_number <= (retired := self.last_retired()):
            raise RetiredVersionError(
                f"Version {version_number} of {self.root} is retired; the oldest kept is {retired + 1}"
            )
        return Version.load(self, self.manifest_path(version_number))

    def last_retired(self) -> int:
        """Return the highest retired version number, or 0 if none is retired."""
        return int(
            (
                filesystem.last_glob_match(self.spark, f"{self.root}/retired/[0-9]*")
                or "0"
            ).rpartition("/")[2]
        )

    def retire_through(self, version_number: int) -> None:
        """Mark the given version and all earlier ones as no longer readable, without deleting their files."""
        if version_number > self.last_retired():
            filesystem.create_text(
                self.spark, f"{self.root}/retired/{version_number:010d}", ""
            )

    def refused(self) -> list[Version]:
        """Return the rejected drafts."""
        return [
            Version.load(self, path)
            for path in filesystem.matches(self.spark, f"{self.root}/refused/*.json")
        ]

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table from the current version. Use ``current`` for a consistent snapshot of several tables.

        If the table is not yet published, return an empty DataFrame with schema ``if_absent``, or raise if none is given.
        """
        if if_absent is None or name in self:
            return self.latest().read(name)
        return self.spark.createDataFrame([], if_absent)

    def begin(self, inherit: bool = True) -> Draft:
        """Start a draft of the next version, based on the current one unless ``inherit`` is false."""
        base = self.current()
        version_number = base.number + 1 if base else 1
        inherited_fields = (
            {name: getattr(base, name) for name in _INHERITED_KEYS}
            if base and inherit
            else {}
        )
        return Draft(
            self,
            version_number,
            f"{version_number:010d}-{uuid.uuid4().hex[:12]}",
            **inherited_fields,
        )

    def publish(self, **tables: DataFrame) -> Version:
        """Overwrite the given tables in a single commit."""
        draft = self.begin()
        draft.replace_all(**tables)
        return draft.commit()

    def require_empty(self) -> "Store":
        """Check that nothing is published and return the store, for jobs whose versions must start at 1."""
        if self.current():
            raise FileExistsError(f"{self.root} already holds published versions")
        return self

"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import get_shuffle_partitions
from epipanel.sources.filesystem import create_temporary_folder, temporary_folder
from epipanel.sources.parquet import COMPACT_WRITE_OPTIONS, read_buckets, write_buckets

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epipanel-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that lasts until the application ends."""
    return create_temporary_folder(spark, get_shared_folder(spark), f"epipanel-{label}")


def stage(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    ``compact`` selects an encoding suited to time series sorted by date.
    """
    return _materialize_to_parquet(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows", compact
    )


def stage_bucketed(
    df: DataFrame, label: str, bucket_by: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Stage a DataFrame just joined or grouped on ``bucket_by``, so later joins on those columns do not shuffle it.

    ``num_buckets`` should match its partition count and defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    write_buckets(df, path, num_buckets, bucket_by)
    return read_buckets(spark, path, df.schema.toDDL(), num_buckets, bucket_by)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like ``stage``, and delete its tables on exit."""
    table_ids = itertools.count()
    with temporary_folder(
        spark, get_shared_folder(spark), f"epipanel-{label}"
    ) as temp_dir:
        yield lambda df: _materialize_to_parquet(df, f"{temp_dir}/{next(table_ids)}")


def _materialize_to_parquet(
    df: DataFrame, path: str, compact: bool = False
) -> DataFrame:
    df.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Apply NumPy kernels to a text column in batches of bounded byte size.

Null texts are passed to the kernel as empty strings. A text is never split across kernel
calls, so a task's memory is bounded by the batch size plus a multiple of its longest text.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Small enough for a kernel's temporary arrays to fit in the CPU cache.
CACHED_BYTES = 256 << 10

Kernel = Callable[..., Sequence]


def map_text_batches(
    text: Column | str, kernel: Kernel, schema_ddl: str, max_bytes: int = BATCH_BYTES
) -> Column:
    """Return a ``schema_ddl`` struct for each text. ``kernel`` maps an array of texts to one sequence per field."""
    schema = _prepare_arrow_batches(schema_ddl)

    # Spark runs multiple scalar UDFs in one Python worker, whereas iterator UDFs would each need their own.
    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(texts[chunk]), schema)
            for chunk in slice_by_bytes(texts, max_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    return F.arrow_udf(apply_kernel, StructType.fromDDL(schema_ddl))(
        _sanitize_text(text)
    )


def aggregate_text_batches(
    df: DataFrame, kernel: Kernel, schema_ddl: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each batch, producing any number of rows that match ``schema_ddl``.

    The kernel receives every column of ``df``. The first must be the text column.
    """
    schema = _prepare_arrow_batches(schema_ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.column(0), max_bytes):
                yield _to_record_batch(kernel(*batch[chunk].columns), schema)

    text_col, *other_cols = df.columns
    return df.select(_sanitize_text(text_col).alias(text_col), *other_cols).mapInArrow(
        apply_kernel, schema_ddl
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts whose start offsets are within ``max_bytes`` of each other."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes))
        yield slice(start, end)
        start = end


def _prepare_arrow_batches(schema_ddl: str) -> pa.Schema:
    """Convert ``schema_ddl`` to an Arrow schema, and set the session's Arrow batch size limit if it is unset."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

"""Split a table into size-bounded shards by extendible hashing, using only DataFrame operations.

Each row's address is a string of hash bits. A bucket holds the rows whose address starts with its
prefix. A bucket over the size limit splits in two on the next bit, leaving other buckets unchanged.
A directory keyed by fixed-length prefixes maps each address to its bucket. Adding rows can therefore
only move an existing row into a child of its current bucket.

Prefixes are encoded as integers with a leading 1 bit: 1 is the whole table, and 2 and 3 are its halves.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import passthrough_struct, join_lookup
from epipanel.sources.scratch import stage

MAX_SHARD_BYTES = 64 << 20

# The high bits of an address come from the key's hash. The rest are a salt to separate rows with the same key.
KEY_BITS = 36
ADDRESS_BITS = 62

# Extra directory depth beyond what uniformly filled buckets would need, so one pass is almost always enough.
SPARE_BITS = 2

SHARD_COLUMNS = (
    "shard_id",
    "shard_depth",
    "shard_prefix",
    "shard_bytes",
    "shard_rows",
    "oversized",
)


def assign_shards(
    df: DataFrame, key: str, size: Column, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Assign each row to a shard so that the total ``size`` per shard is at most ``max_bytes``.

    Adds ``shard_id``, ``shard_depth``, ``shard_prefix`` (a bit string), ``shard_bytes``, ``shard_rows``
    and ``oversized``, replacing existing columns with those names. A single row over the limit gets
    its own shard, flagged ``oversized``. Null sizes count as 0, and null keys are hashed like any
    other key. Rows with the same key, including duplicates, share a shard unless their combined size
    exceeds the limit, in which case they are split too. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    key_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS) + (1 << KEY_BITS)
    pending = df.select(
        passthrough_struct(df, *SHARD_COLUMNS),
        F.shiftleft(key_bits, ADDRESS_BITS - KEY_BITS).alias("address"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"),
    )
    sizes = stage(pending.drop("row"), "sizes")
    depths = range(
        min(
            _estimate_split_bits(sizes.agg(F.sum("bytes")).first()[0], max_bytes),
            KEY_BITS,
        )
        + 1
    )
    assigned_dfs = []
    while True:
        directory = stage(_build_shard_directory(sizes, depths, max_bytes), "directory")
        keyed = pending.withColumn("entry", _directory_key(depths))
        joined = join_lookup(keyed, directory, "entry", ["row", F.spark_partition_id()])
        assigned_dfs.append(
            joined.filter(F.col("shard").isNotNull()).select("row", "shard.*")
        )
        (max_entry_bytes,) = (
            directory.filter(F.col("shard").isNull()).agg(F.max("entry_bytes")).first()
        )
        if max_entry_bytes is None:
            break
        pending = sizes = stage(
            _salt_addresses(joined.filter(F.col("shard").isNull()), depths), "unsplit"
        )
        max_depth = max(depths[-1], KEY_BITS) + _estimate_split_bits(
            max_entry_bytes, max_bytes
        )
        depths = range(depths.stop, min(max_depth, ADDRESS_BITS) + 1)

    prefix = F.substring(F.bin("shard_id"), 2, ADDRESS_BITS)
    return reduce(DataFrame.union, assigned_dfs).select(
        "row.*",
        "shard_id",
        F.length(prefix).alias("shard_depth"),
        prefix.alias("shard_prefix"),
        "shard_bytes",
        "shard_rows",
        (F.col("shard_bytes") > max_bytes).alias("oversized"),
    )


def write_shards(
    df: DataFrame, key: str, size: Column, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to ``<path>/shard_id=<id>``, and return the table as written.

    The path must not exist yet.
    """
    sharded = assign_shards(df, key, size, max_bytes).drop(*SHARD_COLUMNS[1:])
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _estimate_split_bits(total_bytes: int | None, max_bytes: int) -> int:
    return math.ceil((total_bytes or 0) / max_bytes).bit_length() + SPARE_BITS


def _directory_key(depths: range) -> Column:
    return F.shiftright("address", ADDRESS_BITS - depths[-1])


def _build_shard_directory(
    sizes: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Map each prefix in use at the maximum depth to its shortest prefix that needs no split, or null if there is none."""
    totals = F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    entries = sizes.groupBy(_directory_key(depths).alias("entry")).agg(*totals)
    prefixes = F.array(*(F.shiftright("entry", depths[-1] - depth) for depth in depths))
    entry_prefixes = entries.withColumn("shard_id", F.explode(prefixes))
    buckets = entry_prefixes.groupBy("shard_id").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")
    )
    cannot_split = (F.col("shard_rows") == 1) | (F.col("shard_id") >= 1 << ADDRESS_BITS)
    eligible_buckets = buckets.filter(
        (F.col("shard_bytes") <= max_bytes) | cannot_split
    )
    eligible_buckets = stage(
        eligible_buckets.select(
            "shard_id", F.struct(*eligible_buckets.columns).alias("shard")
        ),
        "buckets",
    )
    candidates = join_lookup(
        entry_prefixes, eligible_buckets, "shard_id", ["entry"], "left"
    )
    return candidates.groupBy("entry").agg(
        F.min("shard").alias("shard"), F.max("bytes").alias("entry_bytes")
    )


def _salt_addresses(df: DataFrame, depths: range) -> DataFrame:
    """Fill the unused low address bits with a per-row salt. The result is nondeterministic until materialized."""
    salt_bits = ADDRESS_BITS - max(depths[-1], KEY_BITS)
    salt = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - salt_bits
    )
    base_address = F.shiftleft(F.shiftright("address", salt_bits), salt_bits)
    return df.select("row", (base_address + salt).alias("address"), "bytes")

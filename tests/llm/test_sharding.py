import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from epipanel.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_dataframe
from tests.support import tuples


def make_sized_dataframe(spark, rows):
    return make_dataframe(spark, rows, key=pa.int64(), bytes=pa.int64())


def split_while_oversized(rows, max_bytes, prefix=""):
    """Map each key to its shard prefix by recursively splitting oversized buckets of (key, size, hash bits) rows."""
    if len(rows) == 1 or sum(size for _, size, _ in rows) <= max_bytes:
        return {key: prefix for key, _, _ in rows}
    splits = (
        (prefix + bit, [row for row in rows if row[2].startswith(prefix + bit)])
        for bit in "01"
    )
    return {
        key: leaf
        for child, bucket in splits
        for key, leaf in split_while_oversized(bucket, max_bytes, child).items()
    }


def test_only_oversized_buckets_split(spark):
    rng = random.Random(0)
    df = make_sized_dataframe(
        spark,
        [(key, rng.choice([0, 5, 20, 20, 60, 400])) for key in range(1_500)]
        + [(None, 2_000)],
    )
    hashed_rows = df.select(
        "key", "bytes", F.lpad(F.bin(F.xxhash64("key")), 64, "0")
    ).collect()
    sharded_rows = assign_shards(df, "key", F.col("bytes"), 1_000).collect()
    assert {row.key: row.shard_prefix for row in sharded_rows} == split_while_oversized(
        hashed_rows, 1_000
    )
    assert len({row.shard_depth for row in sharded_rows}) > 3
    assert [(row.key, row.shard_rows) for row in sharded_rows if row.oversized] == [
        (None, 1)
    ]


def test_hot_key_is_split_across_shards(spark, salted_joins):
    df = make_sized_dataframe(
        spark,
        [(7, 10)] * 1_000 + [(key, 10) for key in range(10, 2_010)] + [(1, None)] * 2,
    )
    shards = defaultdict(list)
    for row in assign_shards(df, "key", F.col("bytes"), 500).collect():
        shards[row.shard_id, row.shard_bytes, row.shard_rows].append(row)
    assert all(
        (sum(row.bytes or 0 for row in rows), len(rows)) == metadata[1:]
        for metadata, rows in shards.items()
    )
    assert max(size for _, size, _ in shards) <= 500
    assert Counter(row.key for rows in shards.values() for row in rows) == Counter(
        row.key for row in df.collect()
    )


def test_preserves_other_columns_and_uses_no_python_udfs(spark, capsys):
    sharded_df = assign_shards(
        make_sized_dataframe(spark, [(1, 1)]).withColumn("shard_id", F.lit("old")),
        "key",
        F.col("bytes"),
    )
    assert sharded_df.columns == ["key", "bytes", *CONFLICTING_COLUMNS, *SHARD_COLUMNS]
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert (
        assign_shards(make_sized_dataframe(spark, []), "key", F.col("bytes")).collect()
        == []
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    docs_df = documents(spark, [None, "", *["ten bytes."] * 40]).select(
        "doc_id", "text"
    )
    written_df = write_shards(
        docs_df, "doc_id", F.octet_length("text"), str(tmp_path / "shards"), 100
    )
    assert tuples(written_df.drop("shard_id")) == tuples(docs_df)
    shard_dirs = list((tmp_path / "shards").glob("shard_id=*"))
    assert len(shard_dirs) >= 4 and all(
        len(list(shard_dir.glob("part-*"))) == 1 for shard_dir in shard_dirs
    )

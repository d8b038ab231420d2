"""Run streams with incremental input and injected failures, comparing with batch SQL after each increment."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from epipanel.sources.store import Store
from epipanel.streaming import feed, revisions
from tests.datasets import edge_case_tables, day, moment, table
from tests.support import tuples

STREAMED_TABLES = ("testing_feed", "series_revisions", "feed_revisions")
TABLES = edge_case_tables(seed=1)


def write_stream_file(folder: Path, name: str, arrow_table) -> None:
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_stream_half(folder: Path, half: int) -> None:
    """Write one half of each streamed table. Static tables are written in full with the first half.

    The edge-case rows are in random order, so the second half has many late-arriving and redelivered rows.
    """
    for name, arrow_table in TABLES.items():
        if name in STREAMED_TABLES:
            write_stream_file(folder, name, arrow_table[half::2])
        elif half == 0:
            write_stream_file(folder, name, arrow_table)


def test_every_feed_row_is_counted_or_quarantined(spark, awkward, tmp_path):
    (valid_count,) = (
        feed.stream_feed_daily_totals(spark, awkward, str(tmp_path))
        .groupBy()
        .sum("feed_rows")
        .first()
    )
    quarantined_df = Store(spark, str(tmp_path)).read("daily_totals_quarantine")
    assert (
        valid_count + quarantined_df.count()
        == edge_case_tables()["testing_feed"].num_rows
    )
    assert tuples(quarantined_df.select("reason").distinct()) == [
        ("bad_date",),
        ("missing_code",),
    ]


def test_late_revision_merges_two_sessions(spark, tmp_path):
    def ingest_revisions(*minutes):
        base_row = {
            "metric": "deaths",
            "country_region": "Land",
            "series_date": day(1),
            "received_at": moment(999),
        }
        rows = [
            {**base_row, "revision_id": minute, "issued_at": moment(minute)}
            for minute in minutes
        ]
        write_stream_file(
            tmp_path / "in", "series_revisions", table("series_revisions", rows)
        )
        sessions_df = revisions.stream_revision_sessions(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )
        return tuples(sessions_df.select("revisions"))

    assert ingest_revisions(5, 65) == [(1,), (1,)]
    assert ingest_revisions(35, 65) == [(3,)]

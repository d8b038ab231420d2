from pathlib import Path

import pytest

from epipanel import cli
from epipanel.jobs.overlay import refresh_from_deliveries
from epipanel.reports.dashboard import growth_history, map_layer
from epipanel.sources.store import Store
from tests.datasets import day, lines_table, valid_tables, table, write_inputs
from tests.support import tuples


def read_exported_files(root: str) -> dict[Path, bytes]:
    return {
        file: file.read_bytes()
        for file in Path(root, "exports").rglob("*")
        if file.is_file()
    }


def test_refresh_overlays_deliveries_and_quarantines_invalid_lines(spark, tmp_path):
    header = "Province/State,Country/Region,Lat,Long,1/30/24,1/30/99"
    files = {
        1: ("deaths", [header, ",Land A,,,500,1", ",Land B,,,12.0,1"]),
        2: ("deaths", [header, ",Land A,,,3,", ",Land A,,,4,", ",Land B,,,many,"]),
        3: (
            "feed",
            [
                "iso_code,location,date,total_tests",
                "AAA,Land A,2024-01-30,9000",
                "BBB,Land B,2024-01-30,",
            ],
        ),
        4: ("groups", ["iso2\tcountry_group", "AA\tSouth"]),
    }
    data_dir = write_inputs(
        tmp_path / "in", valid_tables() | {"raw_file_lines": lines_table(files)}
    )
    history_df = refresh_from_deliveries(spark, data_dir, str(tmp_path / "out")).filter(
        "lu_id < 2 AND day(date) = 30"
    )
    actual_df = history_df.select(
        "lu_id", "deaths", "tested", "country_group", "published"
    )
    assert tuples(actual_df) == [(0, 7, 9_000, "South", True), (1, 12, 3_000, "", True)]
    snapshot = Store(spark, str(tmp_path / "out")).current()
    reject_counts = (
        snapshot.read(name).groupBy("reason").count()
        for name in ("quarantined_lines", "skipped_cells")
    )
    assert list(map(tuples, reject_counts)) == [
        [("bad_count", 1)],
        [("before_first_day", 4)],
    ]
    assert snapshot.read("delivered_files").count() == 4


def test_cli_lists_and_runs_jobs(spark, sound, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "location_drilldown" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "run",
                "location_drilldown",
                "--input",
                sound,
                "--lu-id",
                "1",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert tuples(
        spark.read.parquet(result_path).groupBy("country_region").sum("new_confirmed")
    ) == [("Land B", 600)]
    with pytest.raises(SystemExit, match="--seed"):
        cli.main(["run", "map_layer", "--input", sound, "--seed", "1"])

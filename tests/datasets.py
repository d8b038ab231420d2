"""Small input datasets. All names, figures and malformed lines here are synthetic test data."""

import csv
import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epipanel.plans.cases import METRICS
from epipanel.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NAN, INFINITY = float("nan"), float("inf")


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=number - 1)


def moment(minutes: float) -> dt.datetime:
    """Return the timestamp at the given offset in minutes from 1 April 2024, 00:00 UTC."""
    return dt.datetime(2024, 4, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=minutes)


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table with the named schema. Columns omitted from a row are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    )


def wide_table(days: list[dt.date], rows: list[tuple]) -> pa.Table:
    """Build a wide table from (country, province, counts) rows with one count per day."""
    id_fields = [("province_state", pa.string()), ("country_region", pa.string())]
    id_fields += [("lat", pa.float64()), ("lon", pa.float64())]
    headers = [f"d_{date.month}_{date.day}_{date:%y}" for date in days]
    records = [
        {
            "country_region": country,
            "province_state": province,
            **dict(zip(headers, counts, strict=True)),
        }
        for country, province, counts in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([*id_fields, *((header, pa.int64()) for header in headers)])
    )


def write_inputs(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write the given tables as Parquet, with an empty table for every other input."""
    empty_tables = {name: table(name, []) for name in SCHEMAS}
    empty_tables |= {
        f"wide_{metric}": wide_table([day(1), day(2)], []) for metric in METRICS
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in (empty_tables | tables).items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def rewrite_inputs(data_dir: str, **tables: pa.Table) -> None:
    """Overwrite the given tables in an input directory, leaving the other files untouched."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, Path(data_dir, f"{name}.parquet"))


def valid_tables() -> dict[str, pa.Table]:
    """Build inputs that pass every check: six countries with an ISO code and two ships without, over 30 days."""
    days = [day(number) for number in range(1, 31)]
    codes = {
        **{f"Land {letter}": letter * 3 for letter in "ABCDEF"},
        "Ship One": None,
        "Ship Two": None,
    }

    def build_wide_table(per_day: int) -> pa.Table:
        rows = [
            (name, None, [per_day * scale * n for n in range(1, 31)])
            for scale, name in enumerate(codes, start=1)
        ]
        return wide_table(days, rows)

    lookup = [
        {
            "uid": 10 * i,
            "iso2": code and code[:2],
            "iso3": code,
            "country_region": name,
            "population": 50_000,
        }
        for i, (name, code) in enumerate(codes.items())
    ]
    feed = [
        {
            "iso_code": code,
            "location_name": name,
            "report_date": str(date),
            "total_tests": 100.0 * day_number if day_number % 5 == 0 else None,
            "fetched_at": moment(day_number),
        }
        for name, code in codes.items()
        for day_number, date in enumerate(days, start=1)
    ]
    return {
        "wide_confirmed": build_wide_table(10),
        "wide_recovered": build_wide_table(2),
        "wide_deaths": build_wide_table(1),
        "location_lookup": table("location_lookup", lookup),
        "country_groups": table(
            "country_groups", [{"iso2": "AA", "country_group": "North"}]
        ),
        "testing_feed": table("testing_feed", feed),
    }


# Country, province and ISO3 code of each location in the edge-case inputs.
LOCATIONS = [
    ("Union", "East", "UNI"),
    ("Union", "West", "UNI"),
    ("Union", None, "UNI"),
    ("Isles", None, "ISL"),
    ("Isles", "East", "ISL"),
    ("Isles", "Far\tAway", "ISL"),
    ("isles", "", "isl"),
    (' Realm, "Free" \\ Zone ', None, "NA"),
    ("Two\nLines", "Carriage\rReturn", "TWO"),
    ("#Hash", None, "HSH"),
    ("#Hash", "#Tag", "HSH"),
    ("Ωρμέν", None, "ΩΡΜ"),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER A}land", None, "FWA"),
    ("\N{GOTHIC LETTER AHSA}land", None, "GOT"),
    ("missing", None, "MIS"),
    ("Blank Code", None, ""),
    ("Silent Île", None, "SIL"),
    ("Ship", None, None),
]
REPORTERS = [
    (code, country)
    for country, province, code in LOCATIONS
    if code != "SIL" and not province
] + [
    ("UNI", "Union East"),
    ("UNI", None),
    ("TWO", "missing"),
    ("missing", "Nowhere"),
    ("X_SIL", " SILENT Ile"),
    ("X_SHIP", "Shoe"),
    ("X_SHIP", "Isles"),
    ("X_NONE", ""),
    ("ISL ", "Shoe"),
]


def edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Build inputs with every edge case the jobs must handle, at a much higher rate than in real data."""
    rng = random.Random(seed)
    aliases = {"Isles": "The Isles", "isles": "The Isles", "Atlantis": "Sunk"}
    groups = [
        ("UN", "North"),
        ("IS", "South"),
        ("IS", "North"),
        ("IS", "North"),
        (None, "Afloat"),
        ("NA", None),
    ]
    groups += [("ZZ", "Stale"), ("", "Blank"), (None, None)]
    return {
        **{f"wide_{metric}": _edge_case_wide(rng, metric) for metric in METRICS},
        "location_lookup": _edge_case_lookup(rng),
        "country_groups": table(
            "country_groups",
            [{"iso2": code, "country_group": name} for code, name in groups],
        ),
        "map_aliases": pa.table(
            {
                "country_region": list(aliases),
                "country_region_map": list(aliases.values()),
            }
        ),
        "collapse_list": table(
            "collapse_list",
            [{"country_region": "Union"}, {"country_region": "Atlantis"}],
        ),
        "testing_feed": _edge_case_feed(rng),
        "series_revisions": _edge_case_series_revisions(rng),
        "feed_revisions": _edge_case_feed_revisions(rng),
        "raw_file_lines": lines_table(EDGE_CASE_FILES),
    }


def lines_table(files: dict[int, tuple[str, list[str | None]]]) -> pa.Table:
    """Build raw_file_lines from each file's kind and lines; None skips a line. Only header rows have a reliable kind."""
    rows = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "file_kind": kind if line_no % 3 != 2 else "feed",
            "file_name": f"{kind}_{file_id}.txt",
            "line_text": line,
        }
        for file_id, (kind, lines) in files.items()
        for line_no, line in enumerate(lines)
        if line is not None
    ]
    return table("raw_file_lines", rows)


BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_ID_HEADER = "Province/State,Country/Region,Lat,Long"
EDGE_CASE_FILES = {
    1: (
        "confirmed",
        [
            f'{BOM}{WIDE_ID_HEADER},1/2/24,"01/03/24",12/31/69,1/1/68\r',
            ',"Realm, ""Free""",x,y,1,12.0,,-3\r',
            '"", NA ,,,"7","",0,999999999999999999',
            ",,,,,,,",
            "",
            ",Short,0,0,1",
            ",Long,0,0,1,2,3,4,5",
            ',"Open,0,0,1,2,3,4',
            ',Mid"dle,0,0,1,2,3,4',
            ',"After"wards,0,0,1,2,3,4',
            ",Text,0,0,1,many,3,4",
            ",Fraction,0,0,1,2.5,3,4",
            ",Padded,0,0, 1,2,3,4",
            ",Huge,0,0,1,2,3,1000000000000000000",
            ",Twice,0,0,1,2,3,4\r\r",
        ],
    ),
    2: (
        "confirmed",
        [f"{WIDE_ID_HEADER},1/3/24,01/03/24,1/4/24", ",Repeated,0,0,1,2,3"],
    ),
    3: ("confirmed", [f'{WIDE_ID_HEADER},"1/5/24', ",Broken,0,0,1"]),
    4: (
        "confirmed",
        [f"{WIDE_ID_HEADER},2/30/24,Notes,,1/5/2024,1/5/24", ",Undated,0,0,1,2,3,4,5"],
    ),
    5: ("deaths", [WIDE_ID_HEADER, ",Dayless,0,0"]),
    6: ("deaths", ["Province/State", "Narrow"]),
    7: ("recovered", [None, ",Headless,0,0,1"]),
    8: (
        "lookup",
        [
            f"{BOM}UID,iso2,iso3,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key,Population",
            '-5,NA,NAM,,,Newland,1.5,-2e1,"New, ""land""",100',
            "-5,NB,NAM,,,Newland,.5,5.,,",
            "3,,,,,Union,,,,",
            ",AA,AAA,,,No Uid,,,,",
            "8,AA,AAA,,,,,,,",
            "9.0,AA,AAA,,,Float Uid,,,,",
            "10,AA,AAA,,,Endless,1e999,,,",
            "11,AA,AAA,,,Not A Number,NaN,,,",
            "12,AA,AAA,,,Suffix,1d,,,",
            "13,AA,AAA,,,Many,,,,1e3",
        ],
    ),
    9: (
        "lookup",
        [
            "Country_Region,UID,UID,Other\r",
            "Swapped,3,x,y\r",
            "Later,1000,,\r",
            "Earlier,-900,,\r",
        ],
    ),
    10: (
        "feed",
        [
            "date,extra,total_tests,iso_code,total_tests",
            "2024-01-02,x,NaN,AAA,bad",
            "2024-01-02,x,1.5E3,,",
            ",,,,",
            "2024-1-2,x,1,AAA,",
            "2024-02-30,x,1,AAA,",
            '2024-01-02,x,"1,204",AAA,',
            "2024-01-02,x,inf,AAA,",
        ],
    ),
    11: ("feed", ['iso_code,"location', "AAA,Anywhere"]),
    12: ("feed", ["location", "", "Alone", "Alone"]),
    13: (
        "groups",
        [
            'iso2\t"broken',
            'NA\t"Rim, ""Outer"""\r',
            "\tAfloat",
            "AA\tNorth",
            "AA",
            "AA\tb\tc",
            'AA\t"x',
        ],
    ),
    14: ("groups", ["iso2\tcountry_group", "AA\tSouth", "AA\t", '"A\tA"\t B ', "\t"]),
    15: ("notes", ["a,b", "1,2"]),
}


def _edge_case_wide(rng: random.Random, metric: str) -> pa.Table:
    missing_days = {"confirmed": {9}, "recovered": {9, 20}, "deaths": {9, 45}}[metric]
    days = [day(number) for number in range(1, 46) if number not in missing_days]

    def generate_counts() -> list[int | None]:
        total = 0
        step = rng.choice([3, 40, 10**9])
        counts = []
        for _ in days:
            total += rng.choice([0, 0, step, step, step, 30 * step, -step]) // (
                1 + 3 * METRICS.index(metric)
            )
            counts.append(rng.choice([total] * 12 + [None, -1]))
        return counts

    locations = [(country, province) for country, province, _ in LOCATIONS]
    locations += [
        ("Isles", ""),
        (None, "Adrift"),
        ("Unlisted", None),
        ("Union", metric),
        (f"Only {metric}", None),
    ]
    rows = [(*location, generate_counts()) for location in locations] + [
        ("Blank", None, [None] * len(days))
    ]
    wide = wide_table(days, rows)
    return wide.select([*range(4), *rng.sample(range(4, wide.num_columns), len(days))])


def _edge_case_lookup(rng: random.Random) -> pa.Table:
    locations = [
        *LOCATIONS,
        ("Isles", "East", "ISL"),
        ("Isles", "East", "UNI"),
        ("Only confirmed", None, "HSH"),
    ]
    locations += [
        ("Blank", "", "BLK"),
        ("Unused", None, "UNU"),
        ("Newland", None, "GOT"),
        ("Only deaths", None, "NA"),
    ]
    uids = [3, -(2**62), 2**62, 2**62 + 1, *range(100, 100 + 7 * len(locations), 7)]
    rows = [
        {
            "uid": uid,
            "iso2": code and code[:2],
            "iso3": code,
            "admin2": rng.choice([None, "", "District"]),
            "province_state": province,
            "country_region": country,
            "lat": rng.choice([None, 1e-5, -12.0, 45.678, NAN]),
            "combined_key": f"{province}, {country}",
            "population": rng.choice([None, 0, -5, 1_000, 1_000, 77_777, 3 * 10**9]),
        }
        for uid, (country, province, code) in zip(
            uids, rng.sample(locations, len(locations)), strict=False
        )
    ]
    return table("location_lookup", rows)


def _edge_case_feed(rng: random.Random) -> pa.Table:
    rows = []
    for code, name in REPORTERS:
        report_probability = rng.choice([0, 0.03, 0.3, 0.9])
        for day_number in range(-3, rng.choice([30, 48, 48, 48])):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                total_tests = rng.choice([1, 1, 1, 1, -1]) * (
                    100 * (day_number + 5) + rng.randrange(400) / 2
                )
                missing_value = rng.choice([None, NAN, 0.0, INFINITY, -INFINITY])
                invalid_dates = [
                    None,
                    "",
                    "2024-02-30",
                    "2024-1-5",
                    " 2024-01-05",
                    "05/01/2024",
                    "2024-01-05\n",
                ]
                fetch_day = day_number - 91 + rng.choice([-1, 0, 0, 9])
                rows.append(
                    {
                        "iso_code": code,
                        "location_name": name,
                        "report_date": (
                            str(day(day_number))
                            if rng.random() < 0.97
                            else rng.choice(invalid_dates)
                        ),
                        "total_tests": (
                            total_tests
                            if rng.random() < report_probability
                            else missing_value
                        ),
                        "total_cases": rng.choice(
                            [None, NAN, 0.0, 0.0, 3.0, 40.0, 2.5, INFINITY]
                        ),
                        "hospital_patients": rng.choice([None] * 5 + [0.0, 7.0]),
                        "tests_units": rng.choice(
                            [None] * 5 + ["", "people", "Samples"]
                        ),
                        "source_note": rng.choice(
                            [None] * 20 + ['a "note",\nin\ttwo\r\nlines\\']
                        ),
                        "fetched_at": moment(fetch_day * 1440 + rng.randrange(8) * 180),
                    }
                )
    return table("testing_feed", rng.sample(rows, len(rows)))


def _revision_log(rng: random.Random, name: str, changes: list[dict]) -> pa.Table:
    revision_ids = rng.sample(range(10_000), len(changes))
    offsets = [0, 0, 10, 40, 70.001, 100, 1439.99, 1440, 1470, 3000]
    rows = [
        {
            "revision_id": revision_id,
            "issued_at": moment(rng.choice(offsets)),
            "received_at": moment(5000),
            **change,
        }
        for revision_id, change in zip(revision_ids, changes, strict=True)
    ]
    rows += rng.sample(rows, len(rows) // 5)
    return table(name, rng.sample(rows, len(rows)))


def _edge_case_series_revisions(rng: random.Random) -> pa.Table:
    locations = [(country, province) for country, province, _ in LOCATIONS[:6]]
    locations += [
        ("Union", "New"),
        ("Newland", None),
        ("Newland", ""),
        ("Only deaths", None),
    ]
    locations += [("Unknown", "X"), (None, None)]
    changes = [
        {
            "metric": rng.choice([*METRICS * 6, "Confirmed", None]),
            **dict(
                zip(
                    ("country_region", "province_state"),
                    rng.choice(locations),
                    strict=True,
                )
            ),
            "series_date": rng.choice([*map(day, (-1, 9, 20, 44, 45, 46, 46)), None]),
            "cumulative": rng.choice([None, 0, 5, 5, 120, 10**10]),
        }
        for _ in range(500)
    ]
    return _revision_log(rng, "series_revisions", changes)


def _edge_case_feed_revisions(rng: random.Random) -> pa.Table:
    changes = [
        {
            **dict(
                zip(
                    ("iso_code", "location_name"),
                    rng.choice([*REPORTERS, ("SIL", None)]),
                    strict=True,
                )
            ),
            "report_date": rng.choice(
                [
                    *(str(day(number)) for number in (2, 25, 44, 46, 50)),
                    "2024-13-01",
                    None,
                ]
            ),
            "total_tests": rng.choice([None, NAN, 0.0, 2500.5, 9000.0]),
            "withdrawn": rng.random() < 0.3,
        }
        for _ in range(200)
    ]
    return _revision_log(rng, "feed_revisions", changes)

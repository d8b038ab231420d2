"""Parsers for delivered files stored as one text line per row, where each file has its own header.

Each header is parsed once into a small layout record, which is joined to the file's lines. Files of
any number, size and column order are therefore parsed in one pass, with large files split across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions import delimited
from epipanel.functions.dates import parse_iso_day, parse_short_day
from epipanel.operators.joins import skew_aware_join
from epipanel.operators.packed import unpack
from epipanel.operators.screening import (
    ValidationResult,
    with_pushdown_barrier,
    first_matching_condition,
)
from epipanel.plans.cases import METRICS
from epipanel.plans.dimension import LOOKUP_COLUMNS
from epipanel.sources.inputs import repartition_small_scan
from epipanel.sources.provider_files import FEED_HEADERS, LOOKUP_HEADERS, WIDE_HEADERS

# Uniquely identifies a line. Lines with a higher key were delivered later.
LINE_KEY = ("file_id", "line_no")

FEED_COLUMNS = (
    "iso_code",
    "location_name",
    "report_date",
    "total_cases",
    "total_tests",
)


@dataclass(frozen=True)
class FileFormat:
    """Parsing rules for one type of delivered file.

    ``layout`` derives the field count (``width``), a nullable ``file_fault`` and any metadata needed by
    ``parse`` from a file's ``header``. ``parse`` converts lines, split into ``fields``, to typed rows.
    """

    kinds: Sequence[str]
    layout: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], ValidationResult]
    separator: str = ","

    def files(self, raw_lines: DataFrame) -> DataFrame:
        """Return one layout row per file whose header line has a ``file_kind`` in ``kinds``."""
        headers_df = raw_lines.filter(
            (F.col("line_no") == 0) & F.col("file_kind").isin(*self.kinds)
        )
        fields = self._fields(delimited.without_byte_order_mark(F.col("line_text")))
        return self.layout(headers_df.withColumn("header", fields)).drop(
            "line_no", "line_text", "header"
        )

    def rows(self, raw_lines: DataFrame, files: DataFrame) -> ValidationResult:
        """Parse the given files into typed rows and rejected lines."""
        data_df = raw_lines.filter(F.col("line_no") != 0).select(*LINE_KEY, "line_text")
        lines = skew_aware_join(
            repartition_small_scan(data_df, LINE_KEY), files, ["file_id"], ["line_no"]
        )
        return self.parse(lines.withColumn("fields", self._fields(F.col("line_text"))))

    def _fields(self, line: Column) -> Column:
        return delimited.split_fields(
            delimited.without_carriage_return(line), self.separator
        )


def _validate_lines(lines: DataFrame, **reject_rules: Column) -> ValidationResult:
    format_rules = {
        "broken_quoting": F.isnull("fields"),
        "wrong_field_count": F.size("fields") != F.col("width"),
    }
    checked_df = with_pushdown_barrier(
        lines,
        reason=F.coalesce(
            "file_fault", first_matching_condition(format_rules | reject_rules)
        ),
    )
    rejected_df = checked_df.filter(F.isnotnull("reason")).select(
        *LINE_KEY, "file_name", "line_text", "reason"
    )
    return ValidationResult(checked_df.filter(F.isnull("reason")), rejected_df)


def _field(index: Column | int) -> Column:
    return delimited.text_or_null(F.get("fields", index))


def _fields_after_ids(fields_col: str) -> Column:
    return F.slice(fields_col, len(WIDE_HEADERS) + 1, F.array_size(fields_col))


def _wide_layout(files: DataFrame) -> DataFrame:
    reject_rules = {
        "broken_header": F.isnull("header"),
        "header_is_no_date": F.exists("days", F.isnull),
        "repeated_date_header": F.size(F.array_distinct("days")) < F.size("days"),
    }
    parsed_df = files.withColumn(
        "days", F.transform(_fields_after_ids("header"), parse_short_day)
    )
    return parsed_df.withColumns(
        {
            "width": F.array_size("header"),
            "file_fault": first_matching_condition(reject_rules),
        }
    )


def _parse_wide(lines: DataFrame) -> ValidationResult:
    parsed_df = lines.withColumn(
        "counts", F.transform(_fields_after_ids("fields"), delimited.whole_count)
    )
    num_non_empty = F.size(F.array_remove(_fields_after_ids("fields"), ""))
    accepted_df, rejected_df = _validate_lines(
        parsed_df, bad_count=F.size(F.array_compact("counts")) < num_non_empty
    )
    id_cols = [
        F.col("file_kind").alias("metric"),
        _field(1).alias("country_region"),
        _field(0).alias("province_state"),
    ]
    series_df = accepted_df.select(*LINE_KEY, *id_cols, "days", "counts")
    return ValidationResult(
        unpack(series_df, series_df.columns[:-2], cumulative="counts"), rejected_df
    )


def _layout_by_name(
    files: DataFrame, columns: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    indices = [
        (F.array_position("header", headers.get(name, name)) - 1)
        .cast("int")
        .alias(name)
        for name in columns
    ]
    header_error = F.when(F.isnull("header"), "broken_header")
    return files.withColumns(
        {
            "places": F.struct(*indices),
            "width": F.array_size("header"),
            "file_fault": header_error,
        }
    )


def _parse_by_name(
    lines: DataFrame,
    raw_cols: Mapping[str, Column],
    parsers: Mapping[str, Callable[[Column], Column]],
    required: Sequence[str] = (),
) -> ValidationResult:
    parsed_cols = {
        f"{name}_value": parse(F.col(name)) for name, parse in parsers.items()
    }
    reject_rules = {f"missing_{name}": F.isnull(name) for name in required}
    reject_rules |= {
        f"bad_{name}": F.isnotnull(name) & F.isnull(f"{name}_value") for name in parsers
    }
    accepted_df, rejected_df = _validate_lines(
        lines.withColumns(dict(raw_cols)).withColumns(parsed_cols), **reject_rules
    )
    typed_cols = [
        F.col(f"{name}_value" if name in parsers else name).alias(name)
        for name in raw_cols
    ]
    return ValidationResult(accepted_df.select(*LINE_KEY, *typed_cols), rejected_df)


def _parse_lookup(lines: DataFrame) -> ValidationResult:
    raw_cols = {name: _field(F.col("places")[name]) for name in LOOKUP_COLUMNS}
    parse_integer = delimited.whole_number
    parse_decimal = delimited.decimal_number
    parsers = {
        "uid": parse_integer,
        "lat": parse_decimal,
        "lon": parse_decimal,
        "population": parse_integer,
    }
    return _parse_by_name(lines, raw_cols, parsers, required=["uid", "country_region"])


def _parse_feed(lines: DataFrame) -> ValidationResult:
    raw_cols = {name: _field(F.col("places")[name]) for name in FEED_COLUMNS}
    totals = {
        name: F.when(F.lower(raw_cols[name]) != "nan", raw_cols[name])
        for name in ("total_cases", "total_tests")
    }
    parsers = {
        "report_date": parse_iso_day,
        **dict.fromkeys(totals, delimited.decimal_number),
    }
    accepted_df, rejected_df = _parse_by_name(lines, raw_cols | totals, parsers)
    return ValidationResult(
        accepted_df.withColumnRenamed("report_date", "date"), rejected_df
    )


def _groups_layout(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"width": F.lit(2), "file_fault": F.lit(None).cast("string")}
    )


def _parse_groups(lines: DataFrame) -> ValidationResult:
    accepted_df, rejected_df = _validate_lines(lines)
    return ValidationResult(
        accepted_df.select(
            _field(0).alias("iso2"), _field(1).alias("country_group"), *LINE_KEY
        ),
        rejected_df,
    )


WIDE_FILES = FileFormat(METRICS, _wide_layout, _parse_wide)
LOOKUP_FILES = FileFormat(
    ["lookup"],
    partial(_layout_by_name, columns=LOOKUP_COLUMNS, headers=LOOKUP_HEADERS),
    _parse_lookup,
)
FEED_FILES = FileFormat(
    ["feed"],
    partial(_layout_by_name, columns=FEED_COLUMNS, headers=FEED_HEADERS),
    _parse_feed,
)
GROUP_FILES = FileFormat(["groups"], _groups_layout, _parse_groups, separator="\t")

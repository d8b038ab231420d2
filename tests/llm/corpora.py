"""Small corpora. All texts here are synthetic test data."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "size",
    "piece",
    "found",
    "node",
    "block",
    "n_words",
    "spans",
    "entry",
    "sketch",
    "a.`b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "x",
    "Ünï ΩMEGA \N{GOTHIC LETTER AHSA} İ",
    "nul\0byte",
    "w" * 5_000,
]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns named like the operators' internal ones."""
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(types.values())
    ]
    df = spark.createDataFrame(pa.table(columns, list(types))).coalesce(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame from the texts, numbered from 0 unless ids are given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate space-separated random words from the alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by the ID column."""
    return {row[id_col]: row for row in df.collect()}

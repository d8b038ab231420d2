import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epipanel.llm import fingerprints
from epipanel.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_dataframe, random_text
from tests.support import tuples

WORDS = random_text(random.Random(0), 60_000).split()


def stretch(start, end):
    return " ".join(WORDS[start:end])


def compare_fingerprints(spark, pairs, k):
    df = make_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        n=pa.int64(),
        a=pa.string(),
        b=pa.string(),
    )
    sketches_df = df.select("n", sketch("a", k).alias("a"), sketch("b", k).alias("b"))
    estimates = (
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        fingerprints.estimate_distinct_shingles("a", k),
    )
    return [row[1:] for row in tuples(sketches_df.select("n", *estimates))]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (stretch(0, 24), stretch(10, 44)),
        (None, " "),
        ("", "a"),
        ("A  b", "a\nb"),
        ("a b", "b a"),
    ]
    assert compare_fingerprints(spark, pairs, 128) == [
        (10 / 40, 10 / 20, 20),
        (1, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [(stretch(0, 40_004), stretch(10_000, 60_000)), ("a", stretch(0, 60_000))]
    estimates, undersampled_estimates = compare_fingerprints(spark, pairs, 1024)
    assert estimates == pytest.approx((0.5, 0.75, 40_000), rel=0.1)
    assert undersampled_estimates == (0, None, 1)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    chunks = [stretch(start, start + 1_004) for start in range(0, 5_000, 1_000)]
    sketches_df = fingerprint_documents(
        documents(spark, [*chunks, chunks[0], None, ""], [1] * 7 + [None])
    )
    (full_doc,) = fingerprint_documents(documents(spark, [stretch(0, 5_004)])).collect()
    assert tuples(fingerprints.merge_sketches_by_key(sketches_df, "doc_id")) == [
        (None, []),
        (1, full_doc.sketch),
    ]
    partial_sketches = (
        sketch(F.lit(text)) for text in (stretch(0, 3_004), stretch(3_000, 5_004))
    )
    assert tuples(spark.range(1).select(fingerprints.merge(*partial_sketches))) == [
        (full_doc.sketch,)
    ]


def test_fingerprints_depend_only_on_text_and_decode_to_sketches(spark):
    df = fingerprint_documents(
        documents(spark, [*EDGE_CASE_TEXTS, stretch(0, 500)] * 2)
    )
    actual = [row[1] for row in tuples(df.select("doc_id", "fingerprint"))]
    assert (
        actual[: len(actual) // 2] == actual[len(actual) // 2 :]
        and actual[:3] == [""] * 3
    )
    assert len(set(actual)) == len(EDGE_CASE_TEXTS) - 1
    assert df.filter(fingerprints.from_hex("fingerprint") != F.col("sketch")).isEmpty()
    assert fingerprint_documents(documents(spark, [])).collect() == []

import bisect
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epipanel.llm import packing
from epipanel.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
)

RNG = random.Random(0)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return sequences


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(
            [min(int(RNG.lognormvariate(3.3, 0.8)) + 1, 128) for _ in range(3_000)],
            id="mostly short",
        ),
        pytest.param(
            [1] * 2_000 + [RNG.randint(30, 128) for _ in range(600)],
            id="one hot length",
        ),
        pytest.param([64] * 7, id="ties at half"),
        pytest.param([], id="empty"),
    ],
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, lengths):
    packed_df = packing.pack_sequences(
        make_dataframe(
            spark,
            [(length, -1) for length in lengths],
            length=pa.int64(),
            offset=pa.int8(),
        ),
        128,
    )
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(validate_sequences(rows, 128)) <= 1.005 * best_fit_decreasing(
        lengths, 128
    )


@pytest.mark.parametrize("length", [None, 0, 129])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 128"):
        packing.pack_sequences(
            make_dataframe(spark, [(length,)], length=pa.int64()), 128
        )


def test_sequences_contain_every_document_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        random_text(RNG, 300),
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 2), None, None]
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(
            documents(spark, texts, doc_ids), path, end_id=2, capacity=32
        ),
        32,
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    validate_sequences(rows, 32)
    assert all(row.length == 32 for row in rows if row.piece)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for row in rows:
        assert row.doc_id is None or row.start == len(actual[row.doc_id])
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    for doc_id, text in zip(doc_ids, texts, strict=True):
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    assert actual == expected

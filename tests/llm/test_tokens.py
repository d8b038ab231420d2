"""Compare cached and chunked encoding with the tokenizer's output for the full text."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from epipanel.llm import tokenizing
from epipanel.llm.token_counts import ChunkedCounter, count_tokens
from epipanel.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import tuples

both_tokenizers = pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json"]
)

EDGE_CASE_CHARS = [
    *"aeZ7é.,' \n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u0301\u0323İΣß中\u1100\u1161😀"
]
EDGE_CASE_CHARS += ["'ll", "  ", "<|endoftext|>", "the "]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=300).map("".join)


@cache
def encoder(name):
    return Encoder(resolve_tokenizer_path(name))


def encode_unchunked(text_encoder, text):
    return text_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(text_encoder, texts):
    encoded = text_encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        encode_unchunked(text_encoder, text) for text in texts
    ]


@both_tokenizers
@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_texts | st.text(), max_size=5))
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert_same_ids(encoder(name), texts)


def test_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_FRAGMENTS", 20)
    for seed in range(3):
        assert_same_ids(
            encoder("byte_bpe_50k.json"), [random_text(random.Random(seed), 200, "abc")]
        )


def test_incompatible_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    prefix_space_encoder = Encoder(str(tmp_path / "spaced.json"))
    assert not prefix_space_encoder.cuts_texts
    assert_same_ids(prefix_space_encoder, ["one, two.\nthree", ""])


@both_tokenizers
def test_chunked_count_matches_full_text_for_any_chunk_boundary(name):
    rng, splices, widenings = random.Random(1), 0, 0
    for _ in range(400):
        text = "".join(
            part * rng.choice([1, 1, 1, 1, 30])
            for part in rng.choices(EDGE_CASE_CHARS, k=80)
        )
        counter = ChunkedCounter(encoder(name), rng.randint(60, 90), rng.randint(1, 59))
        token_count, *stats = counter.count_spliced(text)
        assert token_count == len(encode_unchunked(encoder(name), text))
        splices = splices + stats[0]
        widenings = widenings + stats[1]
    assert splices > 400 and widenings > 400


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 20_000),
        "z" * 70_000,
        "same",
        "same",
    ]
    ids = [*range(len(texts) - 2), None, None]
    counts_df = count_tokens(
        documents(spark, texts, ids), resolve_tokenizer_path("word_bpe_49k.json")
    )
    token_counts = [
        len(encode_unchunked(encoder("word_bpe_49k.json"), text)) for text in texts
    ]
    expected = [
        (i, len((t or "").encode()), n, n > 2048)
        for i, t, n in zip(ids, texts, token_counts, strict=True)
    ]
    assert [row[:4] for row in tuples(counts_df)] == expected[-2:] + expected[:-2]
    assert tuples(
        counts_df.filter("splices > 0 OR widenings > 0").selectExpr(
            "splices", "widenings > 0"
        )
    ) == [
        (0, True),
        (3, False),
    ]


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )

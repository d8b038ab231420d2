import random
import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from epipanel.llm.suffix_array import SuffixArray, SuffixSearch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_dataframe, random_text
from tests.support import tuples

symbols = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, max_examples=300)
@given(st.lists(symbols, min_size=1, max_size=3), symbols, st.integers(1, 40))
def test_suffix_search_finds_longest_match_and_all_occurrences(texts, query, limit):
    shard = [symbol for i, text in enumerate(texts) for symbol in (*text, -2 - i)]
    search = SuffixSearch(
        SuffixArray(np.array(shard), max(len(query), 1)), np.array([*query, -1])
    )
    matches = search.longest(np.arange(len(query)), np.full(len(query), limit))
    for pos, (length, low, high) in enumerate(zip(*matches, strict=True)):
        lcp_lengths = [
            len(commonprefix([query[pos : pos + limit], shard[start:]]))
            for start in range(len(shard))
        ]
        assert length == max(lcp_lengths)
        assert sorted(search.shard.order[low:high]) == [
            start for start, lcp in enumerate(lcp_lengths) if lcp == length
        ]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window, len(words(item)))
        ngrams = {
            tuple(words(item)[start : start + size])
            for start in range(len(words(item)) - size + 1)
        } - {()}
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(doc_words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        spans,
        ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def benchmark(spark, items):
    return make_dataframe(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 150], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_text(size):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "c1"]) + rng.choice(" ,_\n")
            for _ in range(size)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in zip([9, 10, 10, 11, 2], [3, 4, 12, 30, 60], strict=True)
    ]
    items += [(5, None), (6, "..."), (None, "nul byte"), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(90)) for _ in range(60)),
        f"{items[4][1]} {'z ' * 1_140}",
    ]
    rows = [(None, texts[-1]), *enumerate(texts), (len(texts) - 1, texts[-1] + "z")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), window=5, block_bytes=block_bytes
    )
    assert tuples(result_df) == [
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert [row[-1] for row in tuples(result_df)[-2:]] == [True, False]


def test_long_repetitive_texts_and_long_verbatim_items(spark):
    long_text = random_text(random.Random(1), 50_000)
    benchmark_df = benchmark(spark, [(1, "ha " * 20_000), (2, long_text)])
    docs_df = documents(spark, ["ha " * 200_000, f"so {long_text} there"])
    assert [row[2] for row in tuples(find_contamination(docs_df, benchmark_df))] == [
        200_000,
        50_000,
    ]
    assert tuples(find_longest_matches(docs_df, benchmark_df)) == [
        ("1", 20_000, 0, 0, 0),
        ("2", 50_000, 0, 1, 1),
    ]


def test_finds_longest_match_and_position_per_item(spark):
    docs_df = documents(
        spark, ["b c x", "x x B c, d", "c d e", "a b c d e", None], [7, 8, 9, None, 1]
    )
    benchmark_df = benchmark(spark, [(1, "a b c d e"), (2, "unseen"), (3, "")])
    assert tuples(find_longest_matches(docs_df, benchmark_df)) == [("1", 3, 1, 8, 2)]


def test_drops_contaminated_rows_and_preserves_the_rest(spark):
    docs_df = documents(
        spark,
        ["the hidden answer", "the hidden", None, "the hidden answer" + " filler" * 58],
    )
    assert (
        tuples(decontaminate(docs_df, benchmark(spark, [(1, "The hidden answer?")])))
        == tuples(docs_df)[1:]
    )
    assert tuples(decontaminate(docs_df, benchmark(spark, []))) == tuples(docs_df)
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )

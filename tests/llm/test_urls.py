"""Tests for URL segmentation and classification. All URLs and pages are synthetic."""

import math
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epipanel.llm import urls
from epipanel.llm.jobs import URL_RULES
from tests.llm.corpora import documents, make_dataframe
from tests.support import tuples


def pages(spark, page_urls):
    return make_dataframe(
        spark, list(enumerate(page_urls)), page_id=pa.int64(), url=pa.string()
    )


@pytest.fixture(scope="module")
def segmenter(spark):
    html = "<script>casinobonus()</script><p>Best lucky bonus, garden tools &amp; roads: www example com news</p>"
    return urls.fit_segmenter(documents(spark, [html, None, ""] * 3), "text")


@pytest.fixture(scope="module")
def model(spark, segmenter):
    hosts = ["luckycasinobonus", "pokerbonus", "luckybets"] * 3 + [
        "gardentools",
        "bestroads",
        "gardennews",
    ] * 9
    train_df = pages(spark, [None, *(f"https://{host}.example/" for host in hosts)])
    return urls.fit_url_model(
        train_df.withColumn("blocked", urls.has_host_word("url", segmenter)), segmenter
    )


@given(st.text("abc", min_size=1, max_size=9))
def test_segmentation_maximizes_likelihood(text):
    log_probs = {"a": -4.0, "ab": -2.0, "abc": -9.0, "bc": -1.5, "cab": -3.0}

    def log_likelihood(words):
        return sum(log_probs.get(word, -5 - math.log(10) * len(word)) for word in words)

    splits = (
        offsets
        for count in range(len(text))
        for offsets in combinations(range(1, len(text)), count)
    )
    best_score = max(
        log_likelihood(text[a:b] for a, b in pairwise([0, *offsets, len(text)]))
        for offsets in splits
    )
    words = urls.Segmenter(log_probs, -5).split(text)
    assert "".join(words) == text and log_likelihood(words) == pytest.approx(best_score)


def test_model_blocks_hosts_without_seed_words(spark, model):
    page_urls = [
        "http://www.LuckyBonus.com/best-news",
        "http://bestroads.com",
        "http://unheardof.com",
    ]
    actual = tuples(
        urls.classify_urls(pages(spark, page_urls), [], model).select(
            "page_id", "verdict", "tokens"
        )
    )
    assert [verdict for _, verdict, _ in actual] == ["block", "allow", "allow"]
    assert actual[0][2] == ["www", "lucky", "bonus", "com", "/best", "/news"]


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "https://A.Example.NET/en/1?q=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net#/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "https://luckycasinobonus.org/fr/": (
            "luckycasinobonus.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "https://Ü.net:80/\n": ("Ü.net:80", "/\n", None, "allow"),
        "https://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = tuples(urls.classify_urls(pages(spark, [*expected] * 2), URL_RULES, model))
    assert [row[1:5] for row in actual] == [*expected.values()] * 2


def test_block_rule_wins_ties_and_untrained_model_allows(spark):
    empty_df = make_dataframe(
        spark, [], page_id=pa.int64(), url=pa.string(), blocked=pa.bool_()
    )
    untrained_model = urls.fit_url_model(empty_df, urls.fit_segmenter(empty_df, "url"))
    rules = [urls.Rule("block", "a", "/"), urls.Rule("allow", "a", "/")]
    result_df = urls.classify_urls(
        pages(spark, ["x://a/", "x://b/"]), rules, untrained_model
    )
    assert tuples(result_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]
    assert urls.classify_urls(empty_df, rules, untrained_model).collect() == []

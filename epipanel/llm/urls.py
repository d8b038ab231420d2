"""URL filtering for web pages: explicit rules first, then naive Bayes over the words in the URL.

Host names concatenate words, as in ``bestcasinobonus``. They are segmented with the Viterbi
algorithm using a unigram model of the corpus, and the host and path tokens are then scored.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.batches import CACHED_BYTES, map_text_batches, aggregate_text_batches
from epipanel.llm.tables import collect_top_rows
from epipanel.llm.words import Words
from epipanel.sources.scratch import workspace

ALLOW, BLOCK = "allow", "block"

# Words that flag a host as gambling, adult content, pill sales, spam or advertising.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("malware", "phishing", "spam", "warez"),
    *("ads", "adserver"),
)

MAX_WORD_LETTERS = 24

_URL_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
_LETTERS = re.compile(r"[^\W\d_]+")
_MARKUP = r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>|&#?\w+;"
_VERDICT_SCHEMA = "host string, path string, rule string, verdict string, score double, tokens array<string>"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter: log probabilities of known words and a base log probability for unknown ones."""

    log_chances: Mapping[str, float]
    unknown: float

    def split(self, text: str) -> list[str]:
        """Return the most likely segmentation of ``text``. Each letter makes an unknown word ten times less likely."""
        scores, backpointers = [0.0], [0]
        for end in range(1, len(text) + 1):
            starts = range(max(end - MAX_WORD_LETTERS, 0), end)
            score, neg_start = max(
                (scores[start] + self._log_chance(text[start:end]), -start)
                for start in starts
            )
            scores.append(score)
            backpointers.append(-neg_start)
        words, end = [], len(text)
        while end:
            words.append(text[backpointers[end] : end])
            end = backpointers[end]
        return words[::-1]

    def tokens(self, urls: pa.Array) -> list[list[str]]:
        """Tokenize each URL into host words and path words, prefixing each path word with a slash."""
        split = cache(self.split)

        def tokenize(part: str) -> list[str]:
            return [
                word
                for letters in _LETTERS.findall(part.lower())
                for word in split(letters)
            ]

        parsed_urls = map(host_and_path, urls.to_pylist())
        return [
            [*tokenize(host), *(f"/{word}" for word in tokenize(path))]
            for host, path in parsed_urls
        ]

    def _log_chance(self, word: str) -> float:
        return self.log_chances.get(word, self.unknown - math.log(10) * len(word))


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes model, stored as log odds of blocking: a prior plus a weight per known token."""

    segmenter: Segmenter
    prior: float
    log_odds: Mapping[str, float]

    def chance(self, tokens: Iterable[str]) -> float:
        """Return the probability that a URL with these tokens should be blocked."""
        return 0.5 + 0.5 * math.tanh(
            (self.prior + sum(self.log_odds.get(token, 0.0) for token in tokens)) / 2
        )


def host_and_path(url: str) -> tuple[str, str]:
    """Parse a URL into its ASCII-lowercased host and its path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. The path excludes the query and fragment.
    """
    match = _URL_PATTERN.search(url)
    return (match[1].encode().lower().decode(), match[2]) if match else ("", "")


def fit_segmenter(
    texts: DataFrame,
    column: str,
    extra_words: Collection[str] = SEED_WORDS,
    max_words: int = 100_000,
) -> Segmenter:
    """Fit a segmenter on an entire plain text or HTML column, keeping up to ``max_words`` of the most frequent words.

    ``extra_words`` are always included, with a frequency of at least 1 in 10,000, even if absent from the texts.
    """

    def count_words(batch: pa.Array) -> list[pa.Array]:
        word_counts = (
            Words.of_any_script(pc.replace_substring_regex(batch, _MARKUP, " "))
            .strings()
            .value_counts()
        )
        words = word_counts.field("values")
        is_short = pc.less_equal(pc.utf8_length(words), MAX_WORD_LETTERS)
        return word_counts.filter(pc.and_(pc.utf8_is_alpha(words), is_short)).flatten()

    batch_counts = aggregate_text_batches(
        texts.select(column), count_words, "word string, seen long"
    )
    with workspace(texts.sparkSession, "words") as materialize:
        counts = dict(
            collect_top_rows(
                materialize(batch_counts.groupBy("word").agg(F.sum("seen").alias("n"))),
                F.col("n"),
                max_words,
            )
        )
    total = max(sum(counts.values()), 10_000)
    counts.update(
        {word: max(counts.get(word, 0), total / 10_000) for word in extra_words}
    )
    return Segmenter(
        {word: math.log(count / total) for word, count in counts.items()},
        -math.log(total),
    )


def has_host_word(
    url: Column | str, segmenter: Segmenter, words: Collection[str] = SEED_WORDS
) -> Column:
    """Return whether the segmented host contains any of ``words``, for use as a weak label on unlabelled URLs."""
    keywords = frozenset(words)

    def label_urls(urls: pa.Array) -> list[list[bool]]:
        return [[not keywords.isdisjoint(tokens) for tokens in segmenter.tokens(urls)]]

    return map_text_batches(url, label_urls, "found boolean", CACHED_BYTES)["found"]


def fit_url_model(
    labelled: DataFrame, segmenter: Segmenter, max_tokens: int = 200_000
) -> UrlModel:
    """Fit a model on all ``url`` and ``blocked`` rows, keeping up to ``max_tokens`` of the most frequent tokens.

    Rows with a null label are ignored. Each class is smoothed towards the overall token frequencies,
    so that a rare token from the majority class is not treated as evidence for the minority class.
    """

    def count_tokens(urls: pa.Array, blocked: pa.Array) -> list:
        token_counts: Counter = Counter()
        for tokens, label in zip(
            segmenter.tokens(urls), blocked.to_pylist(), strict=True
        ):
            # The empty token is a sentinel that counts URLs per class.
            token_counts.update((token, label) for token in ("", *tokens))
        counts = np.array(list(token_counts.values()))
        labels = np.array([label for _, label in token_counts])
        return [[token for token, _ in token_counts], counts * ~labels, counts * labels]

    examples = labelled.select("url", F.col("blocked").cast("boolean")).dropna(
        subset="blocked"
    )
    batch_counts = aggregate_text_batches(
        examples, count_tokens, "token string, allowed long, blocked long", CACHED_BYTES
    )
    totals = batch_counts.groupBy("token").agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")
    )
    with workspace(labelled.sparkSession, "tokens") as materialize:
        totals = materialize(totals)
        _, num_allowed, num_blocked = totals.filter("token = ''").first() or ("", 0, 0)
        rows = collect_top_rows(
            totals.filter("token != ''"),
            F.col("allowed") + F.col("blocked"),
            max_tokens,
        )
    counts = np.array([row[1:] for row in rows], float).reshape(-1, 2)
    smoothed = counts + len(rows) * counts.sum(axis=1, keepdims=True) / max(
        counts.sum(), 1
    )
    log_odds = np.diff(np.log(smoothed / smoothed.sum(axis=0)), axis=1).ravel()
    log_odds_by_token = dict(
        zip((row.token for row in rows), log_odds.tolist(), strict=True)
    )
    return UrlModel(
        segmenter, math.log((num_blocked + 1) / (num_allowed + 1)), log_odds_by_token
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and model ``score`` and ``tokens``.

    The longest matching rule sets the verdict; ties go to the longer host, then to the block rule.
    If no rule matches, a score above ``threshold`` blocks the URL. A ``url`` that is null or has no
    ``://`` gets an empty host and path, and the model's prior as its score. No shuffle is required.
    Duplicate rows are preserved; other columns are ignored.
    """
    match_rule = _build_rule_matcher(rules)

    def classify_batch(urls: pa.Array) -> list[tuple]:
        rows = []
        parsed_urls = map(host_and_path, urls.to_pylist())
        for (host, path), tokens in zip(
            parsed_urls, model.segmenter.tokens(urls), strict=True
        ):
            rule = match_rule(host, path)
            score = model.chance(tokens)
            verdict = rule.verdict if rule else BLOCK if score > threshold else ALLOW
            rows.append(
                (
                    host,
                    path,
                    rule.host + rule.path if rule else None,
                    verdict,
                    score,
                    tokens,
                )
            )
        return list(zip(*rows, strict=True))

    classification = map_text_batches(
        "url", classify_batch, _VERDICT_SCHEMA, CACHED_BYTES
    )
    return pages.select("page_id", classification.alias("judged")).select(
        "page_id", "judged.*"
    )


def _build_rule_matcher(rules: Iterable[Rule]) -> Callable[[str, str], Rule | None]:
    """Build a rule lookup whose cost scales with the number of DNS labels in the host, not the number of rules."""
    rules_by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule either allows or blocks: {rule}")
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def match_rule(host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in rules_by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    return match_rule

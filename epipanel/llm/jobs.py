"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.decontamination import find_contamination
from epipanel.llm.language import fit_languages, identify_languages
from epipanel.llm.near_duplicates import find_near_duplicates
from epipanel.llm.packing import tokenize_and_chunk, pack_sequences
from epipanel.llm.sharding import assign_shards
from epipanel.llm.token_counts import count_tokens
from epipanel.llm.tokenizing import resolve_tokenizer_path
from epipanel.llm.toxicity import fit_toxicity, score_toxicity
from epipanel.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_segmenter,
    fit_url_model,
    has_host_word,
    classify_urls,
)
from epipanel.sources.inputs import read_table
from epipanel.sources.scratch import stage

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

FOLDS = 5

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def build_checksummed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for packing, adding a CRC-32 checksum of ``ids`` before that column."""
    chunks_df = tokenize_and_chunk(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return chunks_df.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing the corpus into 1,024-token sequences."""
    return pack_sequences(
        build_checksummed_chunks(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using a Bloom filter fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matching item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard, with a limit of 64 MiB of text per shard."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", n_bytes.alias("n_bytes")
    )
    return assign_shards(sizes_df, "doc_id", F.col("n_bytes"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document and flag documents longer than 2,048 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence from a model fitted on the training split."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~is_held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "neighbours",
        "terms",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with at least 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model weakly supervised with seed words."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = fit_segmenter(pages, "html")
    labelled_df = stage(
        pages.select("url", has_host_word("url", segmenter).alias("blocked")),
        "addresses",
    )
    return classify_urls(pages, URL_RULES, fit_url_model(labelled_df, segmenter))

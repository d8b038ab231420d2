"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Any model it
needs is fitted on those documents. The four filter stages drop rows without modifying the rest.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from epipanel.llm.decontamination import decontaminate
from epipanel.llm.jobs import build_checksummed_chunks, is_held_out
from epipanel.llm.language import fit_languages, filter_by_language
from epipanel.llm.near_duplicates import drop_near_duplicates
from epipanel.llm.packing import pack_sequences
from epipanel.llm.toxicity import drop_toxic, fit_toxicity
from epipanel.session import build_session
from epipanel.sources.inputs import get_table_metadata, read_table
from epipanel.sources.store import Store

INPUT_TABLES = ("documents", "labels", "benchmark")


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not in one of the corpus languages."""
    return filter_by_language(docs, fit_languages(docs.filter(~is_held_out())))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence."""
    chunks = pack_sequences(build_checksummed_chunks(docs))
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", in_known_languages),
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output as Parquet for the next.

    Outputs are tables of a ``Store`` in ``output_dir``, named after their stages; without that
    directory they last until the application ends. A stage is skipped if its inputs are unchanged since
    its table was written, so an interrupted run resumes, and changed inputs trigger a full rerun.
    """
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = get_table_metadata(spark, sf_dir, INPUT_TABLES)
    for name, stage_fn in STAGES:
        draft = store.begin()
        if draft.sources.get(name) != input_fingerprint:
            draft.replace(name, stage_fn(spark, docs, sf_dir))
            draft.sources[name] = input_fingerprint
            draft.commit()
        docs = draft.read(name)
        input_fingerprint = [part.folder for part in draft.tables[name].parts]
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help=f"the folder of the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output_dir", help="where the stages' results are kept")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.output_dir)
    results = Store(spark, args.output_dir).latest()
    for name, _ in STAGES:
        print(name, results.read(name).count(), sep="\t")


if __name__ == "__main__":
    main()

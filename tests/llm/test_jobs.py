"""Tests for the jobs and the pipeline, run against the sample tables."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epipanel.llm import jobs
from epipanel.sources.inputs import read_table
from epipanel.sources.scratch import stage
from epipanel.statements import render_statement
from tests.support import assert_same_rows, run_sql, tuples


@pytest.mark.parametrize(
    ("job", "stated"),
    [
        (jobs.benchmark_contamination, "benchmark_hits"),
        (jobs.near_duplicate_groups, "duplicate_groups"),
    ],
)
def test_job_matches_reference_sql(spark, small, job, stated):
    assert_same_rows(job(spark, small), run_sql(small, render_statement(stated)))


def test_language_predictions_are_accurate_on_holdout_set(spark, small):
    result = (
        jobs.document_languages(spark, small)
        .join(read_table(spark, small, "documents"), "doc_id")
        .toPandas()
    )
    assert (
        result.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id]
    ).all()
    assert (result.lang == result.lang_pred)[
        result.held_out
    ].mean() >= 0.99 and result.score.between(0, 1).all()


def test_toxicity_predictions_are_accurate_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        jobs.document_toxicity(spark, data_dir)
        .where("held_out")
        .select("doc_id", "predicted", "score")
    )
    result = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    assert (
        result.predicted[result.toxic == 1].mean() >= 0.85
        and result.predicted[result.toxic == 0].mean() <= 0.01
    )
    assert ((result.score - result.toxic) ** 2).mean() < 0.02


def test_every_page_gets_a_verdict_and_model_block_rate_is_low(spark, small):
    verdicts = jobs.url_verdicts(spark, small).toPandas()
    model_verdicts = verdicts[verdicts.rule.isna()]
    assert len(verdicts) == read_table(spark, small, "pages").count()
    assert (
        model_verdicts.verdict[model_verdicts.host.str.contains("casino|pills")]
        == "block"
    ).all()
    assert 0 < (model_verdicts.verdict == "block").mean() < 0.2


def test_each_stage_consumes_previous_stage_output(spark, tiny):
    input_df = read_table(spark, tiny, "documents")
    no_letters_df = input_df.where("doc_id = 0").withColumns(
        {"doc_id": F.lit(-1), "text": F.lit("1 2 3")}
    )
    stage_dfs = [input_df.union(no_letters_df).withColumn("score", F.lit("extra"))]
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stage(stage_fn(spark, stage_dfs[-1], tiny), name))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes and set(
            tuples(stage_dfs[-1])
        ) < set(tuples(stage_dfs[-2]))
    chunks = corpus_pipeline.STAGES[-1][1](spark, stage_dfs[-1], tiny).collect()
    assert {chunk.doc_id for chunk in chunks} == {
        row.doc_id for row in stage_dfs[-1].collect()
    }
    assert all(
        (zlib.crc32(chunk.ids), len(chunk.ids)) == (chunk.ids_crc32, 4 * chunk.length)
        for chunk in chunks
    )
    assert stage_dfs[-1].count() > 0.7 * input_df.count()


def test_pipeline_runs_on_empty_tables(spark, tiny, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_resumes_after_interruption_and_reruns_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "results")
    stage_calls = []
    for name in corpus_pipeline.INPUT_TABLES:
        spark.range(6).write.parquet(f"{data_dir}/{name}.parquet")

    def make_filter_stage(divisor):
        def drop_multiples(spark, docs, sf_dir):
            stage_calls.append(divisor)
            if stage_calls == [2, 3]:
                raise InterruptedError
            return docs.where(F.col("id") % divisor != 0)

        return f"not_by_{divisor}", drop_multiples

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        assert tuples(corpus_pipeline.run(spark, data_dir, output_dir)) == [(1,), (5,)]
        assert stage_calls == [2, 3, 3]

    spark.range(6, 9).write.mode("append").parquet(f"{data_dir}/documents.parquet")
    assert tuples(corpus_pipeline.run(spark, data_dir, output_dir)) == [
        (1,),
        (5,),
        (7,),
    ]
    assert stage_calls == [2, 3, 3, 2, 3]

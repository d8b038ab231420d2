import random

import pyarrow as pa
import pytest

from epipanel.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.corpora import collect_by_id, documents, make_dataframe, random_text
from tests.support import tuples

# Ten synthetic languages (more than fit in one byte of a slot), each with its own five-letter alphabet.
LETTERS = {f"l{i}": "abcdefghijklmnopqrsшщωψ"[2 * i : 2 * i + 5] for i in range(10)}


def labelled(spark, rows):
    return make_dataframe(
        spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 80, letters), lang)
        for lang, letters in LETTERS.items()
        for _ in range(20)
    ]
    rows += [(None, "l0"), ("", "l1"), ("xyz zyx", None), *[rows[0]] * 50]
    return labelled(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        random_text(random.Random(1), 15, letters).upper()
        for letters in LETTERS.values()
    ]
    assert [
        row[1] for row in tuples(identify_languages(documents(spark, texts), model))
    ] == list(LETTERS)


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = (
        random_text(random.Random(2), 15_000, LETTERS["l0"])
        + " "
        + random_text(random.Random(3), 25_000, LETTERS["l5"])
    )
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "l5"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = tuples(
        identify_languages(
            documents(spark, [None, "", "12 ?! _", "中", "中"], [None, 1, 2, 3, 3]),
            model,
        )
    )
    assert predictions == [
        (None, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "l0", 0),
        (3, "l0", 0),
    ]


def test_scores_correct_for_false_positives_in_saturated_filter(spark, training):
    saturated_model = fit_languages(training, slot_bits=12)
    assert saturated_model.false_positive_rates.min() > 0.5
    texts = [
        random_text(random.Random(4), 3_000, letters)
        for letters in ("абвгдежзиклмнопрстуфхцч", LETTERS["l3"])
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), saturated_model)
    )
    assert (
        predictions[0].score < 0.25
        and predictions[1].score > 0.8
        and predictions[1].lang_pred == "l3"
    )


def test_filter_keeps_rows_unchanged_and_drops_other_languages(spark, model):
    docs_df = documents(
        spark,
        [
            random_text(random.Random(5), 30, letters)
            for letters in (LETTERS["l0"], LETTERS["l9"], "xyz")
        ],
    )
    assert tuples(filter_by_language(docs_df, model)) == tuples(docs_df)[:2]
    assert (
        tuples(filter_by_language(docs_df, model, wanted={"l9"}))
        == tuples(docs_df)[1:2]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(labelled(spark, []))
    assert tuples(identify_languages(documents(spark, ["abc"]), empty_model)) == [
        (0, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []

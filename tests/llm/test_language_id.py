"""Identifying languages. The small languages here are made up for the tests."""

import random

import pytest
from pyspark.sql.functions import avg, col, substring_index

from roadpace.llm import queries
from roadpace.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

# The first three languages differ by only one syllable.
SYLLABLES = {
    "da": "ka lo mi ter sen øj",
    "no": "ka lo mi ter sen ei",
    "sv": "ka lo mi ter sen ää",
    "it": "zu pra ni chi vo",
    "xx": "да ну ро ти",
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id long, text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    examples = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    examples += [
        (None, "da"),
        ("", "no"),
        ("12 34", "zz"),
        (generate_language_text("it", 0), None),
        examples[0],
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(examples)] + [
        (None, *examples[0])
    ]
    return fit_language_identifier(make_labelled_df(spark, rows))


def test_per_family_classifiers_distinguish_related_languages(spark, identifier):
    classifier_counts = {
        family: len(ensemble.weights) for family, ensemble in identifier.within.items()
    }
    assert classifier_counts == {"germanic": 3, "romance": 0, "xx": 0}
    languages = list(SYLLABLES) * 20
    rows = [
        (doc_id, generate_language_text(language, 100 + doc_id))
        for doc_id, language in enumerate(languages)
    ]
    predictions_df = identify_languages(documents(spark, rows), identifier)
    assert_same_rows(
        predictions_df.filter("score > 0.5").drop("score"), enumerate(languages)
    )


def test_prediction_uses_full_text(spark, identifier):
    rows = [
        (
            1,
            f"{generate_language_text('it', 1, 10_000)} {generate_language_text('xx', 1, 30_000)}",
        )
    ]
    assert (
        identify_languages(documents(spark, rows), identifier).first().lang_pred == "xx"
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*make_edge_case_rows(), (1, "12 … 🙂 ×"), (2, "語"), (3, "ª")]
    predictions = identify_languages(documents(spark, rows), identifier).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred not in SYLLABLES
    } == {(doc_id, 0) for doc_id in (-1, -2, -3, 1)}
    assert identify_languages(documents(spark, []), identifier).isEmpty()


def test_filter_preserves_all_columns(spark, identifier):
    docs_df = documents(
        spark,
        [
            (1, generate_language_text("it", 99)),
            (2, generate_language_text("sv", 99)),
            (3, "7"),
            (4, None),
        ],
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier), docs_df.filter("doc_id <= 2")
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier, ["it"]), docs_df.filter("doc_id = 1")
    )


def test_filter_rejects_unseen_scripts_but_allows_short_quotations(spark, identifier):
    unseen_script_texts = [
        "αβγ δεζ ηθι κλμ",
        "ابت ثجح خدذ",
        "あいう 漢字 かきく",
        "אבג דהו",
        "कखग घङच",
        "가나 다라",
    ]
    rows = [(-1, f"{generate_language_text('it', 99)} αβγ {'🙂' * 500}")]
    rows += enumerate(f"{text} " * 50 + "zu pra" for text in unseen_script_texts)
    docs_df = documents(spark, rows)
    assert_same_rows(
        filter_by_language(docs_df, identifier), docs_df.filter("doc_id = -1")
    )


def test_filter_retains_most_short_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    is_held_out = queries.held_out(2, 0)
    short_df = docs_df.filter(is_held_out).withColumn(
        "text", substring_index("text", " ", 3)
    )
    short_df = short_df.filter(col("text").rlike(r"^[\p{L} ]+$"))
    filtered_df = filter_by_language(
        short_df, fit_language_identifier(docs_df.filter(~is_held_out))
    )
    assert filtered_df.count() >= 0.98 * short_df.count() > 0


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([(1, "ka", "da")], ("da", 1.0))]
)
def test_fit_handles_empty_or_single_language_training_data(spark, rows, answer):
    identifier = fit_language_identifier(make_labelled_df(spark, rows))
    docs_df = documents(spark, [(1, "zu")])
    assert_same_rows(identify_languages(docs_df, identifier), [(1, *answer)])
    assert_same_rows(filter_by_language(docs_df, identifier), docs_df)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labelled_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        predictions_df.join(labelled_df, "doc_id").agg(avg(is_correct)).first()[0]
        >= 0.97
    )

"""Test language identification on synthetic languages and held-out documents."""

import zlib

import numpy as np
import pytest

from spokewatch.llm import language, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, create_df, generate_text, stored

LANGUAGE_ALPHABETS = {"one": "aeinrstlo", "two": "aeinrstkü", "rare": "aeiбвгдж"}
SAMPLE_SIZES = {"one": 300, "two": 300, "rare": 30}


def create_labelled_df(spark, records):
    return create_df(spark, records, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def training():
    records = [
        (n, generate_text(40, f"{lang}{n}", LANGUAGE_ALPHABETS[lang]), lang)
        for lang in SAMPLE_SIZES
        for n in range(SAMPLE_SIZES[lang])
    ]
    return records + [
        records[0],
        (None, None, "one"),
        (1, "12 34", "digits"),
        (2, "text", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return language.fit_language_model(create_labelled_df(spark, training))


def test_model_is_independent_of_row_order_and_partitioning(spark, training, model):
    refitted = language.fit_language_model(
        create_labelled_df(spark, training[::-1]).repartition(5)
    )
    assert refitted.languages == model.languages == ("one", "rare", "two")
    assert np.array_equal(refitted.logits, model.logits)


def test_handles_edge_cases_and_unknown_scripts(spark, model):
    mixed_text = f"{generate_text(2000, 1, LANGUAGE_ALPHABETS['one'])} {generate_text(60_000, 2, LANGUAGE_ALPHABETS['two'])}"
    texts = [
        None,
        "",
        "12 + 34 🚲",
        generate_text(30, 3, LANGUAGE_ALPHABETS["rare"]).upper(),
        mixed_text,
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (None, texts[3]), (9, generate_text(300, 4, "αβγδεζηθ"))],
    )
    preds = {
        row.doc_id: row for row in language.identify_languages(docs, model).collect()
    }

    assert [preds[n][1:] for n in range(3)] == [("und", 0.0, True)] * 3
    assert [(preds[n].lang, preds[n].rejected) for n in (3, 4)] == [
        ("rare", False),
        ("two", False),
    ]
    assert preds[None].score == preds[3].score
    assert preds[9].rejected and preds[9].lang in LANGUAGE_ALPHABETS
    accepted = language.drop_rejected(docs, model)
    assert_same_rows(accepted, docs.filter("doc_id IN (3, 4) OR doc_id IS NULL"))


def test_scores_on_single_words_are_calibrated(spark, model):
    labels = ["one", "two"] * 600
    docs = [
        (n, generate_text(1, f"held out {n}", LANGUAGE_ALPHABETS[lang]))
        for n, lang in enumerate(labels)
    ]
    preds = language.identify_languages(documents(spark, docs), model).collect()
    correct = np.array([row.lang == labels[row.doc_id] for row in preds])
    scores, accepted = np.array([(row.score, not row.rejected) for row in preds]).T
    assert abs(scores.mean() - correct.mean()) < 0.07
    assert correct[accepted == 1].mean() >= correct.mean()


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = language.fit_language_model(create_labelled_df(spark, []))
    preds = language.identify_languages(
        documents(spark, [(1, "word"), (2, "7")]), model
    )
    assert_same_rows(preds, [(1, "und", 0.0, False), (2, "und", 0.0, True)])


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    preds = queries.document_languages(spark, data_dir).collect()
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert_same_rows([row[:2] for row in preds], [(n, n in held_out) for n in labels])
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in preds if row.held_out])
        > 0.99
    )
    assert np.mean([row.rejected for row in preds]) < 0.005
    assert all(0 <= row.score <= 1 for row in preds)

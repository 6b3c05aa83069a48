"""Tests for language identification on held-out documents and synthetic pages."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, octet_length

from linewatch.llm import queries
from linewatch.llm.language_id import (
    identify_documents,
    identify_pages,
    filter_by_language,
)
from linewatch.llm.trigram_model import train_trigram_model
from tests.comparison import assert_rows
from tests.llm.samples import make_documents, with_conflicting_columns

GERMAN = "der schnelle fuchs springt durch ein hotel und ruht"
FRENCH = "le renard rapide saute dans un joli hotel puis dort"
AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN, "de"),
        (2, FRENCH, "fr"),
        (3, None, "it"),
        (4, "texto", None),
        (5, "x", ""),
    ]
    return train_trigram_model(make_documents(spark, rows * 2, ", lang string"))


def predict_languages(spark, model, pages: list[tuple]) -> list:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return sorted(identify_pages(with_conflicting_columns(pages_df), model).collect())


def test_identifies_held_out_documents(corpus):
    model = train_trigram_model(corpus.where("doc_id % 2 = 0"), texts_per_language=40)
    predictions = identify_documents(corpus.where("doc_id % 2 = 1"), model).join(
        corpus, "doc_id"
    )
    assert (
        predictions.agg(avg((col("language") == col("lang")).cast("int"))).first()[0]
        > 0.98
    )


def test_query_predictions_match_language_in_url(spark, corpus, medium_dir):
    pages = queries.read_table(spark, medium_dir, "pages")
    result = queries.text_languages(spark, medium_dir)
    predictions = result.join(pages, "page_id").collect()
    assert (len(predictions), result.count()) == (
        pages.count(),
        pages.count() + corpus.count(),
    )
    assert sum(f"/{row.language}/" in row.url for row in predictions) > 0.98 * len(
        predictions
    )


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    cases = [
        ("s://one.com/", f'<HTML class=x LANG="DE-at"><p>{AMBIGUOUS_TEXT}', "de"),
        (
            "s://two.com/",
            f"<meta content='fr' http-equiv='Content-Language'>{AMBIGUOUS_TEXT}",
            "fr",
        ),
        ("s://user@three.de:80/", AMBIGUOUS_TEXT, "de"),
        ("s://four.fr/", AMBIGUOUS_TEXT, "fr"),
        ("s://g.mixed.com/", AMBIGUOUS_TEXT, "de"),
        ("s://f.mixed.com/", AMBIGUOUS_TEXT, "fr"),
        ("s://new.zeitung.co.uk/", AMBIGUOUS_TEXT, "de"),
        ("s://new.journal.co.uk/", AMBIGUOUS_TEXT, "fr"),
        (
            "s://g.mixed.com/",
            f"<html lang=de><script>{GERMAN * 3}</script>{FRENCH}",
            "fr",
        ),
    ]
    same_site_pages = [
        ("s://g.mixed.com/", GERMAN),
        ("s://f.mixed.com/", FRENCH),
        ("s://www.zeitung.co.uk/", f"<html lang=de>{GERMAN}"),
        ("s://www.journal.co.uk/", f"<html lang=fr>{FRENCH}"),
    ]
    predictions = predict_languages(
        spark, model, [case[:2] for case in cases] + same_site_pages * 30
    )[: len(cases)]
    assert [row.language for row in predictions] == [case[2] for case in cases]
    assert [row for row in predictions if not 0.8 < row.confidence <= 1] == []


def test_overrides_unreliable_declared_language(spark, model):
    mislabelled = [(f"s://site{n}.com/", f"<html lang=de>{FRENCH}") for n in range(40)]
    undeclared = [(f"s://other{n}.com/", GERMAN) for n in range(40)]
    page, *_ = predict_languages(
        spark,
        model,
        [(None, f"<html lang=de>{AMBIGUOUS_TEXT}"), *mislabelled, *undeclared],
    )
    assert (page.declared, page.language) == ("de", "fr")


def test_edge_case_pages(spark, model):
    cases = [
        (None, None, "und"),
        ("", "", "und"),
        ("s://a.de/", "<html lang=de><p>12 + 34</p><!-- der fuchs", "und"),
        ("s://a.de/", "совсем другой язык и другие буквы", "und"),
        ("no address", "".join(f"&#{ord(char)};" for char in FRENCH), "fr"),
        ("s://" + "a." * 20_000, "<" * 50_000 + FRENCH + f" {GERMAN}" * 5_000, "de"),
    ]
    predictions = predict_languages(spark, model, [case[:2] for case in cases] * 2)
    assert [row.language for row in predictions] == [case[2] for case in cases] * 2
    assert [row.confidence for row in predictions[:3]] == [0, 0, 0]


def test_breaks_ties_by_language_order(spark):
    tied_model = train_trigram_model(
        make_documents(spark, [(1, "aa", "y"), (2, "aa", "x")], ", lang string")
    )
    (page,) = predict_languages(spark, tied_model, [(None, "aa")])
    assert (page.language, page.confidence) == ("x", pytest.approx(0.5, abs=0.01))


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    confident_rows = [
        (1, GERMAN, "a"),
        (1, GERMAN, "a"),
        (None, FRENCH, None),
        (2, FRENCH, "b"),
    ]
    uncertain_rows = [
        (3, AMBIGUOUS_TEXT, "c"),
        (4, None, "a"),
        (5, "", None),
        (6, "zxqv wkjy qqzx", "b"),
    ]
    docs = make_documents(spark, confident_rows + uncertain_rows, ", source string")
    assert_rows(
        filter_by_language(docs, model),
        make_documents(spark, confident_rows, ", source string").collect(),
    )
    assert_rows(
        filter_by_language(docs, model, ["fr"]).select("doc_id"), [(None,), (2,)]
    )


def test_filters_rows_with_duplicate_id_or_text_independently(spark, model):
    confident_rows = (
        [(1, GERMAN, "a")] * 60 + [(1, FRENCH, "b")] * 60 + [(1, AMBIGUOUS_TEXT, "a")]
    )
    uncertain_rows = [
        (1, AMBIGUOUS_TEXT, "c"),
        (1, AMBIGUOUS_TEXT, None),
        (1, None, "a"),
        (None, None, None),
    ]
    docs = make_documents(spark, confident_rows + uncertain_rows, ", source string")
    assert_rows(
        filter_by_language(docs, model).select("doc_id", "text", "source"),
        confident_rows,
    )


def test_filter_does_not_materialize_text(corpus, shared):
    filter_by_language(corpus, train_trigram_model(corpus, texts_per_language=40))
    stored_bytes = sum(file.stat().st_size for file in shared.rglob("*.parquet"))
    assert 0 < stored_bytes < corpus.agg(F.sum(octet_length("text"))).first()[0] / 20


def test_empty_input_or_training_set(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_trigram_model(make_documents(spark, [], ", lang string"))
    assert predict_languages(spark, empty_model, [(None, GERMAN)])[0].language == "und"

import re

import numpy as np
import pytest
from pyspark.sql.functions import regexp_replace

from skyledger.llm.language import identify_languages, train_language_model
from skyledger.llm.queries import page_languages
from skyledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    create_dataframe,
    read_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_TEXT_SCHEMA = "text string, lang string"
SENTENCES = {
    "de": "Über Nacht fällt Schnee und die Straßen werden glatt",
    "en": "the weather will stay bright with light winds through the week",
    "fr": "les nuages reviennent et la journée sera très fraîche",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, f"{language.upper()}-x") for language, text in SENTENCES.items()]
    rows += [(None, "en"), ("ba de", None), ("ba de", "unknown")]
    return train_language_model(
        with_clashing_columns(create_dataframe(spark, rows, LABELLED_TEXT_SCHEMA))
    )


def run_language_identification(spark, model, pages):
    pages_df = create_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row
        for _, row in sorted(
            by_id(identify_languages(with_clashing_columns(pages_df), model)).items()
        )
    ]


def test_identifies_language_with_and_without_lang_attribute(spark, medium_dir):
    expected = {
        row["page_id"]: re.search('lang="(..)"', row["html"])[1]
        for row in read_rows(medium_dir, "pages")
    }
    untagged_df = read_table(spark, medium_dir, "pages").withColumn(
        "html", regexp_replace("html", ' lang=".."', "")
    )
    untagged_predictions_df = identify_languages(
        untagged_df, train_language_model(read_table(spark, medium_dir, "documents"))
    )
    for predictions in (
        by_id(page_languages(spark, medium_dir)),
        by_id(untagged_predictions_df),
    ):
        assert (
            np.mean(
                [
                    predictions[page_id]["language"] == language
                    for page_id, language in expected.items()
                ]
            )
            > 0.97
        )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    crawl = [("http://paris.news.com/", SENTENCES["fr"])] * 30 + [
        ("http://berlin.news.com/", SENTENCES["de"])
    ] * 10
    crawl += [(f"http://site{i}.com/", SENTENCES["en"]) for i in range(90)]
    cases = [
        ("de", "http://jo@BERLIN.news.com:80/", None),
        ("fr", "http://new.news.com/", "<script>the weather</script> 123"),
        ("en", "http://unknown.com/", ""),
        ("de", "http://unknown.at/", ""),
        ("fr", "http://unknown.com/", "<HTML class=a LANG='fr-CA'>"),
        (
            "fr",
            "http://unknown.com/",
            '<meta http-equiv="Content-Language" content="fr">',
        ),
        ("en", "http://paris.news.com/", f'<html lang="fr"><p>{SENTENCES["en"]}</p>'),
    ]
    predictions = run_language_identification(
        spark, model, [case[1:] for case in cases] + crawl
    )
    assert [row["language"] for row in predictions[: len(cases)]] == [
        case[0] for case in cases
    ]
    assert [row["text_language"] for row in predictions[: len(cases)]] == [None] * 6 + [
        "en"
    ]
    assert (predictions[6]["declared_language"], predictions[6]["host_language"]) == (
        "fr",
        "fr",
    )


def test_prior_uses_hierarchical_smoothing_without_double_counting_pages(spark, model):
    pages = [
        ("http://a.one.com/", ""),
        ("http://a.one.com/", SENTENCES["de"]),
        ("http://b.one.com/", SENTENCES["de"]),
    ]
    pages += [
        ("http://two.com/", SENTENCES["fr"]),
        ("http://three.org/", SENTENCES["en"]),
    ]
    german_prior = 1 / 3
    for german_votes in (0, 0, 1, 1):
        german_prior = (german_votes + 5 * german_prior) / (1 + 5)
    assert run_language_identification(spark, model, pages)[0][
        "confidence"
    ] == pytest.approx(german_prior)


def test_downweights_lang_tag_shared_by_pages_in_all_languages(spark, model):
    crawl = [(None, f'<html lang="en">{text}') for text in SENTENCES.values()] * 50
    english, french = run_language_identification(
        spark, model, [(None, '<html lang="en">'), (None, '<html lang="fr">'), *crawl]
    )[:2]
    assert english["confidence"] < 0.4 < 0.9 < french["confidence"]


def test_decodes_letters_from_html_character_references(spark, model):
    numeric_references = "".join(f"&#{ord(character)};" for character in "fraîche")
    markup = [
        "fraîche",
        numeric_references,
        "fra&icirc;che",
        "fra&#xEE;che &weather; &#0;",
        "&nbsp;&#99999999999;&through;",
    ]
    *french_rows, blank_row = run_language_identification(
        spark, model, [(None, html) for html in markup]
    )
    assert [row["text_language"] for row in french_rows] == ["fr"] * 4
    assert [row["confidence"] for row in french_rows] == pytest.approx(
        [french_rows[0]["confidence"]] * 4
    )
    assert blank_row["text_language"] is None


def test_handles_edge_case_pages_and_empty_tables(spark, model):
    assert model.languages == ["de", "en", "fr"]
    markup = [
        *EDGE_CASE_TEXTS,
        "<" * 10**5,
        "<script " * 10**4,
        "1 " * 10**6 + SENTENCES["fr"],
    ]
    predictions = run_language_identification(
        spark, model, [("no address", html) for html in markup]
    )
    assert all(1 / 3 <= row["confidence"] <= 1 for row in predictions)
    assert predictions[-1]["language"] == "fr"
    assert (
        run_language_identification(spark, model, [(None, None)])[0]["language"] == "de"
    )
    assert run_language_identification(spark, model, []) == []
    assert (
        run_language_identification(
            spark,
            train_language_model(create_dataframe(spark, [], LABELLED_TEXT_SCHEMA)),
            [(None, "ba")],
        )[0]["language"]
        == "und"
    )

import math
import re

import pytest
from pyspark.sql import functions as F

from rowproof.llm import urls
from rowproof.llm.urls import ALLOW, BLOCK, UrlRule
from tests.helpers import column, make_df, get_physical_plan, rows
from tests.llm.helpers import make_pages_df, with_conflicting_columns, words

RULES = [
    UrlRule(BLOCK, "test"),
    UrlRule(ALLOW, "good.test", "/en/"),
    UrlRule(BLOCK, "good.test", "/en/private"),
]


def made_up_url(seed: int) -> tuple[str, bool]:
    """Return a synthetic URL and its blocked label. 25% have a spam keyword in the host, and 25% in the path."""
    site, path = words(seed, 2)
    site = f"{site}-casino" if seed % 4 == 0 else site
    path = f"{path}/buy-pills" if seed % 4 == 1 else path
    return f"https://{site}.example/{path}", seed % 4 < 2


def make_labelled_urls_df(spark, records):
    return make_df(spark, "url STRING, blocked BOOLEAN", records)


def judged(spark, model, page_urls, rules=RULES):
    pages_df = make_pages_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(page_urls)]
    )
    return urls.classify_urls(
        with_conflicting_columns(pages_df, "host", "path", "rule", "buckets"),
        rules,
        model,
    )


@pytest.fixture(scope="module")
def model(spark):
    return urls.train(
        make_labelled_urls_df(
            spark, [*map(made_up_url, range(200)), (None, True), ("x", None)]
        )
    )


def test_parses_host_and_path(spark, model):
    cases = {
        "HTTP://User@WWW.É.Example:80/A/b?q=/x#y": ("user@www.É.example:80", "/A/b"),
        "a://b?c://d/e": ("b", ""),
        "://host#/part": ("host", ""),
        "file:///line\nbreak": ("", "/line\nbreak"),
        f"x://h/{'long' * 50_000}": ("h", f"/{'long' * 50_000}"),
        "no.scheme/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert [row[1:3] for row in rows(judged(spark, model, cases))] == list(
        cases.values()
    )


def test_longest_matching_rule_takes_precedence_over_model(spark, model):
    cases = {
        "https://test/": ("test/", BLOCK),
        "https://casino.GOOD.test/en/buy-pills": ("good.test/en/", ALLOW),
        "https://good.test/en/private/1": ("good.test/en/private", BLOCK),
        "https://good.test/EN/": ("test/", BLOCK),
        "https://notgood.test/en/": ("test/", BLOCK),
        "https://contest/": (None, ALLOW),
        "https://good.test": (None, ALLOW),
        None: (None, ALLOW),
    }
    assert [row[3:5] for row in rows(judged(spark, model, cases))] == list(
        cases.values()
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    page_urls, labels = zip(*map(made_up_url, range(1000, 1200)))
    predictions = [
        row[4] == BLOCK for row in rows(judged(spark, model, page_urls, rules=[]))
    ]
    assert (
        sum(prediction == label for prediction, label in zip(predictions, labels))
        >= 198
    )


def test_block_probability_is_sigmoid_of_ngram_weights(spark, model):
    ngrams = [("host", gram) for gram in ("^ab", "ab$", "^ab$")] + [("path", "^/$")]
    hashed_df = make_df(spark, "part STRING, gram STRING", ngrams).select(
        F.hash("part", "gram").alias("hash")
    )
    margin = (
        model.bias
        + sum(
            model.weights[value % urls.NUM_BUCKETS]
            for value in column(hashed_df, "hash")
        )
        / 2
    )
    (probability,) = column(judged(spark, model, ["x://ab/"]), "block_probability")
    assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_classification_plan_has_no_python_udf_shuffle_or_html_scan(
    spark, model, small_data
):
    plan = get_physical_plan(
        urls.classify_urls(
            spark.read.parquet(f"{small_data}/pages.parquet"), RULES, model
        )
    )
    assert not re.search("Python|Arrow|Exchange|html", plan)


def test_handles_empty_input_and_duplicate_rows(spark):
    untrained_model = urls.train(make_labelled_urls_df(spark, []))
    pages_df = make_pages_df(spark, [(None, "a://b/c", None)] * 2)
    assert (
        rows(urls.classify_urls(pages_df, RULES, untrained_model))
        == [(None, "b", "/c", None, ALLOW, 0.5)] * 2
    )
    assert rows(urls.classify_urls(pages_df.limit(0), RULES, untrained_model)) == []

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowproof.llm import crf, main_text
from rowproof.llm.html_blocks import parse_blocks
from tests.helpers import make_df, rows
from tests.llm.helpers import make_pages_df, generate_text, with_conflicting_columns

HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <br> <a> <script> <!-- <![ <h1 hidden> &amp &#0; x < \0".split()


def labelled_page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    """Return the HTML and main text of a page that uses semantic tags, descriptive class names or neither."""
    rng = random.Random(seed)
    style = seed % 3

    def random_text(max_words: int) -> str:
        return generate_text(rng.randrange(10**9), rng.randint(1, max_words))

    def render_section(tag: str, class_name: str, inner_html: str) -> str:
        return [
            f"<{tag}>{inner_html}</{tag}>",
            f'<div class="{class_name}">{inner_html}</div>',
            f"<div>{inner_html}</div>",
        ][style]

    lines = [
        random_text(8),
        *(f"{random_text(60)}." for _ in range(paragraphs or rng.randint(1, 6))),
    ]
    body = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}</p>" for line in lines[1:])]
    body.insert(
        rng.randint(1, len(body)),
        render_section("aside", "advert", f"<p>{random_text(12)}.</p>")
        * rng.randint(0, 1),
    )
    sections = [
        render_section(
            "nav",
            "menu",
            "".join(
                f'<li><a href="/">{random_text(2)}</a>'
                for _ in range(rng.randint(2, 5))
            ),
        ),
        render_section("article", "story", "".join(body)),
        render_section(
            "section",
            "comments",
            "".join(f"<p>{random_text(60)}.</p>" for _ in range(rng.randint(0, 4))),
        ),
        render_section("footer", "footer", f"&copy; {random_text(8)}"),
    ]
    return "".join(sections), "\n".join(lines)


def make_labelled_pages_df(spark, records):
    return make_df(spark, "html STRING, main_text STRING", records)


@pytest.fixture(scope="module")
def model(spark):
    return main_text.train(
        make_labelled_pages_df(
            spark,
            [*map(labelled_page, range(120)), (None, "x"), ("<p>x", None), ("", "")],
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\t b&nbsp;&amp;amp; &#233;&lt;i&gt; </p>", ["a b &amp; é<i>"]),
        ("<p>un<b>broken</b> <a href='>'>line</a>", ["unbroken line"]),
        ("<p><b>one<br><p>two</p>", ["one", "two"]),
        (
            "<div>a<br>b<br> <br/>c<hr>d<p>e</p>f</div>g",
            ["a b", "c", "d", "e", "f", "g"],
        ),
        (
            '<title>t</title><style>p{}</style><script>var t="</p>";</script><!-- <p>c</p> -->shown',
            ["shown"],
        ),
        (
            '<div hidden><p>a</p></div><p>b<span style="display: none">c</span><button><div>d</div></button>e',
            ["be"],
        ),
        (
            "</div></p>stray<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            ["stray", "a", "b", "c", "d", "e"],
        ),
        (
            "<!DOCTYPE html><?xml?><![if x]><P CLASS=it's>1 < 2<svg/><!--> <A href=/a/>and</A> so</P>",
            ["1 < 2 and so"],
        ),
        (
            "<p>seen<SCRIPT>a<b</scripts></Script >, too<a title='never closed>lost",
            ["seen, too"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            ["A\N{REPLACEMENT CHARACTER}"],
            id="endless numbers",
        ),
    ],
)
def test_parse_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in parse_blocks(html)[0]] == texts


def test_missing_end_tags_do_not_nest_siblings():
    blocks, elements = parse_blocks(
        "<article><p><b>a<p>b<ul><li>c<li><p>d<li>e</ul></article><footer>f"
    )
    parent_tags = [elements[elements[block.element].parent].tag for block in blocks]
    assert parent_tags == ["article", "article", "ul", "li", "ul", "page"]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "</", "<![", "<script>", "<a b = "]
)
def test_unclosed_markup_parses_in_linear_time(piece):
    assert [block.text for block in parse_blocks("<p>text" + piece * 300_000)[0]] == [
        "text"
    ]


def test_unknown_tags_add_no_features():
    features, _ = main_text.extract_block_features(
        *parse_blocks("".join(f"<tag{i}>text" for i in range(2000)))
    )
    assert len(features) == 2000
    assert max(map(len, features)) < 20


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join))
def test_feature_extraction_handles_arbitrary_markup(html):
    blocks, elements = parse_blocks(html)
    features, edge_types = main_text.extract_block_features(blocks, elements)
    assert len(features) == len(edge_types) == len(blocks)


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    unary_scores = rng.standard_normal(length)
    transitions = rng.standard_normal((3, 2, 2))
    edge_types = rng.integers(3, size=length)
    labellings = np.array(list(product((0, 1), repeat=length)))
    transition_scores = [
        sum(
            transitions[edge_type, a, b]
            for edge_type, (a, b) in zip(edge_types[1:], pairwise(labels))
        )
        for labels in labellings
    ]
    weights = np.exp(labellings @ unary_scores + transition_scores)

    crf_model = crf.LinearChainCRF(
        {str(i): score for i, score in enumerate(unary_scores)}, transitions.tolist()
    )
    assert (
        crf_model.decode([[str(i)] for i in range(length)], edge_types)
        == labellings[weights.argmax()].tolist()
    )
    marginals, pair_marginals = crf.compute_marginals(
        np.tile(unary_scores, 2),
        transitions[np.tile(edge_types, 2)],
        np.array([length, 0, length]),
    )
    assert marginals == pytest.approx(np.tile(weights @ labellings / weights.sum(), 2))
    assert pair_marginals[1:length, 1, 1] == pytest.approx(
        weights @ (labellings[:, 1:] & labellings[:, :-1]) / weights.sum()
    )


def test_exact_match_accuracy_on_held_out_pages(spark, model):
    held_out = list(map(labelled_page, range(1000, 1150)))
    actual = rows(
        main_text.extract(
            make_pages_df(
                spark, [(n, "u", html) for n, (html, _) in enumerate(held_out)]
            ),
            model,
        )
    )
    assert (
        np.mean(
            [
                text == expected
                for (_, _, text, _), (_, expected) in zip(actual, held_out)
            ]
        )
        >= 0.97
    )


def test_extract_handles_edge_case_pages(spark, model):
    (html, text), (long_html, long_text) = labelled_page(3000), labelled_page(
        3003, paragraphs=4000
    )
    records = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", html),
        (3, "u", html),
        (4, "u", long_html),
        (None, "u", html),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*records, (5, "u", "<div>" * 20_000 + html)]),
        "text",
        "n_chars",
    )
    assert rows(main_text.extract(pages_df, model)) == [
        (1, "u", "", 0),
        (2, None, "", 0),
        *[(3, "u", text, len(text))] * 2,
        (4, "u", long_text, len(long_text)),
        (5, "u", text, len(text)),
        (None, "u", text, len(text)),
    ]
    assert rows(main_text.extract(pages_df.limit(0), model)) == []


def test_untrained_model_extracts_no_text(spark):
    untrained_model = main_text.train(make_labelled_pages_df(spark, []))
    assert rows(
        main_text.extract(
            make_pages_df(spark, [(1, "u", labelled_page(0)[0])]), untrained_model
        )
    ) == [(1, "u", "", 0)]

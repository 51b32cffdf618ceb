"""Extract the main text of web pages, removing menus, ads, notices, comments and other boilerplate.

Each page is parsed into a sequence of leaf blocks, which a conditional random field (CRF) labels as
article or boilerplate. Features come from a block's text and its ancestors: their tags, name hints,
and position relative to the headline and to the element that contains the most body text.
"""

import math
import re
from collections.abc import Container, Sequence
from difflib import SequenceMatcher
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from rowproof.llm import crf
from rowproof.llm.arrays import from_list_array
from rowproof.llm.html_blocks import Block, Element, parse_blocks
from rowproof.llm.texts import map_text_chunks, sanitize_text

# Patterns that commonly identify page sections in class names, ids and roles.
NAME_HINTS = {
    "article": r"article|body|content|entry|main|post|prose|story|text",
    "comments": r"comment|discuss|disqus|feedback|reaction|repl(?:y|ies)|respon(?:d|ses)|thread",
    "furniture": (
        r"\bads?\b|advert|alert|aside|banner|breadcrumb|consent|cookie|copyright|contentinfo|complementary|"
        r"dialog|foot|gdpr|legal|login|masthead|menu|modal|nav|newsletter|notice|pagina|popup|promo|rail\b|"
        r"recommend|related|search|shar(?:e|ing)|\bside|signup|social|sponsor|subscri|teaser|toolbar|topbar|widget"
    ),
}
HINT_PATTERNS = {hint: re.compile(pattern) for hint, pattern in NAME_HINTS.items()}
# Classes such as "has-sidebar" describe the page layout, not the element itself.
LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Transition types between consecutive blocks: their elements are siblings, close in the DOM tree or
# far apart, or exactly one of them is inside an element marked as boilerplate.
SIBLINGS, NEAR, APART, FENCED = JOINTS = range(4)
EXAMPLE_TYPE = (
    "STRUCT<features: ARRAY<ARRAY<STRING>>, joints: ARRAY<INT>, labels: ARRAY<INT>>"
)
ARROW_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "joints": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def train(labelled_pages: DataFrame, max_pages: int = 1000) -> crf.LinearChainCRF:
    """Train a CRF on pages with ``html`` and its expected ``main_text`` (one block per line).

    Training runs on the driver using at most ``max_pages`` whole pages, sampled by content hash.
    Rows with a null in either column are ignored. A model trained on no pages extracts no text.
    """

    def build_examples(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_example, pages.to_pylist(), main_texts.to_pylist()),
            ARROW_EXAMPLE_TYPE,
        )

    valid_df = labelled_pages.select("html", "main_text").dropna()
    sample_df = valid_df.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    example_col = arrow_udf(build_examples, EXAMPLE_TYPE)(
        sanitize_text("html"), sanitize_text("main_text")
    )
    features, transitions, labels = (
        sample_df.select(example_col).toArrow().column(0).combine_chunks().flatten()
    )
    transitions, offsets = from_list_array(transitions)
    return crf.fit(
        features.flatten().to_pylist(),
        transitions,
        from_list_array(labels)[0],
        np.diff(offsets),
        n_joints=len(JOINTS),
    )


def extract(pages: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text contains the article blocks in document order, one per line. It is empty if the HTML is
    null or empty, or if the page has no article. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, including those with null or duplicate ids.
    """

    def extract_page(html: str) -> str:
        blocks, elements = parse_blocks(html)
        labels = model.decode(*extract_block_features(blocks, elements))
        return "\n".join(block.text for block, label in zip(blocks, labels) if label)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, html_batch.to_pylist()), pa.string())

    extracted_df = pages.select(
        "page_id", "url", map_text_chunks(extract_batch, "STRING", "html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_block_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and its transition type from the previous block."""
    if not blocks:
        return [], []
    element_features = _extract_element_features(elements)
    ancestor_features = _inherit_features(elements, element_features, "in:", set())
    indices = range(len(blocks))
    content_indices = [
        i for i in indices if "in:aside" not in ancestor_features[blocks[i].element]
    ] or indices

    text_scores = [0.0] * len(elements)
    for block in map(blocks.__getitem__, content_indices):
        text_scores[elements[block.element].parent] += len(block.text) * (
            1 - block.linked_share
        )
    core_idx = max(range(len(elements)), key=text_scores.__getitem__)
    core_distances = _compute_tree_distances(
        elements, _get_ancestor_distances(elements, core_idx)
    )
    headline = _find_headline(blocks, elements, content_indices, core_distances)

    ancestors = _get_ancestor_distances(
        elements,
        core_idx if headline is None else elements[blocks[headline].element].parent,
    )
    branch_features = _inherit_features(
        elements, element_features, "branch:", ancestors.keys()
    )
    headline_distances = _compute_tree_distances(elements, ancestors)
    features = []
    for i, block in enumerate(blocks):
        element = elements[block.element]
        side = "none" if headline is None else (i > headline) - (i < headline)
        up, down = headline_distances[block.element]
        features.append(
            [
                *_extract_text_features(block),
                *ancestor_features[block.element],
                *branch_features[block.element],
                f"tag:{element.tag}",
                f"tags:{elements[element.parent].tag}/{element.tag}",
                f"headline:{side}",
                f"headline:{side},{up}",
                f"headline:{side},{up},{down}",
                f"core:{core_distances[block.element]}",
            ]
        )

    def get_transition(prev: Block, curr: Block) -> int:
        if ("branch:aside" in branch_features[prev.element]) != (
            "branch:aside" in branch_features[curr.element]
        ):
            return FENCED
        return _classify_transition(elements, prev.element, curr.element)

    return features, [APART, *starmap(get_transition, pairwise(blocks))]


def _extract_text_features(block: Block) -> list[str]:
    return [
        "always",
        f"words:{min(block.text.count(' ').bit_length(), 6)}",
        f"linked:{math.ceil(4 * block.linked_share)}",
        f"sentence:{block.text[-1] in '.!?'}",
        f"copyright:{'©' in block.text}",
    ]


def _extract_element_features(elements: Sequence[Element]) -> list[tuple[str, ...]]:
    """Return each element's tag and name hints, adding ``aside`` if it has any boilerplate signal.

    A header counts as boilerplate only outside the article, where it is the site header.
    """
    features, in_article = [("<page>",)], [False]
    for element in elements[1:]:
        words = (
            " ".join(NAME_WORD.findall(LAYOUT_CLASS.sub("", element.name))).lower()
            if element.name
            else ""
        )
        hints = (
            [hint for hint, pattern in HINT_PATTERNS.items() if pattern.search(words)]
            if words
            else []
        )
        in_article.append(
            in_article[element.parent]
            or element.tag in ("article", "main")
            or "article" in hints
        )
        is_site_header = not in_article[-1] and (
            element.tag == "header" or "header" in words
        )
        if (
            is_site_header
            or element.tag in BOILERPLATE_TAGS
            or "furniture" in hints
            or "comments" in hints
        ):
            hints = ["+".join(hints), "aside"]
        features.append((f"<{element.tag}>", *hints))
    return features


def _inherit_features(
    elements: Sequence[Element],
    features: Sequence[tuple[str, ...]],
    prefix: str,
    excluded: Container[int],
) -> list[tuple[str, ...]]:
    """Collect the distinct features of each element and its ancestors, ignoring ``excluded`` elements."""
    inherited = [()]
    for i in range(1, len(elements)):
        parent_features = inherited[elements[i].parent]
        own_features = (
            () if i in excluded else (prefix + feature for feature in features[i])
        )
        inherited.append(
            (
                *parent_features,
                *(
                    feature
                    for feature in own_features
                    if feature not in parent_features
                ),
            )
        )
    return inherited


def _find_headline(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    candidates: Sequence[int],
    core_distances: Sequence[tuple[int, int]],
) -> int | None:
    """Return the block index of the likeliest headline, if any: a non-boilerplate h1 or h2 near the body text."""
    core_start = next(
        (i for i in candidates if core_distances[blocks[i].element][0] == 0), 0
    )
    headings = [
        (
            blocks[i].linked_share > 0.5,
            core_distances[blocks[i].element][0] > 1,
            tag,
            abs(i - core_start),
            i,
        )
        for i in candidates
        if (tag := elements[blocks[i].element].tag) in ("h1", "h2")
    ]
    return min(headings)[-1] if headings else None


def _get_ancestor_distances(
    elements: Sequence[Element], element_idx: int
) -> dict[int, int]:
    """Map an element and each of its ancestors to their distance from that element."""
    distances = {element_idx: 0}
    while element_idx:
        element_idx = elements[element_idx].parent
        distances[element_idx] = len(distances)
    return distances


def _compute_tree_distances(
    elements: Sequence[Element], ancestor_distances: dict[int, int]
) -> list[tuple[int, int]]:
    """Return the steps up the ancestor path and then down to reach each element, both capped at three."""
    distances = []
    for i, element in enumerate(elements):
        up, down = (
            (min(ancestor_distances[i], 3), -1)
            if i in ancestor_distances
            else distances[element.parent]
        )
        distances.append((up, min(down + 1, 3)))
    return distances


def _classify_transition(elements: Sequence[Element], prev: int, curr: int) -> int:
    first = elements[prev].parent
    second = elements[curr].parent
    if first == second:
        return SIBLINGS
    return (
        NEAR
        if first in (curr, elements[second].parent)
        or second in (prev, elements[first].parent)
        else APART
    )


def _build_example(html: str, main_text: str) -> dict:
    blocks, elements = parse_blocks(html)
    expected = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(blocks)
    for match in SequenceMatcher(
        None, [block.text for block in blocks], expected, autojunk=False
    ).get_matching_blocks():
        labels[match.a : match.a + match.size] = [1] * match.size
    features, transitions = extract_block_features(blocks, elements)
    return {"features": features, "joints": transitions, "labels": labels}

import math
import random
from itertools import combinations

import numpy as np

from rowproof.llm import queries
from rowproof.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
    prune_candidates,
    similar_pairs,
)
from tests.helpers import assert_same_rows, column, rows
from tests.llm.helpers import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def find_similar_pairs_brute_force(
    records: list[tuple],
) -> list[tuple[int, int, float]]:
    """Compare all pairs of records and return those with a Jaccard similarity of at least 0.8."""

    def get_shingles(text: str) -> set[tuple]:
        tokens = text.lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in sorted(records)]
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, n_shared / (n_total - n_shared))
        for a, b, n_shared, n_total in overlaps
        if 5 * n_shared >= 4 * (n_total - n_shared)
    ]


def classes(records: list[tuple]) -> list[tuple[int, int, int]]:
    pairs = find_similar_pairs_brute_force(records)
    class_by_doc = {doc_id: doc_id for doc_id, _ in records}
    for a, b, _ in pairs:
        min_id, max_id = sorted((class_by_doc[a], class_by_doc[b]))
        class_by_doc = {
            doc_id: min_id if class_id == max_id else class_id
            for doc_id, class_id in class_by_doc.items()
        }
    return [
        (doc_id, class_id, sum(doc_id in pair[:2] for pair in pairs))
        for doc_id, class_id in sorted(class_by_doc.items())
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate copies of one text with up to four words replaced, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        edited_words = words(seed, 140)
        for position in rng.sample(range(140), rng.randint(1, 4)):
            edited_words[position] = f"edit{i}"
        texts.append(" ".join(edited_words))
    return texts


def test_pair_is_pruned_when_posterior_is_below_tolerance():
    grid = np.linspace(0, 1, 200_001)
    for n_compared, min_matches in SimilarityConfig().least_matches().items():
        densities = [
            grid**matches * (1 - grid) ** (n_compared - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 1e-6 <= retained_posterior


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarities = np.repeat([1.0, 0.8, 0.45], [1, 5000, 5000])[:, None]
    signatures = (
        np.random.default_rng(0).random((10_001, SimilarityConfig().n_values))
        < similarities
    )
    _, retained_indices = prune_candidates(
        signatures,
        np.zeros(10_000, int),
        np.arange(1, 10_001),
        SimilarityConfig().least_matches(),
    )
    assert retained_indices.tolist() == list(range(1, 5001))
    assert (
        math.pow(1 - 0.8 ** SimilarityConfig().band_values, SimilarityConfig().bands)
        < 1e-6
    )


def test_classes_and_link_counts_match_brute_force_when_groups_span_many_tiles(
    spread_spark,
):
    overlapping_texts = [
        " ".join(words(7, 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts = [
        *generate_near_duplicates(1, 120),
        *generate_near_duplicates(2, 6) * 3,
        *overlapping_texts,
        *[generate_text(3, 50)] * 70,
    ]
    texts += [generate_text(seed, 40) for seed in range(9, 30)]
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    assert rows(
        duplicate_classes(
            make_documents_df(spread_spark, records), SimilarityConfig(block_texts=20)
        )
    ) == classes(records)


def test_pairs_have_exact_similarity_and_threshold_is_inclusive(spark):
    base_words = words(5, 104)
    boundary_texts = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    records = list(enumerate(boundary_texts + generate_near_duplicates(6, 25)))
    actual = rows(
        similar_pairs(
            make_documents_df(spark, [*records, (99, records[0][1])]),
            SimilarityConfig(block_texts=8),
        )
    )
    assert [pair for pair in actual if pair[0] < 3] == [(0, 1, 0.8)]
    assert_same_rows(actual, find_similar_pairs_brute_force(records))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, ""),
    (5, "Two words"),
    (6, "two\tWORDS "),
    (7, "two words more"),
    (8, generate_text(1, 50)),
    (8, generate_text(1, 50)),
    (None, generate_text(1, 50)),
    (9, generate_text(2, 60_000)),
    (10, f"{generate_text(2, 60_000)} end"),
    (10, generate_text(3, 50)),
]


def test_duplicate_classes_handles_edge_case_rows(spark):
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 7, 10, None)]
    duplicates = [(5, 5, 1), (6, 5, 1), (8, 8, 1), (8, 8, 1), (9, 9, 1), (10, 9, 1)]
    assert_same_rows(
        rows(duplicate_classes(make_documents_df(spark, EDGE_CASE_ROWS))),
        singletons + duplicates,
    )
    assert rows(duplicate_classes(make_documents_df(spark, []))) == []


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert column(deduplicated_df, "doc_id") == [1, 2, 3, 4, 5, 7, 8, 9, 10, None]
    assert_input_columns_preserved(deduplicated_df, docs_df)


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    records = rows(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    assert rows(queries.near_duplicate_classes(spark, small_data)) == classes(records)

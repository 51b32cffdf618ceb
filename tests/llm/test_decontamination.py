from itertools import combinations

import numpy as np
import pytest

from rowproof.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    SimHashWindows,
    drop_contaminated,
    find_leaks,
)
from tests.helpers import column, make_df, rows
from tests.llm.helpers import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = {
    1: generate_text(1, 14),
    2: generate_text(2, 37),
    3: generate_text(3, 120),
    4: "too few words",
    5: generate_text(5, 5),
}


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id BIGINT, text STRING", items)


def leaks(result_df) -> dict:
    return {
        doc_id: [tuple(leak.values()) for leak in doc_leaks]
        for doc_id, _, doc_leaks in rows(result_df)
        if doc_leaks
    }


@pytest.mark.parametrize("size", [1, 10, 63, 64, 300])
def test_sliding_window_simhash_matches_brute_force(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**64, size=400, dtype=np.uint64)
    weights = rng.integers(1, 5, 400)
    signs = (shingles[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(
        int
    ) * 2 - 1
    window_sums = [
        weights[start : start + size] @ signs[start : start + size]
        for start in range(401 - size)
    ]
    expected = [
        sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)
        for bit_sums in window_sums
    ]
    assert (
        SimHashWindows(shingles, weights, size).fingerprints(size).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(2**64, size=150, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(3000)
    ]
    probes = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).within_radius(probes) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(items_per_pass=3)],
    ids=["one pass", "several passes"],
)
def test_finds_leaks_regardless_of_position_and_formatting(spark, search):
    edited_words = words(3, 120)
    edited_words[60] = "changed"
    first_half = " ".join(words(2, 37)[:20])
    second_half = " ".join(words(2, 37)[20:])
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                f"{generate_text(10, 30)} “{BENCHMARK_ITEMS[1]}”—{generate_text(11, 30)}",
            ),
            (2, BENCHMARK_ITEMS[2]),
            (
                3,
                f"{generate_text(12, 30_000)} {BENCHMARK_ITEMS[2].upper().replace(' ', ',\n')}!",
            ),
            (4, f"{' '.join(edited_words)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}"),
            (5, f"{generate_text(13, 30)} {first_half}"),
            (6, f"{second_half} {generate_text(14, 30)}"),
            (7, "Too few words"),
            (8, f"these are too few words to tell {BENCHMARK_ITEMS[5]}"),
            (9, generate_text(15, 500)),
        ],
    )
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), (9, BENCHMARK_ITEMS[1]), (10, None), (11, "")]
    )
    assert leaks(find_leaks(docs_df.coalesce(1), benchmark_df, search)) == {
        1: [(1.0, 1, 30)],
        2: [(1.0, 2, 0)],
        3: [(1.0, 2, 30_000)],
        4: [(1.0, 1, 120), (111 / 121, 3, 0)],
        7: [(1.0, 4, 0)],
        8: [(1.0, 5, 7)],
    }


def test_similarity_is_computed_over_the_matched_span(spark):
    item = words(3, 104)
    quotes = {
        1: item[:84],
        2: item[:83],
        3: item[20:],
        4: item[21:],
        5: item[4:-4],
        6: [*item[:50], "two", "more", *item[50:]],
        7: [*item[:50], *item[52:]],
        8: ["so", "on"] * 40,
    }
    docs = [
        (doc_id, " ".join([generate_text(10, 30), *quote, generate_text(11, 30)]))
        for doc_id, quote in quotes.items()
    ]
    assert leaks(
        find_leaks(
            make_documents_df(spark, docs),
            make_benchmark_df(spark, [(1, " ".join(item)), (2, "so on " * 10)]),
        )
    ) == {
        1: [(0.8, 1, 30)],
        3: [(0.8, 1, 30)],
        5: [(0.92, 1, 30)],
        6: [(96 / 106, 1, 30)],
        7: [(94 / 104, 1, 30)],
        8: [(1.0, 2, 30)],
    }


def test_fuzzy_matches_agree_with_brute_force_jaccard(spark):
    def get_shingles(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]

    rng = np.random.default_rng(0)
    items, docs, expected = [], [], {}
    for i in range(300):
        item = words(1000 + i, int(rng.integers(15, 80)))
        quote = item[rng.integers(4) : len(item) - rng.integers(4)]
        position = rng.integers(len(item))
        quote[position : position + rng.integers(2)] = ["changed"] * rng.integers(2)
        doc_words = [*words(10, 15), *quote, *words(11, 15)]
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(doc_words)))
        item_shingles, doc_shingles = set(get_shingles(item)), get_shingles(doc_words)
        windows = (
            set(doc_shingles[start:end])
            for start, end in combinations(range(len(doc_shingles) + 1), 2)
        )
        expected[i] = max(
            len(item_shingles & window) / len(item_shingles | window)
            for window in windows
        )

    actual = leaks(
        find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items))
    )
    assert all(
        [leak[:2] for leak in doc_leaks] == [(expected[doc_id], doc_id)]
        for doc_id, doc_leaks in actual.items()
    )
    assert (
        len(actual)
        >= 0.97 * sum(similarity >= 0.8 for similarity in expected.values())
        > 100
    )


def test_shingles_shared_by_many_items_are_downweighted(spark):
    instruction = generate_text(20, 44)
    items = [
        (item_id, f"{instruction} {generate_text(30 + item_id, 4)}")
        for item_id in range(8)
    ]
    docs_df = make_documents_df(
        spark, [(1, f"{instruction} {generate_text(50, 20)}"), (2, items[3][1])]
    )
    assert leaks(find_leaks(docs_df, make_benchmark_df(spark, items[:1])))[1] == [
        (40 / 44, 0, 0)
    ]
    assert leaks(find_leaks(docs_df, make_benchmark_df(spark, items))) == {
        2: [(1.0, 3, 0)]
    }


def test_drop_contaminated_filters_edge_cases_per_row_and_preserves_columns(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "clean"),
        (4, "clean"),
        (4, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, records))
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1]), (None, BENCHMARK_ITEMS[2])]),
    )
    assert column(clean_df, "doc_id") == [1, 2, 3, 4, 4, None]
    assert_input_columns_preserved(clean_df, docs_df)


def test_handles_empty_inputs(spark):
    assert (
        rows(
            find_leaks(
                make_documents_df(spark, []),
                make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
            )
        )
        == []
    )
    for items in ([], [(1, None)]):
        assert rows(
            find_leaks(
                make_documents_df(spark, [(1, BENCHMARK_ITEMS[1])]),
                make_benchmark_df(spark, items),
            )
        ) == [(1, False, [])]

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowproof.llm import phrases, queries
from rowproof.llm.arrays import from_binary_array, concat_ranges
from rowproof.llm.repeats import cut_repeats, drop_repeated_passages
from tests.helpers import sort_rows, rows
from tests.llm.helpers import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = "The quick brown fox jumps over the lazy dog twice."


def remove_repeats_brute_force(
    records: list[tuple], window_size: int = 50
) -> list[tuple]:
    """Return each row's id, size, removed spans and remaining bytes, using a lookup table of every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_doc_by_window = {}
    for doc_id, text in sorted(entry for entry in texts if entry[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    expected = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(expected)


def run_repeat_removal(docs_df, **options) -> list[tuple]:
    results = cut_repeats(docs_df, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def generate_overlapping_texts(seed: int, count: int) -> list[tuple]:
    """Generate records by concatenating substrings of a few source texts, some periodic. Ids may be duplicated."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 60),
        generate_text(seed + 1, 60),
        "a" * 300,
        "\0" * 200,
        "ab" * 150,
        "word é " * 50,
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([3, 20, 49, 50, 51, 120, 300])]

    return [
        (
            rng.randrange(-5, count),
            "".join(sample_substring() for _ in range(rng.randrange(7))),
        )
        for _ in range(count)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=90), min_size=1, max_size=6), st.integers(1, 24)
)
def test_phrase_based_window_sort_matches_brute_force(texts, window_size):
    data, offsets = from_binary_array(pa.array(texts + texts[:1]))
    runs = phrases.parse(data, offsets, window_size)
    starts = concat_ranges(runs.start, runs.n_windows)
    assert starts.tolist() == [
        n
        for start, end in zip(offsets, offsets[1:])
        for n in range(start, end - window_size + 1)
    ]
    if len(starts):
        windows = [data[start : start + window_size].tobytes() for start in starts]
        assert len(set(zip(windows, np.repeat(runs.trigger, runs.n_windows)))) == len(
            set(windows)
        )
        run_bytes = phrases.extract_padded_substrings(
            data,
            runs.start,
            runs.n_windows + window_size - 1,
            phrases.max_run_bytes(window_size),
        )
        order, group_starts = phrases.sort_windows(
            run_bytes, runs.n_windows, runs.phrase_length, window_size
        )
        assert [windows[i] for i in order] == sorted(windows)
        assert [windows[i] for i in order[group_starts]] == sorted(set(windows))


@pytest.mark.parametrize(
    ("partitions", "options"),
    [(1, {}), (7, {}), (3, {"hot_uses": 4}), (2, {"min_bytes": 13, "hot_uses": 30})],
)
def test_removed_spans_match_brute_force(spread_spark, partitions, options):
    records = generate_overlapping_texts(partitions, 150)
    docs_df = make_documents_df(spread_spark, records).repartition(partitions)
    assert run_repeat_removal(docs_df, **options) == remove_repeats_brute_force(
        records, options.get("min_bytes", 50)
    )


def test_handles_boundaries_and_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    records = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, f"<{PASSAGE[:49]}>"),
        (3, f"[{PASSAGE}]{PASSAGE}{PASSAGE}"),
        (4, PASSAGE[:25]),
        (5, PASSAGE[25:]),
        (6, None),
        (7, ""),
        (None, PASSAGE),
        (None, long_text),
        (8, long_text + long_text),
        (9, f"{long_text[:100_000]}#{long_text[100_000:]}"),
        (10, "z" * 150_000),
        (11, "z" * 150_001),
    ]
    actual = run_repeat_removal(make_documents_df(spark, records))
    assert actual[2:4] == [
        (2, 51, [], f"<{PASSAGE[:49]}>".encode()),
        (3, 152, [(1, 51), (52, 152)], b"[]"),
    ]
    assert actual == remove_repeats_brute_force(records)
    assert run_repeat_removal(make_documents_df(spark, [])) == []


def test_drop_repeated_passages_returns_valid_utf8_and_preserves_columns(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    records = [
        (1, f"{PASSAGE}é"),
        (2, f"Start {PASSAGE}è end"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (None, PASSAGE),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, records))
    deduplicated_df = drop_repeated_passages(docs_df)
    assert rows(deduplicated_df, "doc_id", "text") == [
        records[0],
        (2, "Start  end"),
        *records[3:],
    ]
    assert_input_columns_preserved(deduplicated_df, docs_df)


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in remove_repeats_brute_force(
            rows(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
        )
    ]
    assert rows(queries.repeated_passages(spark, small_data)) == expected

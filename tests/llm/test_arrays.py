import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowproof.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    rolling_hashes,
    rolling_min,
)
from rowproof.llm.texts import iter_chunks, hash_shingles

fast_settings = settings(max_examples=60, deadline=None, database=None)
TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "漢",
    "🙂",
    "\0",
    "longer-than-8",
    " ",
    "\n",
    "\u00a0",
    "\u3000",
]


@fast_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 12))
def test_rolling_functions_match_reference_implementations(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    hashes = [
        sum(value * GOLDEN_GAMMA ** (width - i) for i, value in enumerate(window))
        % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == hashes
    assert rolling_min(np.array(values, np.uint64), width).tolist() == list(
        map(min, windows)
    )


@fast_settings
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_shingle_hashes_match_iff_words_match(texts):
    tokenized = [text.lower().split() for text in texts]
    expected = [
        (
            [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
            if words
            else []
        )
        for words in tokenized
    ]
    hashes, offsets = hash_shingles(pa.array(texts, pa.string()), 3)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert (
        len(pairs)
        == len(set(hashes.tolist()))
        == len({shingle for shingle, _ in pairs})
    )


def test_iter_chunks_covers_all_texts_and_splits_after_oversized_text():
    texts = pa.array(["abc", "", "x" * 50, "de", None, "f"])
    assert list(iter_chunks(texts, 10)) == [slice(0, 3), slice(3, 6)]
    assert list(iter_chunks(texts[:0], 10)) == []


def test_from_binary_array_returns_zero_based_offsets_for_slice():
    data, offsets = from_binary_array(pa.array(["skipped", "ab", None, "é"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("abé".encode(), [0, 2, 2, 4])

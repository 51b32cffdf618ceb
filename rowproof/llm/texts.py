"""Handing texts to tasks in chunks of bounded size, and reducing them to hashed words and shingles."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from rowproof.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
    find_run_starts,
    hash_spans,
    rolling_hashes,
)

# For each of the first 65,536 code points, whether it separates words. Symbols count as punctuation.
WHITESPACE = np.array([chr(code).isspace() for code in range(1 << 16)])
WHITESPACE_AND_PUNCTUATION = WHITESPACE | [
    unicodedata.category(chr(code))[0] in "PS" for code in range(1 << 16)
]

# The arrays that are derived from this much text still fit in a processor's cache.
CHUNK_BYTES = 128 << 10


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks expect it: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices that cover the texts; each holds at most ``chunk_bytes`` before its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = [*find_run_starts(starts // chunk_bytes).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column whose values ``compute`` derives from a chunk of texts at a time."""

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [compute(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
            )

    # Marked like this, the function is not evaluated a second time for a filter on its result.
    return arrow_udf(in_chunks, result_type).asNondeterministic()(sanitize_text(text))


def hash_words(
    texts: pa.Array, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' lower-cased words, and their bounds."""
    data, bounds = from_binary_array(pc.utf8_lower(texts))
    data = np.insert(data, bounds, ord(" "))
    edges = find_run_starts(_separator_mask(data, separators))[1:]
    starts, ends = edges[::2], edges[1::2]
    return hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, bounds + np.arange(len(bounds))
    )


def hash_shingles(
    texts: pa.Array, width: int, separators: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every ``width`` consecutive words of each text, in order, and their bounds.

    A text with fewer words has one shingle that holds them all, and a text without words has none.
    """
    words, bounds = hash_words(texts, separators)
    counts = np.diff(bounds)
    lacking = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    windows = rolling_hashes(np.insert(words, np.repeat(bounds[1:], lacking), 0), width)
    shingle_counts = np.maximum(counts + lacking - width + 1, 0)
    return mix64(
        windows[
            concat_ranges(lengths_to_offsets(counts + lacking)[:-1], shingle_counts)
        ]
    ), lengths_to_offsets(shingle_counts)


def _separator_mask(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 that ends in a space, whether it belongs to a separator."""
    found = np.frombuffer(
        bytearray(data).translate(separators[:128].tobytes() + bytes(128)), bool
    )
    leads = np.flatnonzero(data >= 0xC0)
    first, second, third = (data[leads + place].astype(np.int32) for place in range(3))
    two_bytes = (first & 31) << 6 | second & 63
    codes = np.where(first < 0xE0, two_bytes, (two_bytes << 6 | third & 63) & 0xFFFF)
    separates = separators[codes] & (first < 0xF0)
    found[concat_ranges(leads[separates], np.where(first[separates] < 0xE0, 2, 3))] = (
        True
    )
    return found

"""Detect evaluation benchmark items in training documents.

A window of about an item's size slides over every document, one word at a time, and each position
gets a 64-bit SimHash of its weighted shingles (Charikar, 2002). A multi-index over the four 16-bit
blocks of the items' fingerprints (Norouzi et al., 2012) returns all fingerprints within a Hamming
radius. Each candidate is then verified using the exact weighted Jaccard similarity between the
item and the best-matching document span at that position, which may be shorter or longer.

Window sizes are spaced geometrically, so the work per word grows with the logarithm of the longest
item's length rather than with the number of distinct lengths. Each item uses the largest window size
that fits the item, and the largest that fits its shortest excerpt meeting the threshold. The benchmark
is sent to the executors to avoid shuffling the documents. A benchmark too large for that is partitioned
and searched in one pass per partition, and only the matches are materialized and joined back.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from rowproof.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    iter_slices,
)
from rowproof.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    map_text_chunks,
    hash_shingles,
)
from rowproof.operators.skew import join_lookup
from rowproof.operators.tally import stack
from rowproof.sources.scratch import materialize

# Weight of a shingle found in at most one item. Each doubling of its item count subtracts 1, to a minimum of 1.
MAX_SHINGLE_WEIGHT = 4
WINDOW_SIZE_RATIO = 1.25
NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16
WINDOW_BATCH_SIZE = 1 << 13

LEAKS_TYPE = "ARRAY<STRUCT<similarity: DOUBLE, item_id: BIGINT, first_word: BIGINT>>"
ARROW_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"similarity": pa.float64(), "item_id": pa.int64(), "first_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and limits on how much of the benchmark a task holds in memory.

    Matching ignores case and punctuation. An item is always a candidate where the document contains
    all of it, or a prefix or suffix covering a ``threshold`` fraction of its shingles. A copy with other
    edits is a candidate if a window's fingerprint is within ``radius`` bits of the item's.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    items_per_pass: int = 4096
    bytes_per_pass: int = 8 << 20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``leaks``, sorted by descending similarity.

    ``benchmark_df`` has ``item_id`` and ``text``. A leak holds an item's highest ``similarity`` in the document
    and the zero-based word offset of the earliest match with that score. Items are deduplicated by text,
    keeping the smallest id. An item shorter than a shingle matches only a document with exactly its words.
    Texts without words match nothing. Rows are checked independently, even if their ids are null or duplicated.
    """
    leaks_df = _with_leaks(docs_df.select("doc_id", "text"), benchmark_df, config)
    return leaks_df.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated."""
    return (
        _with_leaks(docs_df, benchmark_df, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(
            texts, config.shingle_words, WHITESPACE_AND_PUNCTUATION
        )
        return to_list_array(shingles.view(np.int64), offsets)

    n_items, n_bytes = benchmark_df.agg(
        F.count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    n_passes = math.ceil(
        max(n_items / config.items_per_pass, n_bytes / config.bytes_per_pass, 1)
    )
    items_df = materialize(
        benchmark_df.select(
            "item_id",
            map_text_chunks(compute_shingles, "ARRAY<BIGINT>", "text").alias(
                "shingles"
            ),
        )
        .filter(F.size("shingles") > 0)
        .groupBy("shingles")
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumn("part", pmod(xxhash64("shingles"), lit(n_passes)))
    )
    shared_shingles_df = (
        items_df.select("part", explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_items"), collect_set("part").alias("parts"))
        .filter(col("n_items") > 1)
    )

    def find_partition_leaks(partition: int) -> Column:
        items = items_df.filter(col("part") == partition).toArrow()
        shared_shingles = (
            shared_shingles_df.filter(array_contains("parts", partition))
            .drop("parts")
            .toArrow()
        )
        return map_text_chunks(
            BenchmarkIndex(items, shared_shingles, config).leaks, LEAKS_TYPE, "row.text"
        )

    rows_df = docs_df.select(
        struct("*").alias("row"), sha2("text", 256).alias("digest")
    )
    leaks_df = rows_df.withColumn("leaks", find_partition_leaks(0))
    if n_passes > 1:
        extra_leaks_df = stack(
            materialize(rows_df.select("digest", explode(find_partition_leaks(i))))
            for i in range(1, n_passes)
        )
        leaks_df = join_lookup(
            leaks_df,
            extra_leaks_df.groupBy("digest").agg(collect_set("col").alias("further")),
            ["digest"],
        )
        leaks_df = leaks_df.withColumn(
            "leaks", coalesce(concat("leaks", "further"), "leaks")
        )
    return leaks_df.withColumn("leaks", sort_array("leaks", asc=False))


class SimHashWindows:
    """Prefix sums of weighted shingle bits, which give any window's fingerprint with one subtraction.

    A shingle's 64 counters are packed into lanes of a few 64-bit words. The sums overflow from lane
    to lane, but the difference across a window of at most ``max_window_size`` shingles is exact.
    """

    def __init__(self, shingles: np.ndarray, weights: np.ndarray, max_window_size: int):
        self.lane = np.min_scalar_type(MAX_SHINGLE_WEIGHT * max_window_size)
        bits = (
            np.unpackbits(shingles.view(np.uint8))
            .astype(self.lane, copy=False)
            .reshape(-1, 64)
            .view(np.uint64)
        )
        self.votes = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits * weights.astype(np.uint64)[:, None], axis=0, out=self.votes[1:])
        self.weights = lengths_to_offsets(weights)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of each window of ``size`` shingles, setting each bit by strict weighted majority."""
        votes = (self.votes[size:] - self.votes[:-size]).view(self.lane)
        half_weights = ((self.weights[size:] - self.weights[:-size]) >> 1).astype(
            self.lane
        )
        return np.packbits(votes > half_weights[:, None]).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within a Hamming radius of a query.

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // NUM_BLOCKS`` bits
    in at least one block. Each fingerprint is therefore indexed under all block values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // NUM_BLOCKS]
        self.tables = []
        for block in self._blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            self.tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, stored fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block, (is_occupied, offsets, entries) in zip(
            self._blocks(queries), self.tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block))
            bucket_keys = block.take(query_indices).astype(np.intp)
            starts = offsets.take(bucket_keys)
            counts = offsets.take(bucket_keys + 1) - starts
            query_indices = np.repeat(query_indices, counts)
            stored_indices = entries.take(concat_ranges(starts, counts))
            is_match = (
                np.bitwise_count(
                    queries.take(query_indices) ^ self.fingerprints.take(stored_indices)
                )
                <= self.radius
            )
            pairs.update(
                zip(query_indices[is_match].tolist(), stored_indices[is_match].tolist())
            )
        return pairs

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
        )


class BenchmarkIndex:
    """Search index for one benchmark partition, with shingles weighted by their item counts in the whole benchmark."""

    def __init__(
        self, items: pa.Table, shared_shingles: pa.Table, config: LeakSearchConfig
    ):
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        shingles, self.bounds = from_list_array(items["shingles"])
        self.shingles = shingles.view(np.uint64)
        shared_shingles = shared_shingles.sort_by("shingle")
        self.shared = shared_shingles["shingle"].to_numpy()
        self.shared_weights = np.maximum(
            MAX_SHINGLE_WEIGHT
            - np.log2(shared_shingles["n_items"].to_numpy()).astype(np.int64),
            1,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(
            texts, self.search.shingle_words, WHITESPACE_AND_PUNCTUATION
        )
        best_matches = [{} for _ in range(len(texts))]
        for doc, item, start in sorted(self._candidates(shingles, offsets)):
            best_similarity = best_matches[doc].get(item, (0,))[0]
            if best_similarity < 1:
                item_shingles = self.shingles[self.bounds[item] : self.bounds[item + 1]]
                similarity, first_word = self._verify(
                    item_shingles,
                    shingles[offsets[doc] : offsets[doc + 1]],
                    start - offsets[doc],
                )
                if similarity >= self.search.threshold and similarity > best_similarity:
                    best_matches[doc][item] = (
                        similarity,
                        self.item_ids[item],
                        first_word,
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches], ARROW_LEAKS_TYPE
        )

    def _verify(
        self, item_shingles: np.ndarray, doc_shingles: np.ndarray, start: int
    ) -> tuple[float, int]:
        """Return the similarity and start offset of the best-matching document span for a candidate at ``start``.

        A span meets the threshold if its shared weight, minus the threshold times its extra weight, is large
        enough, so the span to check is the maximum-sum subarray of these per-shingle scores. Since that sum
        ignores shingle multiplicity, the aligned span with the same length as the item is also checked.
        """
        margin = math.ceil(len(item_shingles) * (1 / self.search.threshold - 1))
        context_start = max(start - margin, 0)
        context = doc_shingles[context_start : start + len(item_shingles) + margin]
        scores = np.where(
            np.isin(context, item_shingles),
            self._weights(context),
            -self.search.threshold * MAX_SHINGLE_WEIGHT,
        )
        prefix_sums = np.append(0, scores.cumsum())
        end = np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums))
        aligned_start = max(min(start, len(doc_shingles) - len(item_shingles)), 0)
        spans = sorted(
            {
                (
                    context_start + np.argmin(prefix_sums[: end + 1]),
                    context_start + end,
                ),
                (aligned_start, aligned_start + len(item_shingles)),
            }
        )
        return max(
            (
                (self._similarity(item_shingles, doc_shingles[lo:hi]), lo)
                for lo, hi in spans
            ),
            key=itemgetter(0),
        )

    def _candidates(
        self, shingles: np.ndarray, doc_offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (document index, item index, start) candidates; start is the item's shingle offset with the windows aligned."""
        candidates = set()
        max_window_size = max(self._rungs, default=1)
        for batch in iter_slices(len(shingles), WINDOW_BATCH_SIZE):
            batch_shingles = shingles[batch.start : batch.stop + max_window_size - 1]
            windows = SimHashWindows(
                batch_shingles, self._weights(batch_shingles), max_window_size
            )
            for size, (index, items, window_offsets) in self._rungs.items():
                for query_index, stored_index in index.within_radius(
                    windows.fingerprints(size)[:WINDOW_BATCH_SIZE]
                ):
                    start = batch.start + query_index
                    doc = np.searchsorted(doc_offsets, start, "right") - 1
                    if start + size <= doc_offsets[doc + 1]:
                        candidates.add(
                            (
                                doc,
                                items[stored_index],
                                start - window_offsets[stored_index],
                            )
                        )
        return candidates

    @cached_property
    def _rungs(
        self,
    ) -> dict[int, tuple[HammingIndex, tuple[int, ...], tuple[int, ...]]]:
        """Map each window size to a Hamming index of item windows, plus each window's source item and offset.

        Each item contributes a long centered window and a shorter one at each end.
        """
        entries_by_size = {}
        for item, shingles in enumerate(np.split(self.shingles, self.bounds[1:])[:-1]):
            long_size = window_size(len(shingles))
            short_size = window_size(math.ceil(len(shingles) * self.search.threshold))
            windows = SimHashWindows(shingles, self._weights(shingles), long_size)
            for size, offset in {
                (long_size, (len(shingles) - long_size) // 2),
                (short_size, 0),
                (short_size, len(shingles) - short_size),
            }:
                entries_by_size.setdefault(size, []).append(
                    (windows.fingerprints(size)[offset], item, offset)
                )
        columns_by_size = {
            size: zip(*entries) for size, entries in entries_by_size.items()
        }
        return {
            size: (
                HammingIndex(np.array(fingerprints), self.search.radius),
                items,
                window_offsets,
            )
            for size, (fingerprints, items, window_offsets) in columns_by_size.items()
        }

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.full(len(shingles), MAX_SHINGLE_WEIGHT)
        indices = np.searchsorted(self.shared[:-1], shingles.view(np.int64))
        return np.where(
            self.shared[indices] == shingles.view(np.int64),
            self.shared_weights[indices],
            MAX_SHINGLE_WEIGHT,
        )

    def _similarity(
        self, item_shingles: np.ndarray, window_shingles: np.ndarray
    ) -> float:
        """Return the weighted Jaccard similarity of two shingle multisets. Shingles not in the item get the maximum weight."""
        weights = self._weights(item_shingles)
        weight_map = dict(zip(item_shingles.tolist(), weights.tolist()))
        item_counts = Counter(item_shingles.tolist())
        window_counts = Counter(window_shingles.tolist())
        common_weight = sum(
            weight_map[shingle] * count
            for shingle, count in (item_counts & window_counts).items()
        )
        extra_weight = sum(
            weight_map.get(shingle, MAX_SHINGLE_WEIGHT) * count
            for shingle, count in (window_counts - item_counts).items()
        )
        return common_weight / (int(weights.sum()) + extra_weight)


def window_size(n_shingles: int) -> int:
    """Return the largest of the geometrically spaced window sizes that does not exceed ``n_shingles``."""
    size = 1
    while (next_size := max(size + 1, int(size * WINDOW_SIZE_RATIO))) <= n_shingles:
        size = next_size
    return size

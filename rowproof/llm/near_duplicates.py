"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. Texts that share a MinHash signature band become candidate
pairs. Their signatures are compared incrementally, and a pair is pruned once its posterior
probability of reaching the threshold falls below a tolerance. The remaining pairs are verified
against their shingle sets. This is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search", 2012).

Candidate pairs are never materialized as rows. Similar texts are grouped into blocks of bounded
size, and a *tile* is a pair of blocks that share a band. One task generates and verifies a tile's
candidates, then emits a match count and a spanning edge per text. This distributes arbitrarily large
near-duplicate clusters across many tasks while evaluating each pair exactly once.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rowproof.llm.arrays import (
    to_binary_array,
    from_binary_array,
    from_list_array,
    parent_indices,
    iter_slices,
)
from rowproof.llm.texts import map_text_chunks, sanitize_text, hash_shingles
from rowproof.operators.components import find_connected_components
from rowproof.operators.skew import join_lookup, with_group_aggregates
from rowproof.sources.scratch import materialize, materialized

PAIRS_SCHEMA = "doc_id BIGINT, other_id BIGINT, similarity DOUBLE"
SKETCH_CHUNK_BYTES = 512 << 10
VALUES_PER_PRUNING_ROUND = 32
COMPARISON_BATCH_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and LSH search settings for near-duplicate detection.

    Texts are lowercased and split on whitespace. With the defaults, the false negative rate is a few
    per million for pairs at the threshold, and much lower for more similar pairs.
    A block holds about ``block_texts`` texts, or fewer if it reaches ``block_shingles`` shingles first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 38
    band_values: int = 5
    tolerance: float = 1e-6
    block_texts: int = 400
    block_shingles: int = 400_000
    seed: int = 0

    @property
    def n_values(self) -> int:
        return self.bands * self.band_values

    def least_matches(self) -> dict[int, int]:
        """Map the number of signature values compared to the minimum matches needed to avoid pruning.

        Under a uniform prior, ``m`` matches among ``n`` values give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above the threshold equals the Binomial(n + 1, threshold) CDF at ``m``.
        """

        def get_min_matches(n: int) -> int:
            t = self.threshold
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < self.tolerance for posterior in posteriors)

        return {
            batch.stop: get_min_matches(batch.stop)
            for batch in iter_slices(self.n_values, VALUES_PER_PRUNING_ROUND)
        }


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (the number of other rows similar to it).

    A class is a connected component of the similarity graph, identified by its smallest id. Texts
    shorter than one shingle match only texts with the same words. Rows with no words or a null id
    have no matches and use their own id as the class id. Repeated rows count as ordinary duplicates,
    and distinct texts that share the same smallest id are assigned to the same class.
    """
    return _assign_duplicate_classes(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``duplicate_classes``, deduplicating repeated rows."""
    duplicates_df = _assign_duplicate_classes(docs, similarity).where(
        col("doc_id") != col("class_id")
    )
    keyed_df = docs.select(
        *_doc_key_columns(), struct("*").alias("row")
    ).dropDuplicates(["doc_id", "digest"])
    return keyed_df.join(duplicates_df, ["doc_id", "digest"], "left_anti").select(
        "row.*"
    )


@materialized
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``similarity``.

    Each text is identified by its smallest document id.
    """
    min_matches = similarity.least_matches()

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _find_similar_pairs(tile, similarity, min_matches)
        pair_ids = tile["doc_id"].to_numpy()[np.stack([left, right])]
        return pa.table(
            {
                "doc_id": pair_ids.min(axis=0),
                "other_id": pair_ids.max(axis=0),
                "similarity": jaccard,
            }
        )

    texts = _deduplicate_texts(_compute_sketches(docs, similarity))
    return _group_into_tiles(docs, texts, similarity).applyInArrow(
        find_tile_pairs, PAIRS_SCHEMA
    )


@materialized
def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_matches = similarity.least_matches()

    def summarise_tile(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_similar_pairs(tile, similarity, min_matches)
        src = np.append(left, right)
        dst = np.append(right, left)
        n_links = np.bincount(
            src, tile["copies"].to_numpy()[dst], tile.num_rows
        ).astype(np.int64)
        min_ids = tile["doc_id"].to_numpy().copy()
        while (min_ids[left] != min_ids[right]).any():
            np.minimum.at(min_ids, src, min_ids[dst])
        columns = {
            "text_id": tile["text_id"],
            "doc_id": tile["doc_id"],
            "lowest": min_ids,
            "n_links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    sketches = materialize(_compute_sketches(docs, similarity))
    texts = _deduplicate_texts(sketches)
    tiles = _group_into_tiles(docs, texts, similarity)
    edges = materialize(
        tiles.applyInArrow(
            summarise_tile,
            "text_id BIGINT, doc_id BIGINT, lowest BIGINT, n_links BIGINT",
        )
    )
    classes = (
        texts.join(
            edges.groupBy("text_id").agg(F.sum("n_links").alias("n_links")),
            "text_id",
            "left",
        )
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        .where(col("n_links") > 0)
        .join(
            find_connected_components(edges.select("doc_id", "lowest")).toDF(
                "doc_id", "class_id"
            ),
            "doc_id",
            "left",
        )
        .select("digest", coalesce("class_id", "doc_id").alias("class_id"), "n_links")
    )
    has_id = col("doc_id").isNotNull()
    return join_lookup(
        sketches.select("doc_id", "digest"), materialize(classes), ["digest"]
    ).withColumns(
        {
            "class_id": when(has_id, coalesce("class_id", "doc_id")),
            "n_links": zeroifnull(when(has_id, col("n_links"))),
        }
    )


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(sanitize_text("text"), 256)).alias("digest"),
    ]


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count and signature (the low 16 bits of each MinHash value)."""
    multipliers = np.random.default_rng(similarity.seed).integers(
        1 << 32, size=similarity.n_values, dtype=np.uint32
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(texts, similarity.shingle_words)
        hashes = shingles.astype(np.uint32)
        counts = np.diff(offsets)
        starts = offsets[:-1][counts > 0]
        signatures = np.zeros((len(texts), len(multipliers)), np.uint16)
        signatures[counts > 0] = np.transpose(
            [np.minimum.reduceat(hashes * mult, starts) for mult in multipliers | 1]
        )
        packed = to_binary_array(
            signatures, np.arange(len(texts) + 1) * signatures.strides[0]
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), packed], ["n_shingles", "signature"]
        )

    sketch_col = map_text_chunks(
        sketch_batch,
        "STRUCT<n_shingles: BIGINT, signature: BINARY>",
        "text",
        SKETCH_CHUNK_BYTES,
    )
    return docs.select(*_doc_key_columns(), sketch_col.alias("sketch")).select(
        "doc_id", "digest", "sketch.*"
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    return materialize(
        sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("text_id", monotonically_increasing_id())
    )


def _blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return texts that share an LSH band with another text, with their shared ``buckets`` and assigned ``block``.

    Each text is anchored to the smallest text id in its largest bucket, which co-locates near duplicates.
    Oversized anchor groups are salted across as many blocks as needed.
    """
    width = 2 * similarity.band_values
    bands = [
        xxhash64(lit(n), substring("signature", n * width + 1, width))
        for n in range(similarity.bands)
    ]
    bucket_entries = texts.select("text_id", explode(array(*bands)).alias("bucket"))
    aggregates = {"size": count("*"), "first": F.min("text_id")}
    candidates = materialize(
        with_group_aggregates(
            bucket_entries, ["bucket"], "text_id", aggregates, how="inner"
        )
        .groupBy("text_id")
        .agg(
            F.max(struct("size", "first"))["first"].alias("anchor"),
            collect_list("bucket").alias("buckets"),
        )
        .join(texts, "text_id")
    )
    block_fraction = greatest(
        col("n_shingles") / similarity.block_shingles, lit(1 / similarity.block_texts)
    )
    sized_df = with_group_aggregates(
        candidates, ["anchor"], "text_id", {"n_blocks": ceil(F.sum(block_fraction))}
    )
    salt = pmod(xxhash64("text_id"), coalesce("n_blocks", lit(1)))
    return materialize(sized_df.withColumn("block", xxhash64("anchor", salt)))


def _group_into_tiles(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> GroupedData:
    """Replicate each text and its shingles to every tile that pairs its block with one it shares a bucket with."""

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(texts, similarity.shingle_words)
        sets = [
            pd.unique(shingles[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    block_assignments = _blocks(texts, similarity)
    bucket_entries = block_assignments.select(
        "text_id", "block", explode("buckets").alias("bucket")
    )
    partner_blocks = (
        with_group_aggregates(
            bucket_entries,
            ["bucket"],
            "text_id",
            {"blocks": collect_set("block")},
            how="inner",
        )
        .groupBy("text_id")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("partners"))
    )
    return (
        docs.select(*_doc_key_columns(), "text")
        .join(
            block_assignments.join(partner_blocks, "text_id").hint("shuffle_hash"),
            ["doc_id", "digest"],
        )
        .dropDuplicates(["text_id"])
        .withColumn(
            "shingles", map_text_chunks(build_shingle_sets, "ARRAY<BIGINT>", "text")
        )
        .select(
            "text_id",
            "doc_id",
            "copies",
            "signature",
            "shingles",
            "block",
            explode("partners").alias("partner"),
        )
        .groupBy(
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: dict[int, int]
) -> tuple[np.ndarray, ...]:
    """Return the left and right row indices and Jaccard similarity of each matching pair in a tile."""
    signatures = (
        from_binary_array(tile["signature"])[0]
        .view(np.uint16)
        .reshape(tile.num_rows, -1)
    )
    left, right = _find_candidate_pairs(
        signatures, tile["block"].to_numpy(), similarity
    )
    left, right = prune_candidates(signatures, left, right, min_matches)
    jaccard = _jaccard(*from_list_array(tile["shingles"]), left, right)
    is_match = jaccard >= similarity.threshold
    return left[is_match], right[is_match], jaccard[is_match]


def _find_candidate_pairs(
    signatures: np.ndarray, blocks: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return candidate pairs across a tile's two blocks, or within the block for a single-block tile."""
    _, bands = np.unique(
        signatures.view(f"V{2 * similarity.band_values}"), return_inverse=True
    )
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks == blocks.max())
    shares_band = (bands[left_rows, None] == bands[None, right_rows]).any(axis=2)
    left, right = np.nonzero(
        np.triu(shares_band, 1) if blocks.min() == blocks.max() else shares_band
    )
    return left_rows[left], right_rows[right]


def prune_candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that have enough matching signature values after every pruning round."""
    matches = np.zeros(len(left), np.int64)
    for start, end in pairwise([0, *min_matches]):
        matches += (signatures[left, start:end] == signatures[right, start:end]).sum(
            axis=1
        )
        is_candidate = matches >= min_matches[end]
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity using per-text bitsets of shingles found in multiple texts."""
    if not len(left):
        return np.zeros(0)
    sizes = np.diff(offsets)
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (parent_indices(sizes)[shared_mask], bits >> 6),
        1 << (bits & 63).astype(np.uint64),
    )
    batches = iter_slices(len(left), max(COMPARISON_BATCH_WORDS // bitsets.shape[1], 1))
    overlap = np.concatenate(
        [
            np.bitwise_count(bitsets[left[b]] & bitsets[right[b]]).sum(axis=1)
            for b in batches
        ]
    )
    return overlap / (sizes[left] + sizes[right] - overlap)

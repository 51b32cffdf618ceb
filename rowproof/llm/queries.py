"""Predefined queries that apply the corpus operators to a directory of tables, each stored as ``NAME.parquet``.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabularies are loaded from
the directory in the ``TOKENIZER_DIR`` environment variable. Output files are written to scratch space.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    substring_index,
)

from rowproof.llm import quality, warc
from rowproof.llm.decontamination import find_leaks
from rowproof.llm.lattice import Vocabulary, load_vocabulary
from rowproof.llm.near_duplicates import duplicate_classes
from rowproof.llm.neighbours import find_nearest_neighbours
from rowproof.llm.repeats import cut_repeats
from rowproof.llm.segmentation import sample_segmentations
from rowproof.llm.training_order import read_sequences, write_shards
from rowproof.sources.scratch import scratch_folder

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_sentencepiece_vocabulary() -> Vocabulary:
    return load_vocabulary(get_tokenizer_path(SENTENCEPIECE_MODEL))


def is_held_out() -> Column:
    """Return true for the third of documents excluded from training and reserved for evaluating a classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    documents = read_table(spark, data_dir, "documents")
    return quality.train(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, and read every sequence back from its slot."""
    shard_dir = scratch_folder(spark, "shards")
    write_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        get_tokenizer_path(BYTE_BPE_RANKS),
        key="epoch-1",
    )
    return read_sequences(spark, shard_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and most similar item."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = get("leaks", 0)
    match_columns = [
        best_match[name].alias(name) for name in ("item_id", "similarity", "first_word")
    ]
    return leaks.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), *match_columns
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, read them back and resolve revisit records."""
    archive_dir = scratch_folder(spark, "archives")
    records = warc.deduplicate(
        warc.build_response_records(
            read_table(spark, data_dir, "pages"), datetime.now(UTC)
        )
    )
    return warc.resolve_revisits(
        warc.read_archives(warc.write_archives(records, archive_dir), archive_dir)
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_page, NULL) AS refers_to
FROM judged
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, across the full table, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), 5
    ).orderBy("query_id", "rank")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, each with a round-trip decoding check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_sentencepiece_vocabulary()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out."""
    scored = quality.score_documents(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats passages of 50+ bytes from earlier ones, with a digest of the rest."""
    return cut_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similar documents."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))

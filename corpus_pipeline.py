"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, decontamination, tokenisation.

Each stage consumes the previous stage's output, and all but the last preserve the document columns.
``sf_dir`` is a directory of tables as described in ``rowproof.llm.queries``. See each stage's
underlying operator for how it handles nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowproof.llm.decontamination import drop_contaminated
from rowproof.llm.near_duplicates import drop_near_duplicates
from rowproof.llm.quality import drop_low_quality
from rowproof.llm.queries import (
    load_sentencepiece_vocabulary,
    train_quality_model,
    read_table,
)
from rowproof.llm.repeats import drop_repeated_passages
from rowproof.llm.segmentation import sample_segmentations
from rowproof.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and recompute ``n_chars`` if present."""
    deduplicated_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, one row per segmentation."""
    return sample_segmentations(docs, load_sentencepiece_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

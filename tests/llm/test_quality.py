import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rowproof.llm import quality, queries
from tests.helpers import column, make_df, rows
from tests.llm.helpers import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

SHORT_TRAINING_CONFIG = quality.TrainingConfig(min_steps=1500)


def make_labels_df(spark, records):
    return make_df(spark, "doc_id BIGINT, label INT", records)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text by either uppercasing each word and appending "!!", or repeating it."""
    corrupt_word = (
        (lambda word: f"{word.upper()}!!")
        if seed % 2
        else (lambda word: " ".join([word] * 8))
    )
    return " ".join(map(corrupt_word, words(seed, 40)))


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_low_quality_text(n) if n < 30 else generate_text(n, 60))
            for n in range(100)
        ]
        + [(100, None), (None, "x")],
    )
    return docs_df, make_labels_df(
        spark,
        [(n, int(n >= 30)) for n in range(101)]
        + [(5, 0), (6, None), (7, 2), (None, 1)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.train(*examples, SHORT_TRAINING_CONFIG)


def test_score_is_softmax_of_mean_embedding_logits(spark, model):
    texts = [generate_text(200, 30), generate_low_quality_text(201), "  é\n", "one one"]
    scores = [
        score
        for _, score, _ in rows(
            quality.score_documents(make_documents_df(spark, enumerate(texts)), model)
        )
    ]
    for text, score in zip(texts, scores):
        features = quality.HashedFeatures(pa.array([text])).bag()
        logits = (
            model.output @ (features["shares"] @ model.embeddings[features["buckets"]])
            + model.bias
        )
        assert score == pytest.approx(
            np.exp(logits[1]) / np.exp(logits).sum(), abs=1e-5
        )


def test_word_features_include_unigram_bigram_and_character_ngrams():
    # " né " has three 2-grams, two 3-grams and one 4-gram.
    assert (
        quality.HashedFeatures(pa.array(["né"])).bag()["shares"].tolist() == [1 / 8] * 8
    )


def test_drops_unseen_low_quality_documents_based_on_full_text(spark, model):
    records = [
        (1, generate_text(300, 50)),
        (2, generate_low_quality_text(301)),
        (3, generate_low_quality_text(302)),
        (4, f"{generate_text(303, 5000)} {generate_low_quality_text(305) * 2000}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*records, records[0], (None, generate_text(304, 50))])
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert column(filtered_df, "doc_id") == [1, 1, None]
    assert_input_columns_preserved(filtered_df, docs_df)


def test_null_and_blank_texts_are_scored_from_bias_only(spark, model):
    scored_df = quality.score_documents(
        make_documents_df(spark, [(1, None), (2, ""), (3, " \n")]), model
    )
    assert (
        column(scored_df, "score")
        == [pytest.approx(1 / (1 + np.exp(model.bias[0] - model.bias[1])))] * 3
    )
    assert rows(quality.score_documents(make_documents_df(spark, []), model)) == []


def test_training_is_independent_of_partitioning_and_duplicate_rows(examples, model):
    docs_df, labels_df = examples
    retrained_model = quality.train(
        with_conflicting_columns(docs_df.union(docs_df).repartition(5), "label", "bag"),
        labels_df,
        SHORT_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_untrained_model_rejects_no_documents(spark, examples):
    untrained_model = quality.train(examples[0], make_labels_df(spark, []))
    assert rows(
        quality.score_documents(
            make_documents_df(spark, [(1, generate_low_quality_text(1))]),
            untrained_model,
        )
    ) == [(1, 0.5, 1)]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, folder):
    labels_df = queries.read_table(spark, medium_data, "labels")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{folder}/labels.parquet"
    )
    queries.read_table(spark, medium_data, "documents").write.parquet(
        f"{folder}/documents.parquet"
    )
    scored_rows = rows(queries.quality_scores(spark, medium_data))
    assert rows(queries.quality_scores(spark, folder)) == scored_rows

    true_labels = dict(rows(labels_df, "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    assert np.mean(is_correct) >= 0.98

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from rowproof.llm import queries
from rowproof.llm.segmentation import decode
from rowproof.sources.scratch import materialize
from tests.helpers import column, make_df, rows
from tests.llm.helpers import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 60)
# Synthetic cases: low-quality uppercase text, exact and near duplicates, a repeated passage, benchmark contamination.
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(2, 60).upper().replace(" ", "!! "),
    3: generate_text(1, 200),
    4: f"{generate_text(1, 200)} and a little more",
    5: f"{generate_text(5, 100)} {PASSAGE}",
    6: f"{PASSAGE}.{generate_text(6, 100)}",
    7: f"{generate_text(7, 100)} {ITEM} {generate_text(8, 100)}",
    8: generate_text(9, 20_000),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write input tables that exercise every stage and return their folder. Document 2 is labelled low quality."""
    folder = tmp_path_factory.mktemp("corpus")
    low_quality = {
        doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(20, 26)
    }
    docs = make_documents_df(spark, (TEXTS | low_quality).items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    is_high_quality = ~col("doc_id").isin(2, *low_quality)
    docs.select("doc_id", is_high_quality.cast("int").alias("quality")).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id BIGINT, text STRING", [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_tokens_decode_to_cleaned_documents(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    decoded = tokens.select(
        "doc_id", decode("ids", queries.load_sentencepiece_vocabulary())
    )
    expected_docs = [
        (1, TEXTS[1]),
        (5, TEXTS[5]),
        (6, f".{generate_text(6, 100)}"),
        (8, TEXTS[8]),
    ]
    assert rows(decoded) == [doc for doc in expected_docs for _ in range(3)]


def test_each_stage_processes_its_input_and_preserves_columns(spark, tables):
    input_df = make_documents_df(
        spark, [*TEXTS.items(), (1, TEXTS[1]), (None, generate_text(10, 80))]
    )
    docs = input_df = with_conflicting_columns(
        input_df.withColumn("n_chars", lit(None).cast("long"))
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert_input_columns_preserved(docs, input_df)
        doc_ids_by_stage.append(column(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [1, 1, 3, 4, 5, 6, 7, 8, None],
        *[[1, 5, 6, 7, 8, None]] * 2,
        [1, 5, 6, 8, None],
    ]
    assert all(len(text) == n_chars for text, n_chars in rows(docs, "text", "n_chars"))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, tables, stage):
    assert stage(spark, make_documents_df(spark, []), tables).count() == 0

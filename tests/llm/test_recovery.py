"""Test that operators that shuffle, sample or write files return the same results when failed tasks are retried."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs
from pyspark import TaskContext

from rowproof.llm import queries, warc
from rowproof.llm.decontamination import find_leaks
from rowproof.llm.files import whole_file
from rowproof.llm.near_duplicates import duplicate_classes
from rowproof.llm.neighbours import find_nearest_neighbours
from rowproof.llm.repeats import cut_repeats
from rowproof.llm.segmentation import sample_segmentations
from rowproof.llm.training_order import read_sequences, write_shards
from rowproof.sources.scratch import materialize, scratch_folder
from tests.helpers import make_df, rows
from tests.llm.helpers import generate_text


def with_first_attempt_failure(table, marker_path: Path):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise ConnectionError("A failure that is made up for the test")

    return table.mapInArrow(inject_failure, table.schema)


def shards(table):
    output_dir = scratch_folder(table.sparkSession, "shards")
    ranks_path = queries.get_tokenizer_path(queries.BYTE_BPE_RANKS)
    write_shards(
        table,
        output_dir,
        ranks_path,
        key="key",
        sequence_length=256,
        sequences_per_shard=32,
    )
    return read_sequences(table.sparkSession, output_dir)


def archives(table):
    output_dir = scratch_folder(table.sparkSession, "archives")
    pages_df = table.selectExpr(
        "doc_id AS page_id", "'https://a.example/' AS url", "text AS html"
    )
    records_df = warc.deduplicate(
        warc.build_response_records(pages_df, datetime(2026, 5, 1, tzinfo=UTC))
    )
    return warc.read_archives(warc.write_archives(records_df, output_dir), output_dir)


def leaks(table):
    return find_leaks(
        table,
        make_df(
            table.sparkSession,
            "item_id BIGINT, text STRING",
            [(1, generate_text(3, 30))],
        ),
    )


def segmentations(table):
    return sample_segmentations(table, queries.load_sentencepiece_vocabulary())


def neighbours(table):
    vectors_df = table.withColumnRenamed("doc_id", "vec_id")
    return find_nearest_neighbours(vectors_df, vectors_df)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus of seven base texts, each with exact and near duplicates."""
    vectors = np.random.default_rng(0).standard_normal((40, 4)).tolist()
    records = [
        (doc_id, generate_text(doc_id % 7, 80 + doc_id % 3), vector)
        for doc_id, vector in enumerate(vectors)
    ]
    return materialize(
        make_df(
            spark, "doc_id BIGINT, text STRING, embedding ARRAY<DOUBLE>", records
        ).repartition(2)
    )


@pytest.mark.parametrize(
    "job",
    [
        shards,
        archives,
        leaks,
        segmentations,
        neighbours,
        cut_repeats,
        duplicate_classes,
    ],
)
def test_task_retries_do_not_change_results(corpus, job, tmp_path):
    marker_path = tmp_path / "failed"
    assert (
        rows(job(with_first_attempt_failure(corpus, marker_path)))
        == rows(job(corpus))
        != []
    )
    assert marker_path.exists()


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    with whole_file(fs.LocalFileSystem(), f"{tmp_path}/shard") as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), whole_file(
        fs.LocalFileSystem(), f"{tmp_path}/shard"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]

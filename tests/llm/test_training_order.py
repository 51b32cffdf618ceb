import base64
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from rowproof.errors import InputError
from rowproof.llm.queries import BYTE_BPE_RANKS, get_tokenizer_path
from rowproof.llm.training_order import (
    SPLIT_PATTERN,
    Permutation,
    read_sequences,
    write_shards,
)
from tests.helpers import rows
from tests.llm.helpers import make_documents_df, generate_text, with_conflicting_columns

END_OF_TEXT = 50256
CORPUS = [
    (None, "no id"),
    *[(doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(1, 150)],
    (200, None),
    (201, ""),
    (202, "it's  a   gap \n\n then\u00a0 \u2003 more\t<|endoftext|> 12 345 漢字 🙂 "),
    (203, generate_text(0, 3000)),
    (300, "twice"),
    (300, "twice"),
]


def write(docs_df, shard_dir, key="key"):
    ranks_path = get_tokenizer_path(BYTE_BPE_RANKS)
    return write_shards(
        docs_df,
        str(shard_dir),
        ranks_path,
        key=key,
        sequence_length=64,
        sequences_per_shard=50,
    )


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*"))]


@pytest.fixture(scope="module")
def encoding():
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_BPE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    return str(shard_dir), write(
        with_conflicting_columns(
            make_documents_df(spark, CORPUS), "tokens", "slot", "offset"
        ),
        shard_dir,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    slots, other_slots = (
        Permutation(10_000, key).forward(indices) for key in ("one", "other")
    )
    assert abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    assert (slots == other_slots).sum() < 10
    large_permutation = Permutation(10**13, "one")
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )


def test_shard_tokens_match_reference_tokenizer(written, encoding):
    shard_dir, layout = written
    expected = [
        token
        for _, text in CORPUS
        for token in (*encoding.encode_ordinary(text or ""), END_OF_TEXT)
    ]

    *full_shards, last_shard = read_shard_bytes(shard_dir)
    assert {len(shard) for shard in full_shards} == {50 * 64 * 2}
    sequences_by_slot = np.frombuffer(
        b"".join([*full_shards, last_shard]), "<u2"
    ).reshape(-1, 64)
    unshuffled_tokens = (
        sequences_by_slot[layout.order.forward(np.arange(len(sequences_by_slot)))]
        .ravel()
        .tolist()
    )
    assert unshuffled_tokens == expected + [END_OF_TEXT] * (-len(expected) % 64)
    assert layout.n_tokens == len(expected)


def test_long_words_and_whitespace_runs_are_not_truncated(spark, encoding, folder):
    unspaced_text = generate_text(1, 30_000).replace(" ", "\n\u00a0\t")
    whitespace_text = "x" + " \n" * 600_000 + "y"
    docs_df = make_documents_df(spark, [(1, unspaced_text), (2, whitespace_text)])
    layout = write_shards(
        docs_df, folder, get_tokenizer_path(BYTE_BPE_RANKS), key="key"
    )
    sequences = read_sequences(spark, folder).toArrow().sort_by("sequence")
    tokens = (
        sequences["tokens"]
        .combine_chunks()
        .flatten()
        .to_numpy()[: layout.n_tokens - 1]
        .tolist()
    )
    first_doc_end = tokens.index(END_OF_TEXT)
    assert tokens[:first_doc_end] == encoding.encode_ordinary(unspaced_text)
    assert encoding.decode(tokens[first_doc_end + 1 :]) == whitespace_text


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir, layout = written
    all_rows = rows(read_sequences(spark, shard_dir))
    shards = read_shard_bytes(shard_dir)
    assert [slot for slot, *_ in all_rows] == sorted(
        sequence for _, sequence, *_ in all_rows
    )
    assert sum(n_tokens for *_, n_tokens, _ in all_rows) == layout.n_tokens
    for _, _, shard, offset, _, tokens in all_rows:
        assert np.frombuffer(shards[shard], "<u2", 64, offset).tolist() == tokens
    assert rows(read_sequences(spark, shard_dir, first_slot=73)) == all_rows[73:]
    assert rows(read_sequences(spark, shard_dir, first_slot=len(all_rows))) == []


def test_shard_bytes_are_independent_of_partitioning(spread_spark, written, folder):
    write(make_documents_df(spread_spark, CORPUS[::-1]).repartition(3), folder)
    assert read_shard_bytes(folder) == read_shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_non_empty_directory_is_rejected(
    spark, folder
):
    assert write(make_documents_df(spark, []), folder).n_shards == 0
    assert rows(read_sequences(spark, folder)) == []
    with pytest.raises(InputError, match="not empty"):
        write(make_documents_df(spark, []), folder)

"""Write token sequences to binary shards in training order.

Documents are tokenised, terminated with an end-of-text token, concatenated in ``doc_id`` order and
split into fixed-length sequences. A keyed Feistel permutation computes each sequence's slot (its
position in the training order) without any coordination between tasks. A single shuffle then sends
each slot range to the task that writes its shard. All sequences have the same byte size, so a
trainer can resume from any slot with a single seek.
"""

import base64
import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from rowproof.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    mix64,
    iter_slices,
)
from rowproof.llm.files import create_output_folder, whole_file
from rowproof.llm.texts import iter_chunks, sanitize_text
from rowproof.operators.ordered import with_running_aggregates
from rowproof.sources.objects import open_store
from rowproof.sources.scratch import materialize, scratch_scope

# Pre-tokenisation pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a million whitespace characters.
MAX_SAFE_WORD_LENGTH = 100_000
MANIFEST = "manifest.json"
FEISTEL_ROUNDS = 8
IDS_PER_RUN = 64
TOKENISE_CHUNK_BYTES = 8 << 20
READ_CHUNK_SIZE = 2 << 20


@dataclass(frozen=True)
class Permutation:
    """A stateless, keyed pseudo-random permutation of ``0 .. size - 1``."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network over a power-of-four domain, cycle-walking until all results are below ``size``."""
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        half_mask = (1 << half_bits) - 1
        indices = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & half_mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & half_mask)
            indices[pending] = right << half_bits | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in that folder as the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The number of bytes per sequence in a shard."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation from a sequence's index in the corpus to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07}.bin"


@scratch_scope()
def write_shards(
    docs: DataFrame,
    folder: str,
    ranks_file: str,
    *,
    key: str,
    sequence_length: int = 4096,
    sequences_per_shard: int = 4096,
) -> ShardLayout:
    """Tokenise the documents and write shards to a new folder, in the training order determined by ``key``.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken format. Its next free id is the end-of-text
    token, which also pads the last sequence. The manifest is written last and marks the folder as complete.

    Every row is written, including duplicates. A null or empty text yields only the end-of-text token,
    a long text spans several sequences, null ids sort first, and empty input produces no shards. If
    ids are unique, the output is byte-identical regardless of input partitioning.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    end_of_text = max(ranks.values()) + 1
    token_type = "<u2" if end_of_text < 1 << 16 else "<u4"
    file_system, path = create_output_folder(docs.sparkSession, folder)

    runs = _build_token_runs(docs, ranks, end_of_text, token_type)
    runs = materialize(
        runs.withColumns(
            {"content": xxhash64("tokens"), "run": monotonically_increasing_id()}
        )
    )
    offsets = with_running_aggregates(
        runs.drop("tokens"),
        ["first_id", "content", "run"],
        sums={"offset": col("n_tokens")},
    )
    runs_with_offsets = runs.join(
        materialize(offsets.select("run", "offset").hint("rebalance")), "run"
    )
    n_tokens = runs.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, token_type, end_of_text, key
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        segments = (
            segment
            for batch in batches
            for segment in zip(batch["slot"].to_pylist(), batch["packed"])
        )
        for shard_id, shard_segments in groupby(
            segments, lambda segment: segment[0] // sequences_per_shard
        ):
            with whole_file(file_system, f"{path}/{shard_name(shard_id)}") as file:
                for _, compressed in shard_segments:
                    file.write(decompress(compressed.as_buffer()))
            yield pa.record_batch({"shard": [shard_id]})

    partition_id = expr(f"CAST(slot DIV {sequences_per_shard} AS INT)")
    by_shard = _split_runs_by_sequence(runs_with_offsets, layout).repartitionById(
        max(layout.n_shards, 1), partition_id
    )
    written_shards = by_shard.sortWithinPartitions("slot", "offset").mapInArrow(
        write_partition, "shard BIGINT"
    )
    written_shards.write.format("noop").mode("append").save()
    with whole_file(file_system, f"{path}/{MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences from ``first_slot`` onwards, each with its corpus index, shard and byte offset.

    Earlier slots are not read. ``n_tokens`` is the length of ``tokens`` excluding padding.
    """
    file_system, path = open_store(spark, folder)
    with file_system.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    seq_len = layout.sequence_length
    per_shard = layout.sequences_per_shard

    def read_shard(shard_id: int) -> Iterator[pa.RecordBatch]:
        slots = np.arange(
            max(shard_id * per_shard, first_slot),
            min((shard_id + 1) * per_shard, layout.n_sequences),
        )
        sequence_ids = layout.order.backward(slots)
        offsets = slots % per_shard * layout.stride
        with file_system.open_input_file(f"{path}/{shard_name(shard_id)}") as file:
            for chunk in iter_slices(
                len(slots), max(READ_CHUNK_SIZE // layout.stride, 1)
            ):
                count = chunk.stop - chunk.start
                tokens = np.frombuffer(
                    file.read_at(count * layout.stride, offsets[chunk.start]),
                    layout.token_type,
                )
                columns = {
                    "slot": slots[chunk],
                    "sequence": sequence_ids[chunk],
                    "shard": slots[chunk] // per_shard,
                    "byte_offset": offsets[chunk],
                    "n_tokens": np.minimum(
                        layout.n_tokens - sequence_ids[chunk] * seq_len, seq_len
                    ),
                    "tokens": to_list_array(
                        tokens.astype(np.int32), np.arange(count + 1) * seq_len
                    ),
                }
                yield pa.record_batch(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                yield from read_shard(shard_id)

    first_shard = first_slot // per_shard
    shards = spark.range(
        first_shard,
        layout.n_shards,
        numPartitions=max(layout.n_shards - first_shard, 1),
    )
    return shards.mapInArrow(
        read_partition,
        "slot BIGINT, sequence BIGINT, shard BIGINT, byte_offset BIGINT, n_tokens BIGINT, tokens ARRAY<INT>",
    )


def _build_token_runs(
    docs: DataFrame, ranks: dict[bytes, int], end_of_text: int, token_type: str
) -> DataFrame:
    """Tokenise the documents, returning one row per run of adjacent rows with consecutive ids.

    No other document can sort inside a run, so each run needs only one offset.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = _build_word_encoder(ranks)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], TOKENISE_CHUNK_BYTES):
                tokens, offsets = _encode(encode_word, batch["text"][chunk], token_type)
                tokens = np.insert(tokens, offsets[1:], end_of_text)
                offsets = offsets + np.arange(len(offsets))
                ids = (
                    batch["doc_id"][chunk].fill_null(np.iinfo(np.int64).min).to_numpy()
                )
                run_starts = np.flatnonzero(
                    (np.diff(ids, prepend=ids[0]) != 1) | (ids % IDS_PER_RUN == 0)
                )
                run_offsets = np.append(offsets[run_starts], len(tokens))
                run_tokens = to_binary_array(tokens, run_offsets * tokens.itemsize)
                yield pa.record_batch(
                    {
                        "first_id": ids[run_starts],
                        "n_tokens": np.diff(run_offsets),
                        "tokens": run_tokens,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenise, "first_id BIGINT, n_tokens BIGINT, tokens BINARY")


def _build_word_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Build a BPE word encoder. Very long words are pre-split with the same pattern, which yields identical tokens."""

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode_word(word: str) -> list[int]:
        if len(word) <= MAX_SAFE_WORD_LENGTH:
            return get_encoder(SPLIT_PATTERN)(word)
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, word)
            for token in get_encoder("(?s).+")(piece)
        ]

    return encode_word


def _encode(
    encode_word: Callable[[str], list[int]], texts: pa.Array, token_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens and each text's offsets into them, encoding each distinct word only once.

    The split pattern never joins a visible character to a following space, so splitting there yields identical tokens.
    """
    data, text_offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    list_type = pa.list_(pa.from_numpy_dtype(np.dtype(token_type)))
    encoded = pa.array(
        map(encode_word, words.dictionary.to_numpy(zero_copy_only=False)), list_type
    )
    tokens, word_offsets = from_list_array(encoded.take(words.indices))
    return tokens, word_offsets[np.searchsorted(boundaries, text_offsets)]


def _split_runs_by_sequence(runs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split runs at sequence boundaries and assign each segment its sequence's slot.

    Segments are compressed here because Spark's default shuffle codec barely compresses token ids.
    """
    seq_len = layout.sequence_length

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            offsets, segments = [], []
            for start, run in zip(batch["offset"].to_pylist(), batch["tokens"]):
                tokens = np.frombuffer(run.as_buffer(), layout.token_type)
                if start + len(tokens) == layout.n_tokens:
                    tokens = np.pad(
                        tokens,
                        (0, -layout.n_tokens % seq_len),
                        constant_values=layout.end_of_text,
                    )
                for begin, end in pairwise(
                    [
                        0,
                        *range(seq_len - start % seq_len, len(tokens), seq_len),
                        len(tokens),
                    ]
                ):
                    offsets.append(start + begin)
                    segments.append(compress(tokens[begin:end]))
            slots = layout.order.forward(np.array(offsets) // seq_len)
            yield pa.record_batch(
                {"slot": slots, "offset": offsets, "packed": segments}
            )

    return runs.select("offset", "tokens").mapInArrow(
        split_runs, "slot BIGINT, offset BIGINT, packed BINARY"
    )

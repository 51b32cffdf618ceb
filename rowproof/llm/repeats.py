"""Exact byte-level substring deduplication: remove passages that also occur in a document with a smaller id.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs in an earlier document.
Equal windows are adjacent in the suffix order of the corpus, which ``phrases`` derives from a
prefix-free parse. That order is built in ranges, and only where duplicates are possible:

1. Parse the documents and shuffle their trigger hashes to find the triggers that occur in
   multiple documents. Most do not, and their phrases are never shuffled.
2. Shuffle the remaining phrases by trigger. Each task sorts the suffixes of its partition of the
   dictionary and of the parse, combines them, and emits match records for the duplicate windows.
3. Merge the matches into spans per document.

Both shuffles use a map-side combine, so a passage in a third of all documents costs its reducer one
record per input chunk. To avoid skew, the windows of a hot trigger are partitioned individually.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from rowproof.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    hash_spans,
)
from rowproof.llm.phrases import (
    Parse,
    to_binary_keys,
    sort_windows,
    max_run_bytes,
    parse,
    extract_padded_substrings,
)
from rowproof.llm.texts import iter_chunks
from rowproof.sources.scratch import materialize, materialized

PARSE_CHUNK_BYTES = 4 << 20
RUN_BATCH_SIZE = 100_000
# Target group sizes: bytes of input text for the trigger shuffle, and runs for the phrase shuffle.
BYTES_PER_GROUP = 16 << 20
RUNS_PER_GROUP = 20_000

# Triggers are keyed by the low 32 bits of their hash. A collision only shuffles a phrase unnecessarily.
TRIGGER_USAGE_DTYPE = np.dtype([("trigger", "<i4"), ("doc_id", "<i8"), ("uses", "<i4")])
# A range of consecutive windows in one text. ``version`` distinguishes different texts with the same id.
LOCATION_FIELDS = [
    ("doc_id", "<i8"),
    ("version", "<i4"),
    ("start", "<i4"),
    ("n_windows", "<i4"),
]
# Windows are duplicates if ``like`` is REPEATED; otherwise they inherit the status of those at that offset in the same text.
MATCH_DTYPE = np.dtype([*LOCATION_FIELDS, ("like", "<i4")])
REPEATED = -1

PACKED_SCHEMA = "group BIGINT, settled BOOLEAN, records BINARY"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def cut_repeats(
    docs: DataFrame, min_bytes: int = 50, hot_uses: int = 2000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Spans are maximal, sorted, half-open ranges of zero-based UTF-8 byte offsets. Windows are matched
    against the original input and never cross documents, so nothing is removed from null, empty or short texts.
    Rows with the same id are not deduplicated against each other, and null ids are excluded from matching.
    ``hot_uses`` is the occurrence count above which a trigger's phrases are spread across tasks.
    """
    return _with_spans(docs.select("doc_id", "text"), min_bytes, hot_uses).select(
        "row.doc_id",
        length(_as_bytes("row.text")).cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        coalesce(_remove_spans(bytes), _as_bytes("row.text")).alias("kept"),
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, hot_uses: int = 2000
) -> DataFrame:
    """Remove the spans found by ``cut_repeats`` from each text, dropping rows whose text is entirely removed.

    A character split by a span boundary is removed completely. Other columns are unchanged.
    """
    remaining_text = _remove_spans(
        lambda segment: segment.decode(errors="ignore").encode()
    ).cast("string")
    deduplicated = _with_spans(docs, min_bytes, hot_uses).select(
        "row", remaining_text.alias("remainder")
    )
    text = coalesce("remainder", "row.text")
    retained = deduplicated.where(col("remainder").isNull() | (col("remainder") != ""))
    return retained.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _as_bytes(text_col: str) -> Column:
    return coalesce(text_col, lit("")).cast("binary")


def _doc_key_columns() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")]


def _with_spans(docs: DataFrame, window: int, hot_uses: int) -> DataFrame:
    spans = _find_repeated_spans(docs, window, hot_uses).hint("shuffle_hash")
    return docs.select(*_doc_key_columns(), struct("*").alias("row")).join(
        spans, ["doc_id", "version"], "left"
    )


def _remove_spans(clean_segment: Callable[[bytes], bytes]) -> Column:
    """Clean and concatenate the text segments outside a row's spans. Returns null for rows without spans."""

    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            clean_segment(text[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [
                row_spans and remove_from_text(text.as_py(), row_spans)
                for text, row_spans in rows
            ],
            pa.binary(),
        )

    affected_text = when(col("spans").isNotNull(), _as_bytes("row.text"))
    return arrow_udf(remove_from_batch, "BINARY").asNondeterministic()(
        affected_text, "spans"
    )


@materialized
def _find_repeated_spans(docs: DataFrame, window: int, hot_uses: int) -> DataFrame:
    texts = docs.select(*_doc_key_columns(), _as_bytes("text").alias("text")).where(
        col("doc_id").isNotNull()
    )
    min_groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shared_triggers = materialize(
        _find_shared_triggers(
            texts, window, max(math.ceil(n_bytes / BYTES_PER_GROUP), min_groups)
        )
    )

    hot_triggers = materialize(
        shared_triggers.where(col("uses") > hot_uses)
        .select("trigger", lit(True).alias("is_hot"))
        .distinct()
    )
    triggers_by_doc = (
        shared_triggers.join(hot_triggers, "trigger", "left")
        .groupBy("doc_id")
        .agg(
            collect_set("trigger").alias("shared"),
            collect_set(when(col("is_hot"), col("trigger"))).alias("hot"),
        )
    )
    n_groups = max(math.ceil(shared_triggers.count() / RUNS_PER_GROUP), min_groups)
    # Materialize the input and output of the phrase shuffle so that no other shuffle is on disk at the same time.
    candidates = materialize(texts.join(triggers_by_doc.hint("shuffle_hash"), "doc_id"))
    matches = materialize(_find_window_matches(candidates, window, n_groups))

    def build_spans(match_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _merge_windows_into_spans(
                    *map(np.asarray, row_matches.values.flatten()), window
                )
                for row_matches in match_lists
            ],
            ARROW_SPANS_TYPE,
        )

    matches_by_text = matches.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "n_windows", "like")).alias("reports"),
        F.min("like").alias("like"),
    )
    with_duplicates = matches_by_text.where(col("like") == REPEATED)
    return with_duplicates.select(
        "doc_id",
        "version",
        arrow_udf(build_spans, SPANS_TYPE)("reports").alias("spans"),
    )


def _find_shared_triggers(texts: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Return ``doc_id`` and ``trigger`` for every trigger that occurs in more than one document.

    At least one row per trigger has its corpus-wide occurrence count in ``uses``.
    """

    def emit_trigger_usages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, _, _, runs in _parse_batches(batches, window):
            doc_ids = chunk["doc_id"].to_numpy()[runs.text]
            codes, triggers = pd.factorize(runs.trigger)
            min_ids, max_ids = _min_max_by_group(codes, doc_ids, len(triggers))
            is_shared = min_ids != max_ids
            is_between = (min_ids[codes] < doc_ids) & (doc_ids < max_ids[codes])
            # The reducer needs only the min and max ids to detect a shared trigger. Ids in between are known to share it.
            emitted_triggers = np.append(triggers, triggers[is_shared])
            counts = np.pad(np.bincount(codes), (0, is_shared.sum()))
            usages = _build_records(
                TRIGGER_USAGE_DTYPE,
                emitted_triggers,
                np.append(min_ids, max_ids[is_shared]),
                counts,
            )
            yield _pack_records(
                usages, (emitted_triggers >> 32) % n_groups, settled=False
            )
            resolved = _build_records(
                TRIGGER_USAGE_DTYPE, runs.trigger[is_between], doc_ids[is_between], 0
            )
            yield _pack_records(
                resolved,
                (resolved["doc_id"] ^ resolved["trigger"]) % n_groups,
                settled=True,
            )

    def reduce_trigger_usages(group: pa.Table) -> pa.Table:
        usages = _unpack_records(group, TRIGGER_USAGE_DTYPE, settled=False)
        resolved = _unpack_records(group, TRIGGER_USAGE_DTYPE, settled=True)
        codes, triggers = pd.factorize(usages["trigger"])
        min_ids, max_ids = _min_max_by_group(codes, usages["doc_id"], len(triggers))
        is_shared = (min_ids != max_ids)[codes]
        shared_usages = usages[is_shared]
        shared_usages["uses"] = np.minimum(
            np.bincount(codes, usages["uses"]), 2**31 - 1
        )[codes[is_shared]]
        return _to_arrow_table(np.append(shared_usages, resolved))

    packed_usages = texts.select("doc_id", "text").mapInArrow(
        emit_trigger_usages, PACKED_SCHEMA
    )
    return packed_usages.groupBy("group").applyInArrow(
        reduce_trigger_usages, "trigger INT, doc_id BIGINT, uses INT"
    )


def _find_window_matches(texts: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Return match records for duplicate windows. ``texts`` must include the ``shared`` and ``hot`` trigger lists."""
    width = max_run_bytes(window)
    run_dtype = np.dtype(
        [*LOCATION_FIELDS, ("phrase_length", "<i4"), ("bytes", "u1", width + 2)]
    )

    def partition_runs(
        runs: np.ndarray, partition_keys: np.ndarray, is_hot: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_first, matches = _deduplicate_runs(runs)
        yield _pack_records(
            matches, (matches["doc_id"] + matches["start"]) % n_groups, settled=True
        )
        yield _pack_records(
            runs[is_first & ~is_hot],
            (partition_keys[is_first & ~is_hot] >> 32) % n_groups,
            settled=False,
        )
        hot_runs = runs[is_first & is_hot]
        for batch_slice in iter_slices(len(hot_runs), max(RUN_BATCH_SIZE // window, 1)):
            exploded, hashes = _explode_windows(hot_runs[batch_slice], window)
            yield from partition_runs(exploded, hashes, np.zeros(len(exploded), bool))

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data, offsets, parsed in _parse_batches(batches, window):
            shared_runs = parsed.select(_has_listed_trigger(parsed, chunk["shared"]))
            for runs in map(
                shared_runs.select, iter_slices(len(shared_runs.start), RUN_BATCH_SIZE)
            ):
                key_columns = [
                    chunk[name].to_numpy()[runs.text] for name in ("doc_id", "version")
                ]
                run_bytes = extract_padded_substrings(
                    data, runs.start, runs.n_windows + window - 1, width
                )
                position_columns = [
                    runs.start - offsets[runs.text],
                    runs.n_windows,
                    runs.phrase_length,
                ]
                records = _build_records(
                    run_dtype, *key_columns, *position_columns, run_bytes
                )
                yield from partition_runs(
                    records, runs.trigger, _has_listed_trigger(runs, chunk["hot"])
                )

    def find_group_matches(group: pa.Table) -> pa.Table:
        matches = _find_duplicate_windows(
            _unpack_records(group, run_dtype, settled=False), window
        )
        return _to_arrow_table(
            np.append(matches, _unpack_records(group, MATCH_DTYPE, settled=True))
        )

    by_trigger = texts.mapInArrow(emit_runs, PACKED_SCHEMA).groupBy("group")
    return by_trigger.applyInArrow(
        find_group_matches,
        "doc_id BIGINT, version INT, start INT, n_windows INT, like INT",
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Parse]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], PARSE_CHUNK_BYTES):
            data, offsets = from_binary_array(batch["text"][chunk])
            yield batch[chunk], data, offsets, parse(data, offsets, window)


def _has_listed_trigger(runs: Parse, trigger_lists: pa.Array) -> np.ndarray:
    return pc.is_in(runs.trigger.astype(np.int32), trigger_lists.flatten()).to_numpy(
        zero_copy_only=False
    )


def _deduplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate runs by their bytes. Returns a mask of first occurrences to shuffle, and match records for the rest."""
    encoded = to_binary_keys(runs["bytes"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids, _ = _min_max_by_group(codes, runs["doc_id"], len(encoded.dictionary))
    in_later_doc = runs["doc_id"] > min_ids[codes]
    canonical_idx = _min_max_by_group(
        codes[~in_later_doc], np.flatnonzero(~in_later_doc), len(min_ids)
    )[0][codes]
    is_first = ~in_later_doc & (
        (canonical_idx == np.arange(len(runs)))
        | (runs["version"] != runs["version"][canonical_idx])
    )
    source_starts = np.where(in_later_doc, REPEATED, runs["start"][canonical_idx])
    return is_first, _merge_adjacent_matches(
        _build_records(
            MATCH_DTYPE, *(runs[name] for name, _ in LOCATION_FIELDS), source_starts
        )[~is_first]
    )


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge each match into the previous one when it directly continues it."""
    previous, current = matches[:-1], matches[1:]
    is_continuation = np.zeros(len(matches), bool)
    is_continuation[1:] = (
        (current["doc_id"] == previous["doc_id"])
        & (current["version"] == previous["version"])
        & (current["start"] == previous["start"] + previous["n_windows"])
        & (
            current["like"]
            == np.where(
                previous["like"] == REPEATED,
                REPEATED,
                previous["like"] + previous["n_windows"],
            )
        )
    )
    merged = matches[~is_continuation]
    merged["n_windows"] = np.add.reduceat(
        matches["n_windows"], np.flatnonzero(~is_continuation)
    )
    return merged


def _explode_windows(runs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Explode runs into single-window runs, and return them with the hash of each window's bytes."""
    run_idx = parent_indices(runs["n_windows"])
    window_offsets = concat_ranges(0, runs["n_windows"])
    data = runs["bytes"].ravel()
    lengths = np.full_like(run_idx, window)
    starts = run_idx * runs["bytes"].shape[1] + window_offsets
    exploded = runs.take(run_idx)
    exploded["start"] += window_offsets
    exploded["n_windows"] = 1
    exploded["phrase_length"] = np.minimum(
        exploded["phrase_length"] - window_offsets, window
    )
    exploded["bytes"] = extract_padded_substrings(
        data, starts, lengths, max_run_bytes(window)
    )
    return exploded, hash_spans(data, starts, lengths)


def _find_duplicate_windows(runs: np.ndarray, window: int) -> np.ndarray:
    """Return match records for windows that also occur in a document with a smaller id."""
    if not len(runs):
        return np.zeros(0, MATCH_DTYPE)
    counts = runs["n_windows"].astype(np.int64)
    phrase_lengths = runs["phrase_length"].astype(np.int64)
    order, group_starts = sort_windows(
        np.ascontiguousarray(runs["bytes"]), counts, phrase_lengths, window
    )
    doc_ids = np.repeat(runs["doc_id"], counts)[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )

    run_idx = parent_indices(counts)
    boundaries = find_run_starts(run_idx << 1 | is_duplicate)
    starts = boundaries[is_duplicate[boundaries]]
    lengths = np.diff(boundaries, append=len(order))[is_duplicate[boundaries]]
    match_run_idx = run_idx[starts]
    starts_in_text = (
        runs["start"][match_run_idx]
        + starts
        - lengths_to_offsets(counts)[match_run_idx]
    )
    return _build_records(
        MATCH_DTYPE,
        runs["doc_id"][match_run_idx],
        runs["version"][match_run_idx],
        starts_in_text,
        lengths,
        REPEATED,
    )


def _merge_windows_into_spans(
    starts: np.ndarray, counts: np.ndarray, source_starts: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by the duplicate windows of one text."""
    is_resolved = source_starts == REPEATED
    is_duplicate = np.zeros(
        int((np.maximum(starts, source_starts) + counts).max()), bool
    )
    is_duplicate[concat_ranges(starts[is_resolved], counts[is_resolved])] = True
    if not is_resolved.all():
        copies = concat_ranges(starts[~is_resolved], counts[~is_resolved])
        sources = concat_ranges(source_starts[~is_resolved], counts[~is_resolved])
        while len(
            new_duplicates := copies[is_duplicate[sources] & ~is_duplicate[copies]]
        ):
            is_duplicate[new_duplicates] = True
    positions = np.flatnonzero(is_duplicate)
    gaps = np.flatnonzero(np.diff(positions) > window)
    return list(
        zip(
            [positions[0], *positions[gaps + 1]],
            [*positions[gaps] + window, positions[-1] + window],
        )
    )


def _min_max_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value of each group."""
    values = np.ascontiguousarray(values)
    limits = np.iinfo(np.int64)
    min_values = np.full(n_groups, limits.max)
    max_values = np.full(n_groups, limits.min)
    np.minimum.at(min_values, group_ids, values)
    np.maximum.at(max_values, group_ids, values)
    return min_values, max_values


def _build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _pack_records(
    records: np.ndarray, group_ids: np.ndarray, *, settled: bool
) -> pa.RecordBatch:
    """Pack records into one row per group, since they are too small to justify per-row shuffle overhead.

    ``settled`` records were already resolved on the map side and pass through the reducer unchanged.
    """
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_starts = find_run_starts(group_ids[order])
    packed = to_binary_array(
        records.take(order).view(np.uint8),
        np.append(group_starts, len(order)) * records.itemsize,
    )
    columns = [
        group_ids[order[group_starts]].astype(np.int64),
        np.full(len(group_starts), settled),
        packed,
    ]
    return pa.record_batch(columns, names=["group", "settled", "records"])


def _unpack_records(group: pa.Table, dtype: np.dtype, *, settled: bool) -> np.ndarray:
    return from_binary_array(
        group["records"].filter(pc.equal(group["settled"], settled))
    )[0].view(dtype)


def _to_arrow_table(records: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )

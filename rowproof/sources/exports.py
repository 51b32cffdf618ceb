"""Parallel reads and writes for CSV files of any size, with headers and multiline values.

A task that starts mid-file cannot know whether it is inside a quoted field. Lines are therefore grouped
into blocks, and each block is scanned for both possible starting quote states. A window over this small
per-block metadata resolves each block's actual state and detects files that end inside quotes. If a block
starts inside quotes, its leading record fragment is appended to the block where that record began.
"""

import re
import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    get,
    lag,
    last,
    lead,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from rowproof.errors import InputError
from rowproof.functions.csv_text import (
    BALANCED_QUOTES,
    RECORD,
    join_fields,
    split_fields,
    split_records,
)
from rowproof.operators.ordered import with_running_aggregates
from rowproof.sources.csv import FIRST_ROW_NUM, MISSING_TOKENS, nullify_missing
from rowproof.sources.inference import infer_column_types
from rowproof.sources.objects import DRAFT, open_store
from rowproof.sources.scratch import (
    materialize,
    materialized,
    scratch_folder,
    scratch_scope,
)

BLOCK_BYTES = 1 << 20
PLACE = ("path", "split", "place")
BLOCK_SCHEMA = (
    "path STRING, split BIGINT, place BIGINT, text BINARY, "
    "open_after_closed BOOLEAN, open_after_open BOOLEAN, first_record_end BIGINT"
)
CLOSED_TEXT = re.compile(BALANCED_QUOTES.encode())
WHOLE_RECORD = re.compile(rf"{RECORD}[\r\n]".encode())


@dataclass(frozen=True)
class Export:
    """Parsed CSV files with a shared header. Each record has ``fields`` and a ``file_row`` numbered across files."""

    header: list[str]
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Export":
        """Parse a file, or all files in a folder in path order. Short records are padded with nulls.

        Raises ``InputError`` if a file ends inside quotes, has a record with more fields than its
        header, or has a different header from the other files.
        """
        lines = spark.read.text(path, lineSep="\n")
        records_df = _parse_records(
            lines.select("_metadata.file_path", "_metadata.file_block_start", "value")
        )
        is_first_block = (
            row_number().over(Window.partitionBy("path").orderBy(*PLACE)) == 1
        )
        sizes_df = records_df.groupBy(*PLACE).agg(
            F.count("*").alias("size"), F.max(F.size("fields")).alias("width")
        )
        blocks_df = materialize(
            sizes_df.withColumn("headers", is_first_block.cast("int"))
        )

        headers_df = records_df.filter(col("position") == 0).join(
            blocks_df.filter(col("headers") == 1), list(PLACE)
        )
        headers = (
            headers_df.groupBy("fields")
            .agg(F.min("path").alias("path"))
            .orderBy("path")
            .take(2)
        )
        if not headers:
            raise InputError(f"{path} has no header")
        if len(headers) > 1:
            raise InputError(
                f"{headers[1].path} has another header than {headers[0].path}"
            )
        if malformed_block := blocks_df.filter(
            col("width") > len(headers[0].fields)
        ).first():
            raise InputError(
                f"{malformed_block.path} has a record with more fields than its header"
            )

        offsets_df = with_running_aggregates(
            blocks_df, PLACE, sums={"before": col("size") - col("headers")}
        )
        index_in_block = col("position") - col("headers")
        numbered_df = records_df.join(materialize(offsets_df), list(PLACE)).filter(
            index_in_block >= 0
        )
        file_row = (col("before") + index_in_block + FIRST_ROW_NUM).alias("file_row")
        return cls(headers[0].fields, numbered_df.select(file_row, "fields"))

    @property
    def columns(self) -> list[str]:
        """Column names from the header. Blank names and case-insensitive duplicates get a position suffix."""
        index_by_name = {}
        for index, name in sorted(
            enumerate(self.header), key=lambda entry: not entry[1].islower()
        ):
            index_by_name.setdefault(name.lower(), index)
        return [
            (
                name
                if name and index_by_name[name.lower()] == index
                else f"{name}_{index + 1}"
            )
            for index, name in enumerate(self.header)
        ]

    def as_text(self, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
        """Return ``row_num`` followed by every column as a string, so invalid values are preserved.

        An existing ``row_num`` column is reused, with non-numeric values cast to null.
        """
        values = {
            name: nullify_missing(get("fields", index), missing)
            for index, name in enumerate(self.columns)
        }
        row_num = (
            values.pop("row_num", col("file_row")).try_cast("long").alias("row_num")
        )
        return self.records.select(
            row_num, *[value.alias(name) for name, value in values.items()]
        )

    def with_inferred_types(self) -> DataFrame:
        """Return the records cast to the types from ``infer_column_types``, with missing-value tokens as null."""
        types_df = infer_column_types(
            self.records.withColumn("header", lit(self.header))
        )
        types_by_position = dict(
            types_df.select("column_no", "inferred_type").collect()
        )
        values = [
            nullify_missing(get("fields", index))
            .cast(types_by_position.get(index + 1, "string"))
            .alias(name)
            for index, name in enumerate(self.columns)
        ]
        return self.records.select(*values)


@scratch_scope()
def write_export(
    rows: DataFrame, path: str, columns: Sequence[str], order_by: str
) -> None:
    """Atomically write the columns to a single CSV file with a header, sorted by ``order_by``.

    Tasks write row ranges to temporary part files. On a mounted file system, the parts are then copied
    to their offsets in the output in parallel. On an append-only store, they are copied sequentially.
    """
    spark = rows.sparkSession
    parts_folder = f"{scratch_folder(spark, 'export')}/parts"
    lines = rows.orderBy(order_by).select(join_fields(*map(col, columns)))
    lines.write.text(parts_folder, compression="none", lineSep="\n")
    (source_fs, parts_path), (target_fs, output_path) = open_store(
        spark, parts_folder
    ), open_store(spark, path)
    file_infos = source_fs.get_file_info(fs.FileSelector(parts_path))
    parts = sorted(
        (part.path, part.size) for part in file_infos if part.extension == "txt"
    )

    parent = output_path.rpartition("/")[0]
    temp_path = f"{parent}/{DRAFT}{uuid4().hex}"
    header = f"{','.join(columns)}\n".encode()
    offsets = list(accumulate((size for _, size in parts), initial=len(header)))
    is_local = target_fs.type_name == "local"

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids = [part_id for batch in batches for part_id in batch["id"].to_pylist()]
        with (
            open(temp_path, "r+b")
            if is_local
            else target_fs.open_output_stream(temp_path, compression=None)
        ) as file:
            file.write(header)
            for part_id in part_ids:
                if is_local:
                    file.seek(offsets[part_id])
                with source_fs.open_input_stream(parts[part_id][0]) as part:
                    shutil.copyfileobj(part, file, BLOCK_BYTES)
        yield from ()

    target_fs.create_dir(parent)
    target_fs.open_output_stream(temp_path, compression=None).close()
    part_ids_df = spark.range(
        len(parts), numPartitions=max(len(parts), 1) if is_local else 1
    )
    part_ids_df.mapInArrow(copy_parts, "id BIGINT").write.format("noop").mode(
        "append"
    ).save()
    target_fs.move(temp_path, output_path)


@materialized
def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse every record, including headers, into ``fields``, keyed by block and ``position`` within the block."""
    blocks_df = materialize(lines.mapInArrow(_group_lines_into_blocks, BLOCK_SCHEMA))
    window = Window.partitionBy("path").orderBy(*PLACE)
    # Each block preserves the quote state, toggles it, or resets it to a fixed value.
    after_closed = col("open_after_closed")
    after_open = col("open_after_open")
    is_toggled = count_if(after_closed & ~after_open).over(window) % 2 == 1
    last_reset = last(
        when(after_closed == after_open, after_closed != col("flipped")),
        ignorenulls=True,
    )
    starts_record = ~col("starts_open") | col("first_record_end").isNotNull()
    start_block = F.max(when(starts_record, struct(*PLACE))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    open_blocks_df = materialize(
        blocks_df.drop("text")
        .withColumn("flipped", is_toggled)
        .withColumn(
            "ends_open", coalesce(last_reset.over(window), lit(False)) != col("flipped")
        )
        .withColumn("starts_open", lag("ends_open", default=False).over(window))
        .withColumns(
            {
                "began_in": start_block,
                "cut_off": col("ends_open") & lead("place").over(window).isNull(),
            }
        )
        .filter(col("starts_open") | col("cut_off"))
        .select(*PLACE, "began_in", "cut_off")
    )
    if truncated_block := open_blocks_df.filter("cut_off").first():
        raise InputError(
            f"{truncated_block.path} ends inside quotes; it is cut off, or a quote was never closed"
        )

    fragment_length = coalesce("first_record_end", length("text")).cast("int")
    fragment = struct(
        *PLACE, substring("text", 1, fragment_length).cast("string").alias("text")
    )
    continuations_df = (
        blocks_df.join(open_blocks_df, list(PLACE))
        .groupBy("began_in")
        .agg(concat_ws("", sort_array(collect_list(fragment))["text"]).alias("ending"))
        .select("began_in.*", "ending")
    )
    remainder = substr(
        "text", when(col("began_in").isNull(), 1).otherwise(fragment_length + 1)
    ).cast("string")
    return (
        blocks_df.join(open_blocks_df, list(PLACE), "left")
        .join(materialize(continuations_df), list(PLACE), "left")
        .withColumn("text", concat_ws("", remainder, "ending"))
        .select(
            *PLACE, posexplode(split_records(col("text"))).alias("position", "record")
        )
        .select(*PLACE, "position", split_fields(col("record")).alias("fields"))
    )


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines of an input split into blocks, and scan each for both starting quote states."""
    block_ids = count()
    for paths, splits, lines in (batch.columns for batch in batches):
        lines = lines.cast(pa.binary())
        is_new_split = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        is_block_full = (
            np.diff(np.cumsum(pc.binary_length(lines).to_numpy()) // BLOCK_BYTES) > 0
        )
        boundaries = (
            np.flatnonzero(is_new_split.to_numpy(zero_copy_only=False) | is_block_full)
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(lines)]):
            text = b"\n".join([*lines[start:end].to_numpy(zero_copy_only=False), b""])
            first_record = WHOLE_RECORD.match(b'"' + text)
            block = {
                "path": paths[start : start + 1],
                "split": splits[start : start + 1],
                "place": [next(block_ids)],
                "text": [text],
                "open_after_closed": [not CLOSED_TEXT.fullmatch(text)],
                "open_after_open": [not CLOSED_TEXT.fullmatch(b'"' + text)],
                "first_record_end": pa.array(
                    [first_record and first_record.end() - 1], pa.int64()
                ),
            }
            yield pa.record_batch(block)

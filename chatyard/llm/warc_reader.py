"""Read WARC archives of any size in parallel, by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from a false positive inside a payload,
such as a nested archive. That requires following the record lengths from the start of the file, so
reading takes three steps:

1. Scan each split for *candidates*, the offsets where a well-formed record begins, and record each
   one's *successor*, the offset where it ends. Pointer jumping within the split gives each
   candidate's *exit*, the offset where its chain leaves the split or terminates.
2. Run pointer jumping over the exits, using joins, to find where the real chain enters each split.
3. In each split, read only the candidates reachable from its entry offset.
"""

from __future__ import annotations

import io
import logging
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatyard.llm.warc_format import GZIP_MAGIC, PLAIN_MAGIC, read_record
from chatyard.staging import Staging, materialize

log = logging.getLogger(__name__)

#: Split size and target input size per task. A task holds one split in memory at a time.
SPLIT_BYTES, TASK_BYTES = 8 << 20, 128 << 20
#: Buffered records are flushed to Spark once their blocks reach this total size.
BATCH_BYTES = 4 << 20

_SPLIT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "start": pa.int64(),
        "compressed": pa.bool_(),
        "offsets": pa.list_(pa.int64()),
        "successors": pa.list_(pa.int64()),
        "exits": pa.list_(pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path on that filesystem."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return LocalFileSystem(), fs_path
    fs, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
    return fs, root.rstrip("/") + fs_path


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of ``.warc`` and ``.warc.gz`` files."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path", "length")


def read_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read all records from the files listed by ``path`` and ``length`` in ``archives``.

    Returns ``path``, ``offset``, the header ``fields`` keyed by lowercase name, and ``block``.
    Files may be uncompressed or contain one gzip member per record. Empty files and rows with a
    null path or length are skipped, and duplicate listings are read once. If a record chain ends
    before the end of its file, raises ``ValueError``; with ``allow_damage``, logs a warning instead
    and keeps the records before the corruption.
    """
    spark = archives.sparkSession
    files = (
        archives.select("path", "length").where(col("length") > 0).dropna().distinct()
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    total_bytes, max_file_bytes = (
        files.agg(F.sum("length"), F.max("length")).fillna(0).first()
    )
    num_partitions = max(
        total_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism
    )

    with Staging(spark) as staging:
        input_splits = files.withColumn("start", split_starts).repartition(
            num_partitions
        )
        splits = staging.keep(
            input_splits.mapInArrow(
                lambda batches: _scan_splits(batches, split_bytes),
                from_arrow_schema(_SPLIT_SCHEMA),
            )
        )
        reachable = _find_split_entry_offsets(
            splits, max_file_bytes // split_bytes + 1, staging
        )
        _check_archive_integrity(files, reachable, allow_damage)
        offsets_by_split = reachable.groupBy(
            "path", expr(f"at - at % {split_bytes}").alias("start")
        )
        splits_with_entry = splits.join(
            offsets_by_split.agg(F.min("at").alias("entry")), ["path", "start"]
        )
        split_index = materialize(splits_with_entry.drop("exits"), "warc-index")
    return split_index.repartition(num_partitions).mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_split_entry_offsets(
    splits: DataFrame, max_splits: int, staging: Staging
) -> DataFrame:
    """Find the offsets (``at``) where each file's chain from byte 0 enters a split or ends."""
    candidates = splits.select(
        "path", inline(arrays_zip("offsets", "exits")).alias("at", "to")
    )
    reachable = splits.where("start = 0").select("path", col("start").alias("at"))
    exits = splits.select("path", explode(array_distinct("exits")).alias("at"))
    jumps = candidates.join(reachable.union(exits), ["path", "at"], "semi")
    for _ in range(max_splits.bit_length()):
        jumps = staging.keep(jumps)
        next_offsets = reachable.join(jumps, ["path", "at"]).select(
            "path", col("to").alias("at")
        )
        reachable = staging.keep(reachable.union(next_offsets))
        first_hop = jumps.toDF("path", "at", "via")
        second_hop = jumps.toDF("path", "via", "to")
        jumps = first_hop.join(second_hop, ["path", "via"]).select("path", "at", "to")
    return reachable


def _check_archive_integrity(
    files: DataFrame, reachable: DataFrame, allow_damage: bool
) -> None:
    chain_ends = reachable.groupBy("path").agg(F.max("at").alias("end"))
    corrupt_files = files.join(chain_ends, "path").where(col("end") < col("length"))
    count, example = corrupt_files.agg(
        F.count("*"), F.min(struct("path", "end"))
    ).first()
    if count:
        message = f"{count} damaged archive(s), such as {example.path} from byte {example.end}"
        if not allow_damage:
            raise ValueError(message)
        log.warning(message)


def _open(path: str) -> BinaryIO:
    fs, fs_path = resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


def _scan_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        offsets, successors = [], []
        with _open(split["path"]) as file:
            compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
            file.seek(split["start"])
            for match in re.finditer(
                re.escape(magic), file.read(split_bytes + len(magic) - 1)
            ):
                offset = split["start"] + match.start()
                record = read_record(
                    file, offset, split["length"], compressed, with_block=False
                )
                if record:
                    offsets.append(offset)
                    successors.append(record.end)
        split |= {
            "compressed": compressed,
            "offsets": offsets,
            "successors": successors,
        }
        *_, tail_indices = _iter_jump_tables(split)
        split["exits"] = np.array(successors, np.int64)[tail_indices]
        yield pa.RecordBatch.from_pylist([split], _SPLIT_SCHEMA)


def _iter_jump_tables(split: dict[str, Any]) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... records ahead of each candidate, clamped to its chain's end."""
    offsets = np.array(split["offsets"])
    successors = np.array(split["successors"])
    has_next = np.isin(successors, offsets)
    jump_table = np.where(
        has_next, offsets.searchsorted(successors), np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        offsets = np.array(split["offsets"], np.int64)
        reachable = offsets == split["entry"]
        for jump_table in _iter_jump_tables(split):
            reachable[jump_table[reachable]] = True

        rows, buffered_bytes = [], 0
        with _open(split["path"]) as file:
            for offset in offsets[reachable].tolist():
                record = read_record(file, offset, split["length"], split["compressed"])
                rows.append(
                    {"path": split["path"], "offset": offset, **record._asdict()}
                )
                buffered_bytes += len(record.block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

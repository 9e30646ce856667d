"""Token ids stored as length-delimited binary records, with an offset index for random access.

All numbers are little-endian. A ``.records`` file is a sequence of frames::

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload: int64 doc_id | uint8 1 unless the id is null | uint8 bytes per token id | the token ids

Checksums are masked CRC-32s (rotated and offset), so they stay reliable over data with embedded checksums. The matching
``.index`` file has two int64 values per record, plus a pair for the end of the file: the byte offset and the number of
preceding tokens in the file. The ``manifest`` Parquet table lists the files in order and is written last. Unlisted
files, such as those left behind by a failed task, are not part of the dataset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallycast.llm.arrays import chunk_slices, run_offsets
from tallycast.llm.documents import select_id_and_text
from tallycast.llm.encoding import Vocabulary
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    split_batches,
)
from tallycast.sources.files import escape_glob, exists, qualify_path
from tallycast.workspace import materialize_as_parquet

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_DOCUMENT_HEADER_STRUCT = struct.Struct("<q?B")
# The offset that LevelDB, Snappy and TFRecord add to a rotated checksum.
_CRC_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 1 << 20


class CorruptRecordError(OSError):
    """Raised when a record does not match its checksums, its index or the manifest."""


def write_records(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Write one record per row (its token ids followed by ``end_id``) to a new ``folder``, sorted by ``doc_id``.

    Tasks write files of about ``file_bytes`` through PyArrow, which must be able to access the folder.

    A null or empty text produces only the end id, and a text is never split across records. Null ids sort last, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token records already")
    # Duplicate rows are interchangeable, so the source partition id can be used to spread them across tasks.
    texts_df = select_id_and_text(documents).withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "tie", "origin"
    files_df = map_batches(
        texts_df.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys),
        partial(_write_files, folder, vocabulary, end_id, file_bytes),
        "name string, records long, tokens long",
    )
    preceding_window = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = materialize_as_parquet(files_df, "record-files").withColumn(
        "first_token", zeroifnull(F.sum("tokens").over(preceding_window))
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify all records using the index, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all preceding records, and ``ids`` are little-endian unsigned 32-bit integers. If
    ``shuffle_seed`` is set, the files and the records within each file are read in a reproducible random order.
    """
    folder = qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{escape_glob(folder)}/manifest")
    sort_key = (
        col("name")
        if shuffle_seed is None
        else xxhash64("first_token", lit(shuffle_seed))
    )
    files_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    read_fn = partial(_read_files, folder, shuffle_seed)
    return map_batches(
        files_df, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a framed record."""
    payload = (
        _DOCUMENT_HEADER_STRUCT.pack(
            doc_id or 0, doc_id is not None, token_ids.itemsize
        )
        + token_ids.tobytes()
    )
    return _with_checksum(_LENGTH_STRUCT.pack(len(payload))) + _with_checksum(payload)


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record into its document id and token ids. Raises ``CorruptRecordError`` if it is corrupt."""
    header_size = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
    packed_length = _verify_checksum(record[:header_size])
    payload = _verify_checksum(record[header_size:])
    if packed_length != _LENGTH_STRUCT.pack(len(payload)):
        raise CorruptRecordError("A record is not as long as it says")
    doc_id, has_id, bytes_per_token = _DOCUMENT_HEADER_STRUCT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_DOCUMENT_HEADER_STRUCT.size
    )


def _masked_crc(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM_STRUCT.pack(
        ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _with_checksum(content: bytes) -> bytes:
    return content + _masked_crc(content)


def _verify_checksum(framed: bytes) -> bytes:
    content = framed[: -_CHECKSUM_STRUCT.size]
    checksum = framed[-_CHECKSUM_STRUCT.size :]
    if checksum != _masked_crc(content):
        raise CorruptRecordError("A record does not match its checksum")
    return content


def _write_files(
    folder: str, vocabulary: Vocabulary, end_id: int, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    def iter_records_with_file_index() -> Iterator[tuple[int, bytes, int]]:
        bytes_written = 0
        for batch in split_batches(batches, "text"):
            token_ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                record = serialize_record(doc_id, token_ids[start:end])
                yield bytes_written // file_bytes, record, end - start
                bytes_written += len(record)

    file_system, root = _resolve_filesystem(folder)
    for file_index, records in groupby(
        iter_records_with_file_index(), key=lambda item: item[0]
    ):
        # File names are unique per task attempt, so retried or speculative tasks never overwrite existing files.
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:08d}-{uuid.uuid4().hex[:12]}"
        file_system.create_dir(root)
        n_records, n_tokens = _write_file(
            file_system, f"{root}/{name}", (item[1:] for item in records)
        )
        yield [name], [n_records], [n_tokens]


def _write_file(
    file_system: fs.FileSystem, path: str, records: Iterable[tuple[bytes, int]]
) -> tuple[int, int]:
    """Write a data file and its index from (record, token count) pairs. Return the total record and token counts."""
    n_records = byte_offset = token_offset = 0
    with (
        file_system.open_output_stream(
            f"{path}.records", buffer_size=_BUFFER_BYTES
        ) as data_file,
        file_system.open_output_stream(
            f"{path}.index", buffer_size=_BUFFER_BYTES
        ) as index_file,
    ):
        index_file.write(struct.pack("<qq", 0, 0))
        for record, n_tokens in records:
            data_file.write(record)
            n_records, byte_offset, token_offset = (
                n_records + 1,
                byte_offset + len(record),
                token_offset + n_tokens,
            )
            index_file.write(struct.pack("<qq", byte_offset, token_offset))
    return n_records, token_offset


def _read_files(
    folder: str, shuffle_seed: int | None, batches: Batches
) -> Iterator[Columns]:
    file_system, root = _resolve_filesystem(folder)
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{file_info['name']}"
        with file_system.open_input_file(f"{path}.index") as index_file:
            byte_offsets, token_offsets = (
                np.frombuffer(index_file.read(), "<i8").reshape(-1, 2).T
            )
        if (len(byte_offsets) - 1, token_offsets[-1]) != (
            file_info["records"],
            file_info["tokens"],
        ):
            raise CorruptRecordError(f"{path}.index does not match the manifest")
        read_order = np.arange(file_info["records"])
        token_counts = np.diff(token_offsets)
        if shuffle_seed is not None:
            np.random.default_rng([shuffle_seed, file_info["first_token"]]).shuffle(
                read_order
            )
        with file_system.open_input_file(f"{path}.records") as data_file:
            for batch_slice in chunk_slices(
                np.diff(byte_offsets)[read_order], _BUFFER_BYTES
            ):
                indices = read_order[batch_slice]
                doc_ids, token_ids = zip(
                    *map(unframe, _fetch_records(data_file, byte_offsets, indices))
                )
                if list(map(len, token_ids)) != token_counts[indices].tolist():
                    raise CorruptRecordError(f"{path}.index does not match its records")
                uint32_ids = [ids.astype("<u4").tobytes() for ids in token_ids]
                yield doc_ids, file_info["first_token"] + token_offsets[
                    indices
                ], token_counts[indices], uint32_ids


def _fetch_records(
    data_file: NativeFile, byte_offsets: np.ndarray, indices: np.ndarray
) -> Iterator[bytes]:
    """Yield the records at ``indices``, coalescing consecutive records into a single read."""
    for run_start, run_end in pairwise(run_offsets(indices - np.arange(len(indices)))):
        bounds = byte_offsets[indices[run_start] : indices[run_end - 1] + 2].tolist()
        content = data_file.read_at(bounds[-1] - bounds[0], bounds[0])
        yield from (
            content[start - bounds[0] : end - bounds[0]]
            for start, end in pairwise(bounds)
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)

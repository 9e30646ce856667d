import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from xxhash import xxh64_intdigest

from tallycast.llm import jobs
from tallycast.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_records,
    unframe,
    write_records,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    table,
    to_multiset,
    make_edge_case_text,
)

ROWS = [
    *((7 * i % 101 - 50, make_edge_case_text(i, 3 * i)) for i in range(100)),
    *make_edge_case_rows(),
]


def expected_records(tokenizers, rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        )

    token_offset = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [
            *tokenizers[jobs.BYTE_TOKENIZER]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        yield doc_id, token_offset, len(ids), np.array(ids, "<u4").tobytes()
        token_offset += len(ids)


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return vocabularies[jobs.BYTE_TOKENIZER]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "a b%20[c]"
    write_records(table(spark, ROWS), str(path), vocabulary, 2, file_bytes=2000)
    return path


def test_reads_records_in_order_and_ignores_orphan_files(spark, folder, tokenizers):
    (folder / "tokens-00000000-00000000-lost.records").write_bytes(
        serialize_record(1, np.zeros(3, "<u2"))
    )
    assert list(map(tuple, read_records(spark, str(folder)).collect())) == list(
        expected_records(tokenizers, ROWS)
    )


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(
    spark, folder, tokenizers
):
    rows, same_seed_rows, other_seed_rows = (
        read_records(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert to_multiset(rows) == to_multiset(expected_records(tokenizers, ROWS))


def test_offsets_derived_from_length_prefixes_match_index(folder):
    index_paths = list(folder.glob("*.index"))
    assert len(index_paths) > 8
    for index_path in index_paths:
        content = index_path.with_suffix(".records").read_bytes()
        offsets = [0]
        while offsets[-1] < len(content):
            offsets.append(
                offsets[-1] + int.from_bytes(content[offsets[-1] :][:8], "little") + 16
            )
        assert np.frombuffer(index_path.read_bytes(), "<i8")[::2].tolist() == offsets


def test_detects_truncation_or_bit_flip_at_every_byte():
    record = serialize_record(-5, np.array([1, 70_000], "<u4"))
    assert (unframe(record)[0], unframe(record)[1].tolist()) == (-5, [1, 70_000])
    for pos in range(len(record)):
        # Deliberately corrupt the record by truncating it or flipping one bit.
        for corrupt_record in (
            record[:pos],
            record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupt_record)


def test_read_raises_on_truncated_file(spark, vocabulary, tmp_path):
    write_records(table(spark, [(1, "text")]), str(tmp_path), vocabulary, 2)
    (path,) = tmp_path.glob("*.records")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_table_writes_empty_dataset_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_records(table(spark, []), str(tmp_path), vocabulary, 2)
    assert read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_records(table(spark, ROWS), str(tmp_path), vocabulary, 2)


def test_job_reports_record_offsets_lengths_and_checksums(
    spark, tiny_dir, tiny_documents, tokenizers
):
    expected = expected_records(
        tokenizers, [(d["doc_id"], d["text"]) for d in tiny_documents]
    )
    assert to_multiset(jobs.token_records(spark, tiny_dir)) == to_multiset(
        (*row, zlib.crc32(ids)) for *row, ids in expected
    )

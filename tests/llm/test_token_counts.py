import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallycast.llm import encoding, jobs, token_counts
from tallycast.llm.encoding import Encoder, Vocabulary
from tallycast.llm.token_counts import count_tokens
from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    table,
    to_multiset,
    make_edge_case_text,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
)


def expected_token_counts(tokenizer, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return to_multiset(
        (i, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for i, text in texts
    )


@parametrize_tokenizers
def test_cached_encoding_matches_tokenizer_ids(
    name, tokenizers, vocabularies, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 300_000)
    monkeypatch.setattr(encoding, "_MISSES_BEFORE_FORGETTING", 5000)
    assert vocabularies[name].restartable
    encoder = Encoder(tokenizers[name].to_str(), True, vocabularies[name].id_type)
    for batch in range(8):
        texts = [
            "",
            *(make_edge_case_text(f"{batch} {i}", i % 40) for i in range(500)),
            make_random_text(batch, 200),
            "",
        ]
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == [
                *tokenizers[name].encode(text, add_special_tokens=False).ids,
                7,
            ], text


@parametrize_tokenizers
def test_chunked_token_counts_match_full_text_counts(
    spark, name, tokenizers, vocabularies
):
    rows = [
        (i, make_edge_case_text(i, 600)) for i in range(150)
    ] + make_edge_case_rows()
    counts_df = count_tokens(
        table(spark, rows), vocabularies[name], chunk_chars=61, overlap_chars=47
    )
    assert to_multiset(counts_df) == expected_token_counts(tokenizers[name], rows)


def test_retries_with_larger_overlap_only_for_misaligned_texts(
    spark, tokenizers, vocabularies, monkeypatch
):
    attempts = []
    original_encode_in_chunks = token_counts._encode_in_chunks

    def spy_encode_in_chunks(texts, vocabulary, step, overlap):
        attempts.append(
            (overlap, sorted(row.doc_id for row in texts.select("doc_id").collect()))
        )
        return original_encode_in_chunks(texts, vocabulary, step, overlap)

    monkeypatch.setattr(token_counts, "_encode_in_chunks", spy_encode_in_chunks)
    rows = [
        (1, make_random_text(1, 900)),
        (2, " ".join(["ab" * 150] * 30)),
        (3, "x" * 4000),
    ]
    counts_df = count_tokens(
        table(spark, rows),
        vocabularies[jobs.WORD_TOKENIZER],
        chunk_chars=1000,
        overlap_chars=50,
    )
    assert to_multiset(counts_df) == expected_token_counts(
        tokenizers[jobs.WORD_TOKENIZER], rows
    )
    assert attempts == [(50, [1, 2, 3]), (400, [2, 3]), (3200, [3])]


def test_non_restartable_tokenizer_encodes_full_texts(spark, tokenizers, tmp_path):
    tokenizer_config = json.loads(tokenizers[jobs.BYTE_TOKENIZER].to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    vocabulary = Vocabulary.load(spark, tmp_path / "prefixed.json")
    rows = [(i, make_edge_case_text(i, 10 * i)) for i in range(20)]
    assert not vocabulary.restartable
    expected = expected_token_counts(
        Tokenizer.from_str(json.dumps(tokenizer_config)), rows
    )
    assert (
        to_multiset(
            count_tokens(
                table(spark, rows), vocabulary, chunk_chars=50, overlap_chars=30
            )
        )
        == expected
    )


def test_empty_table(spark, vocabularies):
    assert (
        count_tokens(table(spark, []), vocabularies[jobs.WORD_TOKENIZER]).collect()
        == []
    )


def test_job_flags_documents_over_token_limit(
    spark, tiny_dir, tiny_documents, tokenizers
):
    expected_counts = expected_token_counts(
        tokenizers[jobs.WORD_TOKENIZER],
        [(d["doc_id"], d["text"]) for d in tiny_documents],
    )
    assert to_multiset(jobs.token_counts(spark, tiny_dir)) == to_multiset(
        (*row, row[2] > 2048) for row in expected_counts
    )

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallycast.llm import jobs
from tallycast.llm.packing import SourceMixture, assemble_sequences, pack_documents
from tallycast.llm.round_robin import FRACTION_BITS, RoundRobinSchedule
from tests.llm.corpora import make_edge_case_rows, make_random_text, table, to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def simulate_deficit_round_robin(totals, weights, round_tokens):
    """Simulate deficit round-robin one round at a time and return each token's queue index in output order."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    schedule = []
    while active_queues := [
        queue for queue, token_count in enumerate(remaining) if token_count
    ]:
        for queue in active_queues:
            share = weights[queue] / sum(weights[other] for other in active_queues)
            deficits[queue] += max(round(share * (round_tokens << FRACTION_BITS)), 1)
            num_dequeued = min(deficits[queue] >> FRACTION_BITS, remaining[queue])
            deficits[queue] -= num_dequeued << FRACTION_BITS
            remaining[queue] -= num_dequeued
            schedule += [queue] * num_dequeued
    return np.array(schedule)


def assert_full_and_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return vocabularies[jobs.WORD_TOKENIZER]


@pytest.fixture(scope="module")
def ids_of(tokenizers):
    return lambda text: [
        *tokenizers[jobs.WORD_TOKENIZER]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def test_closed_form_schedule_matches_simulation():
    rng = random.Random(0)
    for _ in range(100):
        totals = [rng.choice([0, 1, rng.randint(1, 300)]) for _ in range(4)] + [50]
        weights = [rng.choice([0.125, 1, 3, 50]) for _ in totals]
        round_tokens = rng.randint(1, 40)
        schedule = RoundRobinSchedule.of(
            np.array(totals), np.array(weights), round_tokens
        )
        expected_queues = simulate_deficit_round_robin(totals, weights, round_tokens)
        for queue, token_count in enumerate(totals):
            assert (
                schedule.position_of(queue, np.arange(token_count)).tolist()
                == np.flatnonzero(expected_queues == queue).tolist()
            )


def test_sequences_match_target_mixture_regardless_of_partitioning(
    spark, vocabulary, session_settings
):
    rows = [(i, make_random_text(i, 5 + i % 70), "aaabbc"[i % 6]) for i in range(300)]
    mixture = SourceMixture({"a": 0.601, "b": 0.295, "c": 0.104})
    pieces = pack_documents(
        table(spark, rows, DOCUMENT_SCHEMA), vocabulary, 1, 100, mixture
    ).collect()
    assert_full_and_contiguous(pieces, 100)
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.source][piece.sequence_id] += piece.length
    mixed_sequence_ids = range(
        min(max(source_counts) for source_counts in token_counts.values()) - 1
    )
    assert len(mixed_sequence_ids) > 100
    for source, weight in mixture.weights.items():
        errors = (
            np.array(
                [
                    token_counts[source][sequence_id]
                    for sequence_id in mixed_sequence_ids
                ]
            )
            - 100 * weight
        )
        assert np.abs(errors).max() <= 3 and np.abs(errors.cumsum()).max() <= 3
    with session_settings({"spark.sql.shuffle.partitions": 3}):
        assert to_multiset(
            pack_documents(
                table(spark, rows, DOCUMENT_SCHEMA, 1), vocabulary, 1, 100, mixture
            )
        ) == to_multiset(pieces)


def test_raises_when_weighted_sources_exceed_max_queues(spark, vocabulary):
    rows = [(i, make_random_text(i, 5), source) for i, source in enumerate("abc")]
    mixture = SourceMixture({"a": 1, "b": 2, "c": 3}, max_queues=2)
    with pytest.raises(ValueError, match="3 sources have a weight.*max_queues"):
        pack_documents(table(spark, rows, DOCUMENT_SCHEMA), vocabulary, 1, 64, mixture)
    pieces = pack_documents(
        table(spark, rows[:2], DOCUMENT_SCHEMA), vocabulary, 1, 64, mixture
    ).collect()
    assert {piece.source for piece in pieces} == {"a", "b"}


@pytest.mark.parametrize(
    "mixture", [SourceMixture(), SourceMixture(exponent=0, max_queues=1)]
)
def test_preserves_all_tokens_of_edge_case_rows(spark, vocabulary, ids_of, mixture):
    rows = [
        (*row, [None, "a", "", "b"][i % 4])
        for i, row in enumerate(make_edge_case_rows())
    ]
    pieces = pack_documents(
        table(spark, rows, DOCUMENT_SCHEMA), vocabulary, 1, 64, mixture
    ).collect()
    assert_full_and_contiguous(pieces, 64)
    actual = [
        (piece.doc_id, piece.source, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    encoded_rows = [(doc_id, source, ids_of(text)) for doc_id, text, source in rows]
    expected = [
        (doc_id, source, len(ids), *token)
        for doc_id, source, ids in encoded_rows
        for token in enumerate(ids)
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(("words", "padding"), [(18, 13), (19, 0)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, vocabulary, ids_of, words, padding
):
    pieces_df = pack_documents(
        table(spark, [(1, "the " * words, None)], DOCUMENT_SCHEMA), vocabulary, 1, 16
    )
    sequences = sorted(assemble_sequences(pieces_df, 16, pad_id=9).collect())
    ids = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert ids.tolist() == ids_of("the " * words) + [9] * padding


def test_empty_table_and_invalid_weights(spark, vocabulary):
    assert (
        pack_documents(table(spark, [], DOCUMENT_SCHEMA), vocabulary, 1).collect() == []
    )
    with pytest.raises(ValueError, match="positive"):
        SourceMixture({"a": 0})


def test_job_covers_every_document(spark, tiny_dir, tiny_documents, ids_of):
    pieces = jobs.packed_sequences(spark, tiny_dir).collect()
    assert_full_and_contiguous(pieces, 2048)
    ids_by_doc = {
        d["doc_id"]: np.array(ids_of(d["text"]), "<u4") for d in tiny_documents
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}

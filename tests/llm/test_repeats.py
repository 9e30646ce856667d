import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import jobs
from tallycast.llm.arrays import get_byte_buffers
from tallycast.llm.minimizers import find_minimizer_segments
from tallycast.llm.repeats import remove_duplicate_substrings
from tallycast.llm.run_index import RunLengthIndex
from tests.llm.corpora import make_edge_case_rows, make_random_text, table, to_multiset


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_duplicate_substrings(
        table(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_repeats(rows, window))


def test_matching_statistics_equal_longest_common_prefix_with_any_other_suffix():
    rng = random.Random(0)
    for _ in range(60):
        strings = [
            bytes(rng.choices(b"\0a\xff", k=rng.randint(0, 25)))
            for _ in range(rng.randint(1, 5))
        ]
        copy_counts = rng.choices([1, 1, 1, 3], k=len(strings))
        suffixes = [
            text[pos:]
            for text, count in zip(strings, copy_counts)
            for pos in range(len(text))
            for _ in range(count)
        ]
        expected = [
            sorted(
                [0, *(len(commonprefix([text[pos:], suffix])) for suffix in suffixes)]
            )[-2]
            for text in strings
            for pos in range(len(text))
        ]
        index = RunLengthIndex.of(
            *get_byte_buffers(pa.array(strings)), np.array(copy_counts)
        )
        assert index.matching_statistics().tolist() == expected


def test_index_size_scales_with_run_count_not_copy_count():
    text = make_random_text(0, 100)
    variant_buffers = get_byte_buffers(
        pa.array([f"{text[:pos]}#{text[pos:]}" for pos in range(50)])
    )
    index = RunLengthIndex.of(*variant_buffers, np.full(50, 10**9))
    assert index.run_lengths.sum() == 10**9 * len(index.text)
    assert len(index.run_lengths) < len(index.text) / 20


@pytest.mark.parametrize(("window", "gram"), [(1, 1), (9, 2), (30, 30), (200, 40)])
def test_each_window_is_in_one_segment_and_equal_windows_share_minimizer(window, gram):
    texts = [
        make_random_text(1, 6000),
        "",
        "ab" * 900,
        "short",
        make_random_text(1, 300),
        "a" * window,
    ]
    data, offsets = get_byte_buffers(pa.array(texts))
    minimizer_by_window, all_window_starts = {}, []
    for segments in find_minimizer_segments(data, offsets, window, gram):
        for minimizer, start, length, is_periodic in zip(*segments):
            window_starts = range(start, start + length - window + 1)
            windows = [data[pos : pos + window].tobytes() for pos in window_starts]
            assert all(
                minimizer_by_window.setdefault(content, minimizer) == minimizer
                for content in windows
            )
            assert is_periodic or len(set(windows)) == len(windows)
            all_window_starts += window_starts
    assert all_window_starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window + 1)
    ]


def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark):
    passage = make_random_text("passage", 200, "abcdefgh")
    texts = [
        f"1{passage[:200]}1",
        f"2{passage[:200]}2",
        f"3{passage[200:399]}3",
        f"4{passage[200:399]}4",
        passage[400:520],
        passage[520:640],
        passage[400:640],
        "z" * 200,
        "y" * 201,
        "日本語" * 500,
        f"{make_random_text('twice', 50)} and {make_random_text('twice', 50)}",
        make_random_text("long", 30_000)[-300:],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_splitting_skewed_minimizers_preserves_result(spark):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices("ab", k=120))) for doc_id in range(60)]
    assert_matches_brute_force(spark, rows + rows[:3], 14, shard_bytes=60)


def test_texts_are_not_shuffled(spark):
    result_df = remove_duplicate_substrings(table(spark, [(1, "a" * 300)]))
    shuffle_keys = re.findall(
        r"Exchange \w+\((\w+)",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert shuffle_keys.count("block") == 1
    assert not spark.catalog.listTables(pattern="text_blocks_*")


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_job_hashes_deduplicated_text(spark, tiny_dir, tiny_documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_repeats(
            [(d["doc_id"], d["text"]) for d in tiny_documents], 200
        )
    ]
    assert to_multiset(jobs.repeated_substrings(spark, tiny_dir)) == to_multiset(
        expected
    )

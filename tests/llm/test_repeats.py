import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm import frames, jobs, repeats
from studymart.llm.arrays import TextBatch
from studymart.llm.prefix_free import PrefixFreeParser
from studymart.llm.repeats import remove_repeats, find_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import to_multiset, values

FRAGMENTS = st.sampled_from(
    ["a", "b", "\0", "\0\0\0\0", "abab", "é", generate_text(1, 9)]
)


def brute_force_remove_repeats(rows, window_size: int = 50) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    docs = [
        (row[0], float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for _, rank, content in sorted(docs, key=lambda doc: doc[1], reverse=True):
        min_rank_by_window.update(
            (content[start : start + window_size], rank)
            for start in range(len(content) - window_size + 1)
        )
    results = []
    for doc_id, rank, content in docs:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if min_rank_by_window[content[start : start + window_size]] < rank:
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_repeat_removal_results(repeats_df) -> list[tuple]:
    return [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in remove_repeats(repeats_df).collect()
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=25).map("".join)),
    st.sampled_from([8, 9, 13, 50]),
)
def test_suffix_sort_finds_exactly_the_repeated_windows(texts, window_size):
    parser = PrefixFreeParser(window_size)
    batch = TextBatch(pa.array(texts, pa.string()))
    phrases = parser.parse(batch)
    window_starts = []
    if len(phrases.row):
        entry_indices, lead_lengths = parser.repeated_windows(
            parser.entries(batch, phrases, phrases.row)
        )
        window_starts = sorted(phrases.start[entry_indices] - lead_lengths)
    contents = [text.encode() for text in texts]
    assert window_starts == [
        batch.offsets[row_index] + start
        for row_index, content in enumerate(contents)
        for start in range(len(content) - window_size + 1)
        if any(
            content[start : start + window_size] in earlier_content
            for earlier_content in contents[:row_index]
        )
    ]


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (
            doc_id,
            size := len(corpus_texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in brute_force_remove_repeats(
            corpus_texts.items()
        )
    ]
    assert values(jobs.repeated_passages(spark, corpus_dir)) == expected


def test_matches_brute_force_with_many_blocks_frequent_passages_and_shuffle_joins(
    spark, monkeypatch
):
    for module in (frames, repeats):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    passage = generate_text(0, 60)
    slice_bounds = (sorted(rng.sample(range(len(passage)), 2)) for _ in range(150))
    texts = [
        generate_text(seed + 1, 5) + passage[start:end] + generate_text(seed + 900, 5)
        for seed, (start, end) in enumerate(slice_bounds)
    ]
    rows = list(
        zip(
            rng.sample(range(1000), 200),
            texts + texts[:40] + ["a" * size for size in range(45, 55)],
        )
    )
    repeats_df = find_repeats(
        create_documents_df(spark, rows), block_bytes=2000, frequent=20
    )
    assert to_multiset(collect_repeat_removal_results(repeats_df)) == to_multiset(
        brute_force_remove_repeats(rows)
    )


def test_skewed_trigger_is_distributed_across_shards():
    parser = PrefixFreeParser(50)
    batch = TextBatch(
        pa.array(
            [
                generate_text(seed, 20)
                + generate_text(0, 10)
                + generate_text(seed + 5000, 20)
                for seed in range(1, 2000)
            ]
        )
    )
    phrases = parser.parse(batch)
    triggers, counts = np.unique(phrases.trigger, return_counts=True)
    hot_key_phrases = phrases[phrases.trigger == triggers[counts.argmax()]]
    windows = parser.split_into_windows(
        hot_key_phrases, np.ones(len(hot_key_phrases.row), bool)
    )
    assert (windows.before + windows.after == parser.reach).all()
    assert len(np.unique(parser.contents(batch, windows) % np.uint64(50))) == 50


def test_edge_case_rows_match_brute_force(spark):
    extra_rows = [
        (3, "x" * 50),
        (4, "x" * 49),
        (7, generate_text(9, 30_000)[5000:90_000]),
    ]
    assert to_multiset(
        collect_repeat_removal_results(
            find_repeats(create_edge_case_documents_df(spark, *extra_rows))
        )
    ) == to_multiset(brute_force_remove_repeats([*EDGE_CASE_ROWS, *extra_rows]))


def test_text_stays_valid_utf8_when_span_splits_multibyte_character(spark):
    shared_passage = generate_text(1, 20)
    deduplicated_df = remove_repeats(
        find_repeats(
            create_documents_df(
                spark, [(1, f"é{shared_passage}é"), (2, f"<©{shared_passage}è>")]
            )
        )
    )
    assert values(deduplicated_df.filter("doc_id = 2"), "kept", "text") == [
        (b"<\xc2\xa8>", "<>")
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(find_repeats(create_documents_df(spark, []))).collect() == []

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studymart.llm.edits import edit_distance_column
from studymart.llm.fingerprints import (
    EditEmbedding,
    add_fingerprints,
    find_edited_copies,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df, values

EMBEDDING = EditEmbedding()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Simulate corruption by applying random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        position, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def mean_fingerprint_similarity(left_texts: list[str], right_texts: list[str]) -> float:
    return np.mean(
        EMBEDDING.fingerprints(pa.array(left_texts))
        == EMBEDDING.fingerprints(pa.array(right_texts))
    )


def test_vectorized_random_walks_match_reference_implementation():
    texts = [generate_text(1, 150), "", "a", generate_text(2, 20)]
    for text, fingerprint in zip(texts, EMBEDDING.fingerprints(pa.array(texts))):
        expected = [0] * EMBEDDING.size
        for walk in range(EMBEDDING.walks):
            position = step = 0
            while position < len(text):
                for sample, salt in EMBEDDING._draws.get(step, ()):
                    if sample // EMBEDDING.samples == walk:
                        expected[sample] = ord(text[position]) ^ salt
                position = position + int(
                    EMBEDDING._coins[step, 256 * walk + ord(text[position])]
                )
                step = step + 1
        assert fingerprint.tolist() == expected


def test_similarity_decreases_with_edit_distance_and_covers_full_text():
    texts, unrelated_texts = (
        [generate_text(seed, 400) for seed in seeds]
        for seeds in (range(40), range(40, 80))
    )
    similarities = [
        mean_fingerprint_similarity(
            texts, [apply_random_edits(text, num_edits, num_edits) for text in texts]
        )
        for num_edits in (0, 1, 8, 200)
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.9
        > similarities[2]
        > similarities[3]
        > mean_fingerprint_similarity(texts, unrelated_texts)
    )
    assert mean_fingerprint_similarity(texts, ["#" + text for text in texts]) > 0.85
    spliced_texts = [
        text[: len(text) // 2] + unrelated[: len(text) // 2]
        for text, unrelated in zip(texts, unrelated_texts)
    ]
    assert (
        mean_fingerprint_similarity(texts, unrelated_texts)
        < 0.2
        < 0.4
        < mean_fingerprint_similarity(texts, spliced_texts)
        < 0.7
    )


def test_search_finds_near_duplicates_without_false_positives(spark):
    texts = [generate_text(seed, 300) for seed in range(100)]
    near_duplicates = [
        (1000 + n, apply_random_edits(text, 1 + n % 8, n))
        for n, text in enumerate(texts)
    ]
    over_threshold = [(2000 + n, text[:-40] + "#" * 40) for n, text in enumerate(texts)]
    matches = values(
        find_edited_copies(
            create_documents_df(spark, enumerate(texts)),
            create_documents_df(spark, near_duplicates + over_threshold),
        )
    )
    assert all(
        doc_id == 1000 + query_id and 0 < edit_distance <= 1 + query_id % 8
        for query_id, doc_id, edit_distance in matches
    )
    assert len(matches) >= 90


def test_same_row_pairs_are_filtered_by_band_and_verified(spark):
    text = generate_text(1, 300)
    rows = [(1, text, text), (2, text, text + "é!"), (3, text, generate_text(2, 300))]
    pairs = create_df(spark, rows, "pair int, a string, b string")
    fingerprinted_df = add_fingerprints(pairs, {"a": "of_a", "b": "of_b"})
    edit_distance = EMBEDDING.verified_edits(
        (F.col("a"), F.col("of_a")), (F.col("b"), F.col("of_b"))
    )
    similarity = F.round(EMBEDDING.likeness(F.col("of_a"), F.col("of_b")))
    assert values(fingerprinted_df.select("pair", edit_distance, similarity)) == [
        (1, 0, 1),
        (2, 2, 1),
        (3, None, 0),
    ]


def test_search_edit_threshold_scales_with_text_length(spark):
    long_text = generate_text(1, 2000)[:8000]
    short_text = generate_text(2, 100)[:400]
    # Simulate corruption exactly at each text's edit threshold and one edit above it.
    edit_cases = [
        (long_text, 200),
        (long_text, 201),
        (short_text, 16),
        (short_text, 17),
    ]
    edited_copies = [
        (num_edits, text[:-num_edits] + "#" * num_edits)
        for text, num_edits in edit_cases
    ] + [(150, long_text[:-150])]
    matches = find_edited_copies(
        create_documents_df(spark, [(1, long_text), (2, short_text)]),
        create_documents_df(spark, edited_copies),
    )
    assert values(matches) == [(1, 150, 150), (1, 200, 200), (2, 16, 16)]


def test_edit_distance_is_uncapped_for_pairs_sharing_a_band(spark):
    text = generate_text(1, 2000)
    # Simulate corruption at the end of the text.
    rows = [
        (num_edits, text, text[:-num_edits] + "#" * num_edits)
        for num_edits in (17, 1500)
    ]
    fingerprinted_df = add_fingerprints(
        create_df(spark, rows, "changed int, a string, b string"),
        {"a": "of_a", "b": "of_b"},
    )
    edit_distance = EMBEDDING.verified_edits(
        (F.col("a"), F.col("of_a")), (F.col("b"), F.col("of_b"))
    )
    assert dict(fingerprinted_df.select("changed", edit_distance).collect()) == {
        17: 17,
        1500: 1500,
    }


def test_bit_parallel_edit_distance_matches_spark_levenshtein(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices("ab é漢\U0001f600", k=rng.randrange(1, 4 * n)))
            for n in range(1, 50)
        ),
    ]
    pairs = create_df(
        spark,
        [(left, right) for left in texts for right in texts],
        "a string, b string",
    )
    distances = pairs.select(
        edit_distance_column(F.col("a"), F.col("b")), F.levenshtein("a", "b")
    ).collect()
    assert [actual for actual, _ in distances] == [
        expected for _, expected in distances
    ]


def test_fingerprint_depends_only_on_text_for_edge_case_rows(spark):
    rows = add_fingerprints(create_edge_case_documents_df(spark)).collect()
    text_fingerprints = {(row.text or "", bytes(row.fingerprint)) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len({fingerprint for _, fingerprint in text_fingerprints})
    )
    assert dict(text_fingerprints)[""] == bytes(EMBEDDING.size)


def test_search_handles_edge_case_rows_and_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    queries = create_documents_df(spark, [(None, generate_text(6, 60)), (8, None)])
    matches = values(
        find_edited_copies(
            queries, create_edge_case_documents_df(spark).filter("NOT doc_id <=> -9")
        )
    )
    assert matches == [
        (None, None, 0),
        (None, 6, 0),
        (None, 6, 0),
        (8, None, 0),
        (8, 1, 0),
        (8, 2, 0),
    ]
    assert (
        add_fingerprints(empty_df).collect()
        == find_edited_copies(empty_df, empty_df).collect()
        == []
    )

import random
from itertools import combinations

import pytest

from studymart.llm import jobs
from studymart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from studymart.llm.statements import SHINGLE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_columns_match_sql,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    words,
)
from tests.support import to_multiset, values


def brute_force_near_duplicates(
    rows, shingle_size: int = 5, min_jaccard_percent: int = 80
) -> list[tuple]:
    sequences = [words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(seq[start : start + shingle_size])
            for start in range(max(len(seq) - shingle_size + 1, bool(seq)))
        }
        for seq in sequences
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_shingles and 100 * len(
            left_shingles & right_shingles
        ) >= min_jaccard_percent * len(left_shingles | right_shingles):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def generate_near_duplicate_pairs(
    num_pairs: int, min_words: int, max_words: int
) -> list[list[tuple]]:
    """Generate document pairs that differ by one appended word. Pairs are unrelated, so each can be checked independently."""
    texts = (
        generate_text(seed, min_words + seed % (max_words - min_words + 1))
        for seed in range(num_pairs)
    )
    return [
        [(2 * n, text), (2 * n + 1, f"{text} more")] for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Build a long chain of overlapping texts, which pivots can partition, and two clusters around one base text each, which they cannot."""
    rng = random.Random(2)
    tokens = generate_text(0, 1200).split()
    starts = sorted(rng.sample(range(1100), 150))
    texts = [" ".join(tokens[start : start + rng.randint(95, 105)]) for start in starts]
    for seed, max_edits in ((1, 1), (2, 4)):
        for _ in range(60):
            edited_tokens = generate_text(seed, 150).split()
            for index in rng.sample(range(150), rng.randint(1, max_edits)):
                edited_tokens[index] = f"new{rng.randrange(3)}"
            texts.append(" ".join(edited_tokens))
    texts += [text.upper() for text in texts[:10]] + [
        generate_text(seed, 50) for seed in range(10, 30)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_job_matches_sql(spark, corpus_dir):
    assert_columns_match_sql(
        jobs.close_copy_groups(spark, corpus_dir), SHINGLE_GROUPS_SQL, corpus_dir
    )


def test_finds_all_links_when_regions_exceed_task_limit(spark, families):
    assert to_multiset(
        find_near_duplicate_groups(
            create_documents_df(spark, families), task_sets=50
        ).collect()
    ) == to_multiset(brute_force_near_duplicates(families))


def test_deduplication_keeps_lowest_doc_id_per_component(spark, families):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, families), task_sets=50
    )
    assert values(deduplicated_df, "doc_id") == sorted(
        {
            component_id
            for _, _, component_id, _ in brute_force_near_duplicates(families)
        }
    )


def test_links_short_near_duplicates_when_only_one_has_enough_shingles_in_probed_slice(
    spark,
):
    pairs = generate_near_duplicate_pairs(4000, 11, 50)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [row for pair in pairs for row in pair]), 3, 90
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        row for pair in pairs for row in brute_force_near_duplicates(pair, 3, 90)
    )


def test_deduplication_keeps_one_document_per_short_near_duplicate_pair(spark):
    pairs = generate_near_duplicate_pairs(6000, 20, 35)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [row for pair in pairs for row in pair]), 5, 80
    )
    assert values(deduplicated_df, "doc_id") == sorted(
        {
            component_id
            for pair in pairs
            for _, _, component_id, _ in brute_force_near_duplicates(pair, 5, 80)
        }
    )


def test_links_and_counts_large_cluster_without_pairwise_comparison(spark):
    cluster_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 30)} ', id) AS text"
    )
    counts_df = (
        find_near_duplicate_groups(cluster_df)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert values(counts_df) == [(0, 59_999, 60_000)]


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    letters = "a b c d e f g h i j k l".split()
    extra_rows = [
        (20, "one"),
        (21, "one two"),
        (22, "ONE\ntwo"),
        (23, "two one"),
        (24, "é"),
        (25, "É"),
    ]
    extra_rows += [
        (30, " ".join(letters)),
        (31, " ".join(letters[:-1])),
        (32, " ".join(letters[:-2])),
    ]
    actual = find_near_duplicate_groups(
        create_edge_case_documents_df(spark, *extra_rows), 3, 90
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_near_duplicates([*EDGE_CASE_ROWS, *extra_rows], 3, 90)
    )
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id in (31, 32)
    } == {31: 30, 32: 32}


def test_deduplication_removes_duplicate_rows_and_preserves_columns(spark):
    docs_df = create_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(
        {row[:2] for row in EDGE_CASE_ROWS} - {(None, generate_text(6, 60))}
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []

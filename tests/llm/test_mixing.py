import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studymart.llm import frames, jobs, mixing
from studymart.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    explode_copies,
    repeating_weights,
)
from studymart.llm.statements import SOURCE_SIZES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    create_documents_df,
    create_edge_case_documents_df,
    words,
)
from tests.support import to_multiset, create_df, values

SOURCES_SCHEMA = "source string, source_size long, weight long"


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rows = [
        ("tiny", 10, 5),
        ("small", 100, 2),
        ("large", 885, 1),
        ("empty", 0, 9),
        ("unweighted", 5, None),
    ]
    targets = dict(
        values(
            compute_capped_targets(create_df(spark, rows, SOURCES_SCHEMA), 1, 3),
            "source",
            "target",
        )
    )
    assert targets == {
        "tiny": 30,
        "small": 300,
        "large": 670,
        "empty": 0,
        "unweighted": 0,
    }


def test_caps_oversized_mix_and_rejects_negative_weights(spark):
    sources_df = create_df(
        spark, [("a", 10, 5), ("b", 100, 1), ("c", 7, 0)], SOURCES_SCHEMA
    )
    assert values(compute_capped_targets(sources_df, 9, 3), "source", "target") == [
        ("a", 30),
        ("b", 300),
        ("c", 0),
    ]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets(create_df(spark, [("a", 10, -1)], SOURCES_SCHEMA), 1, 3)


def test_job_meets_every_target_within_tolerance(spark, corpus_dir):
    mixed_df = jobs.source_mix(spark, corpus_dir)
    assert_columns_match_sql(mixed_df, SOURCE_SIZES_SQL, corpus_dir)
    source_stats = (
        mixed_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    for _, target, sampled_size, max_doc_size, max_copies in source_stats:
        assert abs(sampled_size - target) <= 0.005 * target + max_doc_size / 2
        assert max_copies <= 3


def test_fixed_size_sample_selects_lowest_pareto_ranks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKING_CELLS", 8)
    sizes = [round(random.Random(n).lognormvariate(3, 1)) + 1 for n in range(400)]
    docs_df = create_documents_df(
        spark, [(n, "w " * size, None, "a") for n, size in enumerate(sizes)]
    )
    hashes = dict(docs_df.selectExpr("doc_id", "xxhash64(0, doc_id, text)").collect())

    low, high = 0.0, 1.0
    for _ in range(60):
        inclusion_probs = [min(1, (low + high) / 2 * size) for size in sizes]
        below_target = sum(
            prob * size for prob, size in zip(inclusion_probs, sizes)
        ) < 0.6 * sum(sizes)
        low, high = (
            ((low + high) / 2, high) if below_target else (low, (low + high) / 2)
        )

    def compute_pareto_rank(doc_id: int) -> float:
        uniform = hashes[doc_id] % 2**64 / 2**64
        prob = inclusion_probs[doc_id]
        return uniform / (1 - uniform) * (1 - prob) / prob

    sampled_ids = set(
        sorted(hashes, key=compute_pareto_rank)[: round(sum(inclusion_probs))]
    )
    assert {
        n for n, prob in enumerate(inclusion_probs) if prob == 1
    } < sampled_ids and 1 in inclusion_probs
    mixed_df = mix_sources(
        docs_df.repartition(5), {"a": 1}, share=1.6, length_bias=1, tolerance=1
    )
    assert values(mixed_df, "doc_id", "copies") == [
        (n, 1 + (n in sampled_ids)) for n in range(400)
    ]


def test_mixes_edge_case_rows_deterministically(spark):
    docs_df = create_edge_case_documents_df(spark, (30, None, None, "wordless"))
    weights_df = repeating_weights(docs_df, (5, 2, 1))
    assert to_multiset(weights_df.collect()) == to_multiset(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("wordless", 5.0), (None, 2.0)]
    )
    mixed_df = mix_sources(docs_df, weights_df)
    rows = mixed_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(row.size == len(words(row.text)) and row.cell == "extra" for row in rows)
    capped_copies = {(row.source, row.copies) for row in rows if row.source != "c"}
    assert capped_copies == {("a", 3), ("b", 3), (None, 3), ("wordless", 0)}
    assert to_multiset(
        mix_sources(docs_df.coalesce(1), weights_df).collect()
    ) == to_multiset(rows)
    assert Counter(
        values(explode_copies(mixed_df).filter("doc_id IN (4, 6, 30)"), "doc_id")
    ) == {4: 3, 6: 9}


def test_shuffle_join_fallback_matches_broadcast_result(spark, monkeypatch, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        (n, "w " * (1 + n % 17), None, f"host{n % 200}" if n % 3 else "hot")
        for n in range(1500)
    ]
    docs_df = create_documents_df(spark, rows)
    weights_df = repeating_weights(docs_df, (5, 2, 1))
    assert values(weights_df) == [
        (source, (5, 2, 1)[n % 3])
        for n, source in enumerate(sorted({row[3] for row in rows}))
    ]
    expected = mix_sources(docs_df, weights_df).collect()
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 2)
    shuffle_join_df = mix_sources(docs_df, weights_df)
    assert to_multiset(shuffle_join_df.collect()) == to_multiset(expected)
    assert (
        "Broadcast"
        not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        explode_copies(mix_sources(empty_df, {})).collect()
        == repeating_weights(empty_df, [1]).collect()
        == []
    )

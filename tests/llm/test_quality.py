from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from studymart.llm import jobs
from studymart.llm.corpus import filter_trusted_documents
from studymart.llm.quality import fit_log_ratios, score_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    words,
)
from tests.support import create_df, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_job_metrics_match_brute_force(spark, corpus_dir, corpus_texts):
    actual = values(
        jobs.quality_verdicts(spark, corpus_dir),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed AND kept",
    )
    assert actual == [
        (doc_id, *brute_force_quality_metrics(text), False)
        for doc_id, text in corpus_texts.items()
    ]


def test_classifies_held_out_documents_accurately(spark, corpus_dir, corpus_texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    docs_df = create_documents_df(spark, corpus_texts.items())
    trusted_df = docs_df.filter(
        docs_df.doc_id.isin(
            [
                doc_id
                for doc_id, is_high_quality in labels.items()
                if is_high_quality and doc_id % 2
            ]
        )
    )
    scored_rows = (
        score_quality(docs_df, fit_log_ratios(trusted_df, docs_df))
        .filter("NOT base_failed AND doc_id % 2 = 0")
        .collect()
    )
    kept_by_label = {
        quality: [row.kept for row in scored_rows if labels.get(row.doc_id) == quality]
        for quality in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.15


@pytest.mark.parametrize(
    "given", [None, [(-1, 1, 0)]], ids=["no labels", "labels of other documents"]
)
def test_rejects_low_quality_documents_when_no_labels_match(
    spark, corpus_dir, tmp_path, given
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    if given:
        create_df(spark, given, "doc_id long, quality int, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
    scored_rows = (
        jobs.quality_verdicts(spark, str(tmp_path)).filter("NOT base_failed").collect()
    )
    kept_by_label = {
        quality: [row.kept for row in scored_rows if labels.get(row.doc_id) == quality]
        for quality in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.15
    filtered_df = corpus_pipeline.keep_sound_documents(spark, docs_df, str(tmp_path))
    assert values(filtered_df, "doc_id") == sorted(
        row.doc_id for row in scored_rows if row.kept
    )


def test_handles_edge_case_rows_and_rule_boundaries(spark):
    eight_words = generate_text(1, 8)
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        "a " * 8,
        "a " * 9,
        eight_words,
        f"{eight_words} {eight_words.upper()}",
        "a\n \na\r\n \n\na\na",
    ]
    texts += [
        f"{generate_text(3, 15)} {generate_text(4, filler_length)} {generate_text(3, 15)}"
        for filler_length in (69, 70)
    ]
    docs_df = create_edge_case_documents_df(spark, *enumerate(texts))
    rows = score_quality(docs_df, fit_log_ratios(docs_df, docs_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in rows:
        assert tuple(
            row[column] for column in METRIC_COLUMNS
        ) == brute_force_quality_metrics(row.text)
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = create_documents_df(spark, [])
    assert not fit_log_ratios(
        empty_df, create_documents_df(spark, [(1, generate_text(1, 30))])
    ).any()
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_trusted_documents_require_high_quality_and_non_toxic_labels(spark):
    rows = [(1, 1, 0), (1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (None, 1, 0)]
    labels_df = create_df(spark, rows, "doc_id long, quality int, toxic int")
    assert values(
        filter_trusted_documents(create_edge_case_documents_df(spark), labels_df),
        "doc_id",
    ) == [1]

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from studymart.llm import jobs
from studymart.llm.corpus import DOCUMENT_COLUMNS
from studymart.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_pipeline_applies_every_stage_end_to_end(spark, tmp_path):
    shared_passage = generate_text(100, 60)
    texts = {n: generate_text(n, 200) for n in range(30)}
    injected_texts = {
        40: generate_text(40, 200).replace(" ", "$$$ "),  # Synthetic low-quality text
        41: "too short",
        42: texts[0],
        43: texts[1] + " footer",
        44: f"{generate_text(44, 100)}.{shared_passage}",
        45: f"{generate_text(45, 100)};{shared_passage}",
    }
    rows = [
        (n, text, "en", "a" if n < 2 or n >= 40 else "b", len(text))
        for n, text in (texts | injected_texts).items()
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [(n, 1, 0) for n in range(20)], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    expected = texts | {44: injected_texts[44], 45: f"{generate_text(45, 100)};"}
    assert all(
        tokenizer.decode(row.ids) == expected[row.doc_id] for row in encoded_rows
    )
    assert Counter(row.doc_id for row in encoded_rows if row.source == "a") == {
        0: 3,
        1: 3,
        44: 3,
        45: 3,
    }
    assert sum(row.source == "b" for row in encoded_rows) in (21, 22)


@pytest.mark.parametrize(
    "name, row_count",
    [
        ("quality_rules", 6),
        ("near_duplicates", len(EDGE_CASE_ROWS) - 2),
        ("repeated_passages", len(EDGE_CASE_ROWS) - 4),
        ("source_mix", 3 * (len(EDGE_CASE_ROWS) - 2) + 1),
        ("piece_encoding", len(EDGE_CASE_ROWS)),
    ],
)
def test_stage_handles_edge_case_rows_empty_input_and_missing_labels(
    spark, tmp_path, name, row_count
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, create_edge_case_documents_df(spark), str(tmp_path))
    assert len(result_df.collect()) == row_count
    assert name == "piece_encoding" or result_df.columns == DOCUMENT_COLUMNS
    assert stage(spark, create_documents_df(spark, []), str(tmp_path)).collect() == []

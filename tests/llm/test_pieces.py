from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from studymart.llm import jobs
from studymart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from studymart.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import create_df, values

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    *"▁ a aa the ing Á <s> </s> <0x41> = - 1 漢".split(),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def model(library):
    return PieceModel(library)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(library, model, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 275) | st.integers(0, 31_999)),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(library, model, id_sequences):
    assert model.decode(pa.array(id_sequences, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in id_sequences
    ]


def test_tie_breaking_on_repeated_characters_matches_sentencepiece(library, model):
    texts = [
        character * count + suffix
        for character in " -a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_job_matches_sentencepiece(spark, library, corpus_dir, corpus_texts):
    def summarize_encoding(ids: list[int]) -> tuple:
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (doc_id, *summarize_encoding(library.encode(text)))
        for doc_id, text in corpus_texts.items()
    ]
    assert values(jobs.piece_encoding(spark, corpus_dir)) == expected


def test_edge_case_rows_round_trip(spark, library):
    model_path = resolve_tokenizer_path(jobs.PIECE_MODEL)
    rows = decode_pieces(
        encode_pieces(create_edge_case_documents_df(spark), model_path), model_path
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or ""),
            (row.text or "").replace("▁", " "),
        )
        assert row["a.b"] == "extra"


def test_handles_empty_input_and_null_token_ids(spark):
    model_path = resolve_tokenizer_path(jobs.PIECE_MODEL)
    assert encode_pieces(create_documents_df(spark, []), model_path).collect() == []
    ids_df = create_df(spark, [(None,), ([None, 272],)], "ids array<int>")
    assert values(decode_pieces(ids_df, model_path), "decoded") == ["", "the"]

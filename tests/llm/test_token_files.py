import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studymart.llm import jobs
from studymart.llm.elias_fano import EliasFano
from studymart.llm.token_files import TokenShard, read_token_files, write_token_files
from studymart.llm.vocabularies import WordCache, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import to_multiset, values


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts, end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 1 << 40), min_size=1, max_size=400))
def test_elias_fano_select_returns_every_value(gaps):
    sequence = np.cumsum(gaps)
    encoded = EliasFano.from_bytes(EliasFano.encode(sequence).to_bytes())
    assert (
        encoded.select(np.arange(len(gaps))[::-1]).tolist() == sequence[::-1].tolist()
    )


def test_elias_fano_size_is_near_optimal_and_invalid_input_raises():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < np.log2(1000) + 2.3
    assert (encoded.select(np.arange(len(boundaries))) == boundaries).all()
    with pytest.raises(IndexError):
        encoded.select([len(boundaries)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_job_matches_reference_tokenizer(spark, corpus_dir, corpus_texts):
    encoded = encode_with_reference_tokenizer(
        jobs.WORD_TOKENIZER, corpus_texts.values(), jobs.END_ID
    )
    start_offsets = accumulate(map(len, encoded), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in encoded)
    assert values(jobs.token_shards(spark, corpus_dir)) == list(
        zip(corpus_texts, start_offsets, map(len, encoded), checksums)
    )


@pytest.mark.parametrize(
    "name, end_id", [(jobs.WORD_TOKENIZER, 1), (jobs.CHAT_TOKENIZER, 70_000)]
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, folder, configure, name, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    extra_rows = [
        (7, "a<|endoftext|>b \x01 it's é ́ ΟΔΟΣ \x1c\x85x"),
        *((100 + n, generate_text(n, 20)) for n in range(60)),
    ]
    write_token_files(
        create_edge_case_documents_df(spark, *extra_rows),
        folder,
        resolve_tokenizer_path(name),
        end_id,
        shard_tokens=100,
    )
    stored_rows = sorted(read_token_files(folder).collect(), key=lambda row: row.start)

    doc_ids, texts = zip(*(row[:2] for row in (*EDGE_CASE_ROWS, *extra_rows)))
    actual = (
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert to_multiset(actual) == to_multiset(
        zip(doc_ids, encode_with_reference_tokenizer(name, texts, end_id))
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )


def test_shard_can_be_memory_mapped_and_orphan_files_are_ignored(
    spark, folder, tmp_path
):
    texts = ["first text", "", "third"]
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    write_token_files(
        create_documents_df(spark, enumerate(texts)), folder, tokenizer_path, 1
    )
    (shard_path,) = tmp_path.glob("*.bin")
    shard = TokenShard(pa.memory_map(str(shard_path)))
    assert [
        shard[index].tolist() for index in range(len(shard))
    ] == encode_with_reference_tokenizer(jobs.WORD_TOKENIZER, texts, 1)

    (tmp_path / "tokens-of-a-lost-task.bin").write_bytes(shard_path.read_bytes())
    assert read_token_files(folder).count() == 3
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), folder, tokenizer_path, 1)


def test_handles_empty_input(spark, folder):
    write_token_files(
        create_documents_df(spark, []),
        folder,
        resolve_tokenizer_path(jobs.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(folder).collect() == []


def test_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([list(word.encode()) for word in words]), max_bytes=500
    )
    for seed in range(5):
        word_lists = [generate_text(seed, 80, 100).split(), [], ["x"]]
        assert cache.encode(pa.array(word_lists)).to_pylist() == [
            list("".join(word_list).encode()) for word_list in word_lists
        ]

"""Read and write token ids as binary files that a trainer can memory-map, with Elias-Fano encoded document boundaries.

Shard file layout (little-endian):

1. a header: the magic ``TOKSEF01``, the bytes per id (2 or 4), and the numbers of documents, ids and boundary bytes;
2. the concatenated token ids of its documents;
3. the document boundaries, as an Elias-Fano sequence with its select samples;
4. the document ids, as a compressed Arrow stream. These are not needed to locate tokens.

The Parquet table ``manifest`` lists the shards and their offsets in the global token stream. Every task attempt writes
uniquely named files, and only attempts that Spark commits appear in the manifest, so a lost executor can leave an
orphaned file but no missing or duplicate data. The executors open the files with ``pyarrow.fs``.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studymart.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from studymart.llm.elias_fano import EliasFano
from studymart.llm.frames import text_or_empty, with_start_offsets
from studymart.llm.tasks import Columns, iter_chunks, map_batches
from studymart.llm.vocabularies import LOOKUP_CHUNK_BYTES, WordCache
from studymart.operators.rows import repartition_evenly
from studymart.sources.executors import resolve_arrow_location
from studymart.sources.folders import Folder, unique_suffix
from studymart.sources.scratch import materialize

MAGIC = b"TOKSEF01"
SHARD_TOKENS = 1 << 24
MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, start long, n_documents long, n_tokens long"
_HEADER = struct.Struct("<8sIIQQ")
_DOCUMENTS_PER_READ = 1024
_SEPARATOR = "\x01"
_WHITESPACE_PROBE_TEXT = " One  two,\tthree\n\nfour's 5\r\n\x0b\x0cé "


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: Path,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text without special tokens, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    A shard is closed once it has at least ``shard_tokens`` ids, and documents never span shards. A null or empty text
    is stored as ``eos_id`` alone. Every row is a document: null ids sort last, and rows with the same id are ordered by
    a hash of their text. Other columns are ignored. Raises ``FileExistsError`` if ``folder`` already has a manifest.
    """
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds token files")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_text("utf-8"), eos_id)
    )
    location = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_chunks = map(
            encoder.value.encode,
            iter_chunks(batches, "text", min(LOOKUP_CHUNK_BYTES, shard_tokens)),
        )
        for shard_index, shard in enumerate(
            _group_into_shards(encoded_chunks, shard_tokens)
        ):
            doc_ids, token_ids, lengths = zip(*shard)
            name = f"tokens-{unique_suffix()}{unique_suffix()}.bin"
            boundaries = lengths_to_offsets(np.concatenate(lengths))
            _write_shard(
                location, name, pa.concat_arrays(doc_ids), token_ids, boundaries
            )
            sizes = {"n_documents": [len(boundaries) - 1], "n_tokens": boundaries[-1:]}
            yield {"file": [name], "number": [shard_index], **sizes}

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(
        sorted_texts,
        write_partition,
        "file string, number int, n_documents long, n_tokens long",
    )
    written_shards = materialize(shards.withColumn("part", F.spark_partition_id()))
    manifest = with_start_offsets(written_shards, F.col("n_tokens"), F.col("number"))
    manifest.select("file", "start", "n_documents", "n_tokens").write.parquet(
        (folder / MANIFEST).path
    )


def read_token_files(folder: Folder) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    The token ids are returned as binary, four little-endian bytes each, regardless of their width in the files.
    """
    location = folder.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, path = resolve_arrow_location(location)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_documents(TokenShard(file), entry["start"])

    manifest = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / MANIFEST).path
    )
    return map_batches(
        repartition_evenly(manifest),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Random access to the documents of one shard: ``TokenShard(pyarrow.memory_map(path))[7]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._width, self._count, token_count, boundary_bytes = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token shard")
        tokens_end = _HEADER.size + token_count * self._width
        self.boundaries = EliasFano.from_bytes(file.read_at(boundary_bytes, tokens_end))
        self._doc_ids_start = tokens_end + boundary_bytes

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(*self.boundaries.select([index, index + 1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        content = self._file.read_at(
            (end - start) * self._width, _HEADER.size + start * self._width
        )
        return np.frombuffer(content, f"<u{self._width}")

    def doc_ids(self) -> pa.Array:
        content = self._file.read_at(
            self._file.size() - self._doc_ids_start, self._doc_ids_start
        )
        return pa.ipc.open_stream(content).read_next_batch()["doc_id"]


_EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


class _Encoder:
    """A tokenizer broadcast as its JSON definition. Each worker builds it once and reuses its cache across tasks."""

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._definition = tokenizer_json
        self._end_id = eos_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_type(self) -> str:
        return (
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    @cached_property
    def _cache(self) -> WordCache | None:
        """The word cache, or None unless the tokenizer splits on and discards whitespace, as caching requires."""
        per_word = self._encode_texts(_WHITESPACE_PROBE_TEXT.split())
        full_text = self._encode_texts([_WHITESPACE_PROBE_TEXT])
        return (
            WordCache(self._encode_words)
            if per_word.flatten() == full_text.flatten()
            else None
        )

    def encode(self, docs: pa.RecordBatch) -> _EncodedChunk:
        """Return the document ids, the concatenated token ids, and the token count of each document."""
        if self._cache:
            token_lists = self._cache.encode(pc.ascii_split_whitespace(docs["text"]))
        else:
            token_lists = self._encode_texts(docs["text"].to_pylist())
        offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.values.to_numpy().astype(self._id_type),
            offsets[1:],
            self._end_id,
        )
        # Copy the document ids so the batch can be freed: all of its columns share one buffer with the texts.
        return pa.concat_arrays([docs["doc_id"]]), token_ids, np.diff(offsets) + 1

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        token_ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one call with a separator after each, which is much cheaper than one call per word."""
        joined_words = "".join(f"{word} {_SEPARATOR} " for word in words)
        separator, encoding = self._tokenizer.encode_batch_fast(
            [_SEPARATOR, joined_words], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        word_ends = np.flatnonzero(np.isin(token_ids, separator.ids))
        if len(word_ends) != len(words):
            return self._encode_texts(words)
        return to_list_array(
            np.delete(token_ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _group_into_shards(
    chunks: Iterable[_EncodedChunk], shard_tokens: int
) -> Iterator[list[_EncodedChunk]]:
    shard = []
    for chunk in chunks:
        shard.append(chunk)
        if sum(len(token_ids) for _, token_ids, _ in shard) >= shard_tokens:
            yield shard
            shard = []
    if shard:
        yield shard


def _write_shard(
    location: str,
    name: str,
    doc_ids: pa.Array,
    token_ids: tuple[np.ndarray, ...],
    boundaries: np.ndarray,
):
    file_system, path = resolve_arrow_location(location)
    file_system.create_dir(path)
    encoded_boundaries = EliasFano.encode(boundaries).to_bytes()
    doc_id_batch = pa.record_batch({"doc_id": doc_ids})
    trailer = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        trailer, doc_id_batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(doc_id_batch)
    with file_system.open_output_stream(f"{path}/{name}") as file:
        file.write(
            _HEADER.pack(
                MAGIC,
                token_ids[0].itemsize,
                len(doc_ids),
                boundaries[-1],
                len(encoded_boundaries),
            )
        )
        for content in (*token_ids, encoded_boundaries, trailer.getvalue()):
            file.write(content)


def _iter_documents(shard: TokenShard, shard_start: int) -> Iterator[Columns]:
    doc_ids = shard.doc_ids()
    for batch_start in range(0, len(shard), _DOCUMENTS_PER_READ):
        batch_doc_ids = doc_ids[batch_start : batch_start + _DOCUMENTS_PER_READ]
        boundaries = shard.boundaries.select(
            batch_start + np.arange(len(batch_doc_ids) + 1)
        )
        token_ids = shard.tokens(boundaries[0], boundaries[-1]).astype("<u4")
        yield {
            "doc_id": batch_doc_ids,
            "start": shard_start + boundaries[:-1],
            "n_tokens": np.diff(boundaries),
            "ids": to_binary_array(token_ids, 4 * (boundaries - boundaries[0])),
        }

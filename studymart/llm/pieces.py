"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over each prefix's last token.

BPE merges never depend on text across a final token boundary. A token sequence is therefore the encoding of its text
if and only if every adjacent pair is *compatible*, meaning that its concatenation encodes to the same pair. An
Aho-Corasick automaton lists the pieces ending at each position, exactly one of which is compatible with the last token
of the preceding prefix. A forward pass stores that token for every prefix, and backtracking recovers the ids.

The sentencepiece library is used to load the model file and to validate that the model is supported.
"""

import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from studymart.llm.arrays import TextBatch, to_binary_array, to_list_array
from studymart.llm.tasks import Columns, add_columns
from studymart.llm.vocabularies import LOOKUP_CHUNK_BYTES, WordCache

SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE = float("-inf")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_MODEL_PROBE_TEXT = "  Unbelievably  spaced\tｗｉｄｅ ﬁnal e\u0301 12345 \U0010fffd\n"


def encode_pieces(
    docs: DataFrame, model_path: Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column that matches the sentencepiece library's output, without BOS or EOS.

    ``with_decoded`` also decodes those ids into a ``decoded`` column in the same pass. A null or empty text has no ids.
    Only ``text`` is read, so duplicate rows get the same result and nulls in other columns pass through. The model must
    be BPE with byte fallback and no normalization other than a leading space; any other model raises an error.
    """
    model = _broadcast_model(docs, model_path)

    def encode(chunk: pa.RecordBatch) -> Columns:
        ids = model.value.encode(chunk["text"])
        return {
            "ids": ids,
            "decoded": model.value.decode(ids) if with_decoded else None,
        }

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return add_columns(docs, encode, schema, chunk_size=LOOKUP_CHUNK_BYTES)


def decode_pieces(df: DataFrame, model_path: Path) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    Null lists, null ids and control tokens produce no text, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(df, model_path)
    return add_columns(
        df,
        lambda chunk: {"decoded": model.value.decode(chunk["ids"])},
        "decoded string",
        "ids",
    )


def _broadcast_model(df: DataFrame, model_path: Path) -> Broadcast:
    processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    if PieceModel(processor).encode(pa.array([_MODEL_PROBE_TEXT])).to_pylist() != [
        processor.encode(_MODEL_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{model_path} is not a BPE model that leaves its input unnormalised"
        )
    return df.sparkSession.sparkContext.broadcast(PieceModel(processor))


class PieceModel:
    """A SentencePiece BPE tokenizer. The automaton and caches are built lazily, once per worker."""

    def __init__(self, processor: SentencePieceProcessor):
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        self._surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surface = bytes([int(piece[1:-1], 16)])
                self._byte_ids[surface[0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surface = processor.decode([token_id]).encode()
            else:
                piece = piece.replace(SPACE_MARK, " ")
                surface, self._ids[piece], self._scores[piece] = (
                    piece.encode(),
                    token_id,
                    processor.get_score(token_id),
                )
            self._surfaces.append(surface)
        if len(self._byte_ids) != 256 or any(
            " " in piece.lstrip(" ") for piece in self._ids
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece that spans two words"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._word_cache.encode(_words(texts))

    def decode(self, ids: pa.ListArray) -> list[str]:
        ids = ids.fill_null([])
        tokens = ids.flatten()
        offsets = ids.offsets.to_numpy()
        surfaces = TextBatch(self._surface_array.take(tokens))
        content = surfaces.data.tobytes()
        bounds = surfaces.offsets[offsets - offsets[0]]
        first_token_indices = (
            np.searchsorted(surfaces.offsets, bounds[:-1], side="right") - 1
        )
        # A control token has no text, but the bytes on either side must not combine into one character.
        breaks = surfaces.offsets[:-1][np.diff(surfaces.offsets) == 0]
        breaks_by_text = np.split(breaks, np.searchsorted(breaks, bounds[1:]))
        texts = []
        for start, end, first_idx, text_breaks in zip(
            bounds[:-1], bounds[1:], first_token_indices, breaks_by_text
        ):
            # Strip the leading space added during encoding from the first non-empty piece.
            has_prefix_space = (
                start < end and tokens[first_idx].as_py() in self._word_openers
            )
            split_offsets = [
                start + has_prefix_space,
                *text_breaks[text_breaks > start],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(content[lo:hi]) for lo, hi in pairwise(split_offsets)
                )
            )
        return texts

    @cached_property
    def _word_cache(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(
                [self._encode_word(word) for word in words], pa.list_(pa.int32())
            )
        )

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())

    @cached_property
    def _word_openers(self) -> frozenset[int]:
        return frozenset(
            token_id for piece, token_id in self._ids.items() if piece.startswith(" ")
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton over the pieces reachable through BPE merges."""
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merged(piece) == [piece]:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self):
        return lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._merged(left + right) == [left, right]
        )

    def _merged(self, text: str) -> list[str]:
        """Run reference BPE: merge the highest-scoring pair, leftmost on ties, until no merge applies."""
        symbols, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, _NO_MERGE)
            for left, right in zip(symbols, symbols[1:])
        ]:
            best_score = max(scores)
            if best_score == _NO_MERGE:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols

    def _encode_word(self, word: str) -> list[int]:
        word, is_compatible = word.replace(SPACE_MARK, " "), self._compatible
        # Entries stay None for the empty prefix and after an out-of-vocabulary character. Any token may follow those.
        last_tokens = [None] * (len(word) + 1)
        for last_char_idx, piece in self._automaton.iter(word):
            end = last_char_idx + 1
            if last_tokens[end] is None:
                prev_token = last_tokens[end - len(piece)]
                if prev_token is None or is_compatible(prev_token, piece):
                    last_tokens[end] = piece

        ids, end = [], len(word)
        while end:
            if piece := last_tokens[end]:
                ids.append(self._ids[piece])
                end -= len(piece)
            else:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
        return ids[::-1]


def _words(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each non-empty text and split before every run of spaces, a boundary no piece can span."""
    texts = texts.cast(pa.string()).fill_null("")
    prefixed = TextBatch(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_space = prefixed.data == ord(" ")
    is_boundary = np.append(is_space, True)
    # A literal SPACE_MARK counts as a space, so do not split after its last byte either.
    is_boundary[1:-1] &= ~is_space[:-1] & (
        prefixed.data[:-1] != SPACE_MARK.encode()[-1]
    )
    is_boundary[prefixed.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(prefixed.data, word_offsets),
        np.searchsorted(word_offsets, prefixed.offsets),
    )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))

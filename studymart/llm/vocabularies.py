"""Resolve tokenizer file paths, and cache token ids to avoid re-encoding the same words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studymart.llm.arrays import to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Every lookup scans the whole cache, so use large chunks to amortize the cost.
LOOKUP_CHUNK_BYTES = 4 << 20
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 500
_ID_LIST_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, defaulting to ``$TOKENIZER_DIR``. Only the driver reads it."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


class WordCache:
    """Caches token ids per word. Evicts the least frequently used half when the size exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each text, given as a list of words."""
        words = texts.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        token_ids = self._ids.take(cache_indices).take(words.indices)
        self._trim()
        word_offsets = texts.offsets.to_numpy()
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[word_offsets - word_offsets[0]],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and inserting any cache misses."""
        query_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode(batch.to_pylist()).cast(_ID_LIST_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[cache_indices] += 1
        return cache_indices

    def _trim(self) -> None:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used],
            )

"""Score and filter documents by how closely they resemble trusted text relative to the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data selection for
language models via importance resampling" (2023). A document's score is its mean log-likelihood ratio per n-gram,
compared against a fixed threshold. Length and repetition heuristics catch problems that the likelihood ratio misses.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.llm.arrays import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    Groups,
    Spans,
    TextBatch,
    hash_windows,
    merge_intervals,
    concat_ranges,
)
from studymart.llm.tasks import Columns, add_columns, iter_chunks, sum_over_partitions

NUM_BUCKETS = 1 << 18
# Additive smoothing for each bucket's observed and expected trusted counts, so rare n-grams score close to neutral.
PRIOR_COUNT = 8.0
# In nats per n-gram. Most of a raw corpus is good-quality text, so good text scores near 0 rather than well above it.
MIN_LOG_RATIO = -0.2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# Maximum symbol-to-word ratio, as a percentage, from Rae et al., "Scaling language models" (2021).
MAX_SYMBOL_PERCENT = 10

_SYMBOL_BYTES = bytes(byte in SYMBOLS for byte in range(256))
_LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))
_SPACE_OR_CONTINUATION_BYTES = bytes(
    byte in WHITE_SPACE or 0x80 <= byte < 0xC0 for byte in range(256)
)
_TOKEN_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", log_ratio double"
)
QUALITY_COLUMNS = (*_COUNT_COLUMNS, "base_failed", "kept", "log_ratio")


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each hash bucket.

    Every n-gram in both DataFrames is counted. The result has ``num_buckets`` entries regardless of input size. If
    either input has no words, the result is all zeros, which rejects nothing.
    """
    observed = _count_ngrams_by_bucket(trusted_docs, num_buckets)
    background = _count_ngrams_by_bucket(raw_docs, num_buckets)
    if not background.any():
        return np.zeros(num_buckets)
    expected = background * (observed.sum() / background.sum())
    return np.log((observed + prior_count) / (expected + prior_count))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without a shuffle.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and of code points in those words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by any ``REPEAT_WINDOW``-word window that repeats within the text.
    - ``log_ratio``: mean of ``log_ratios`` over the text's n-grams.
    - ``base_failed``: too few words or too many repeated words. These texts are rejected regardless of ``log_ratio``.

    Lines and windows are compared by 64-bit hash. A null or empty text gets all-zero metrics and fails. Only ``text``
    is read, so duplicate rows get the same result and nulls in other columns pass through.
    """
    ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)
    with_metrics = add_columns(
        docs,
        lambda chunk: _compute_metrics(TextBatch(chunk["text"]), ratios_bc.value),
        _METRICS_SCHEMA,
    )
    word_count = F.col("n_words")
    failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )


def filter_clean_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents that pass the length, repetition and symbol-to-word ratio checks."""
    scored = score_quality(docs.select("doc_id", "text"), np.zeros(1))
    return scored.filter(
        f"kept AND 100 * n_symbols <= {MAX_SYMBOL_PERCENT} * n_words"
    ).select("doc_id", "text")


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in iter_chunks(batches, "text"):
            _, bucket_ids = _hash_ngrams(TextBatch(chunk["text"]), num_buckets)
            counts += np.bincount(bucket_ids, minlength=num_buckets)
        return counts

    return sum_over_partitions(docs.select("text"), count_partition_ngrams, num_buckets)


def _hash_ngrams(texts: TextBatch, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram. A run of punctuation is a separate token."""
    tokens = texts.runs(_TOKEN_CLASSES)
    unigrams = texts.hash(tokens.starts, tokens.ends)
    starts, bigrams = hash_windows(unigrams, tokens.rows, 2)
    bucket_ids = np.concatenate([unigrams, bigrams]) % np.uint64(num_buckets)
    return np.concatenate([tokens.rows, tokens.rows[starts]]), bucket_ids.astype(
        np.int64
    )


def _compute_metrics(texts: TextBatch, log_ratios: np.ndarray) -> Columns:
    words = texts.runs()
    rows, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    ngram_counts = np.bincount(rows, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets)
        - texts.count(_SPACE_OR_CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOL_BYTES),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
        "log_ratio": np.bincount(rows, log_ratios[bucket_ids], len(texts))
        / np.maximum(ngram_counts, 1),
    }


def _group_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> Groups:
    return Groups(hashes + rows.astype(np.uint64) * GOLDEN_GAMMA)


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.runs(_LINE_BYTES)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    rows = lines.rows[has_words]
    unique_idx = _group_hashes_by_row(
        texts.hash(lines.starts[has_words], lines.ends[has_words]), rows
    ).examples
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        rows[unique_idx], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBatch, words: Spans) -> np.ndarray:
    starts, window_hashes = hash_windows(
        texts.hash(words.starts, words.ends), words.rows, REPEAT_WINDOW
    )
    groups = _group_hashes_by_row(window_hashes, words.rows[starts])
    repeat_starts = starts[groups.sizes[groups.numbers] > 1]
    span_starts, span_ends = merge_intervals(
        repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return np.bincount(
        words.rows[concat_ranges(span_starts, span_ends - span_starts)],
        minlength=len(texts),
    )

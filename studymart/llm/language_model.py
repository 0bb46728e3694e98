"""Score documents with a small GRU language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and each document gets one end token. The most frequent tokens
have their own network symbols. All others are hashed into groups by their two-byte prefix; the network predicts the
group, and a token's probability within it comes from add-one smoothed training counts. Unseen tokens share a single
count in their group. The model is thus a proper distribution over an open vocabulary and covers every training token.

Training runs for one epoch, split into cycles. In each cycle, every partition trains a model replica on its own data,
and the replicas' parameters are averaged, weighted by token count (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.llm.arrays import TextBatch, to_list_array, lengths_to_offsets
from studymart.llm.frames import unpack_columns, pack_columns
from studymart.llm.gru import Architecture, Network
from studymart.llm.tasks import (
    Columns,
    add_columns,
    iter_chunks,
    map_batches,
    sum_over_partitions,
)
from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = ""
# Longer tokens are never broadcast, however frequent, which bounds the vocabulary in bytes as well as in words.
MAX_BROADCAST_TOKEN_BYTES = 64
_CHUNK_BYTES = 8 << 20
# Scoring holds more arrays per token in memory than counting or training does.
_SCORING_CHUNK_BYTES = 6 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``broadcast_words`` caps how many token counts are broadcast; the rest are joined."""

    hidden_size: int = 16
    network_words: int = 4096
    rare_groups: int = 256
    classes: int = 48
    window: int = 32
    cycles: int = 4
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``words`` and their ``counts``. ``symbols`` covers the first ``own_count`` words, then the groups."""

    words: pa.Array
    counts: np.ndarray
    own_count: int
    symbols: np.ndarray
    group_masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, count (-1 if not in ``words``) and group mass (0 if it has its own symbol)."""
        indices = (
            pc.index_in(tokens, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        group_ids = _hash_to_groups(tokens, len(self.group_masses))
        has_own_symbol = indices < self.own_count
        symbols = self.symbols[
            np.where(has_own_symbol, indices, self.own_count + group_ids)
        ]
        return (
            symbols,
            np.append(self.counts, -1)[indices],
            np.where(has_own_symbol, 0, self.group_masses[group_ids]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every training ``token`` and its ``count``, and stays distributed."""

    settings: ModelSettings
    counts: DataFrame
    token_count: int
    distinct_count: int
    vocabulary: Vocabulary
    architecture: Architecture
    parameters: np.ndarray


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train the network on all of ``docs``. Null or empty text contributes only an end token.

    On empty input, the end token and all groups are equally likely. The counts are exact. The network depends on
    partitioning and row order, so it is reproducible only with the same files and settings.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count, "token string, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: there are at most 65,793 distinct prefixes of up to two bytes.
    prefix_counts = counts.groupBy(
        F.substring(F.col("token").cast("binary"), 1, 2).alias("opening")
    )
    prefix_counts = prefix_counts.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("distinct")
    ).toArrow()
    vocabulary, frequencies = _build_vocabulary(counts, prefix_counts, settings)

    architecture = Architecture.fitted_to(
        frequencies, vocabulary.symbols[0], settings.hidden_size, settings.classes
    )
    parameters = Network.initial(architecture, frequencies, settings.seed).parameters
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    for cycle in range(settings.cycles):
        cycle_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(settings.cycles)) == cycle
        )
        lr = settings.learning_rate * (1 - cycle / settings.cycles)
        parameters = _train_cycle(
            cycle_texts, vocab_bc, architecture, parameters, settings.window, lr
        )
    totals = (
        int(prefix_counts[name].to_numpy().sum()) for name in ("tokens", "distinct")
    )
    return LanguageModel(
        settings, counts, *totals, vocabulary, architecture, parameters
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``docs``, and drop ``text``.

    ``score`` is the model's log10 probability of the full text, including its end token. ``base_score`` is the same
    under an add-one smoothed unigram baseline of the training counts. ``n_known`` counts the tokens seen in training.
    Null or empty text is scored as a single end token. Each row is scored on its own text, regardless of other columns.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    architecture = model.architecture
    parameters = model.parameters
    window = model.settings.window

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return _score_frequent_tokens(
            _TokenBatch(chunk["text"]),
            vocab_bc.value,
            Network(architecture, parameters),
            window,
        )

    schema = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    packed = pack_columns(docs, text=F.col("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(False))
    )
    scored = add_columns(
        packed, score_chunk, schema, chunk_size=_SCORING_CHUNK_BYTES
    ).drop("text")
    # Materialize the nondeterministic row ids so both sides of the join below see the same values.
    scored = materialize(scored.withColumn("number", F.monotonically_increasing_id()))

    rare_counts = model.counts.filter(
        (F.col("count") <= int(model.vocabulary.counts[-1])) | _is_long_token()
    )
    matched = skew_join(
        scored.select("number", F.explode("rare").alias("token")), rare_counts, "token"
    )
    sums = matched.groupBy("number").agg(
        F.expr("count(*) AS rare_known"), F.expr("sum(log10(count + 1)) AS rare_logs")
    )
    log_total = float(np.log10(model.token_count + model.distinct_count + 1))
    joined = scored.join(sums, "number", "left").fillna(0, ["rare_known", "rare_logs"])
    final_scores = joined.withColumns(
        {
            "n_known": F.col("n_known") + F.col("rare_known"),
            "base_score": F.col("log_counts")
            + F.col("rare_logs")
            - F.col("n_tokens") * log_total,
            "score": F.col("score") + F.col("rare_logs"),
        }
    )
    return unpack_columns(
        final_scores, "n_tokens", "n_known", "base_score", "score"
    ).drop("text")


class _TokenBatch:
    """Dictionary-encoded tokens for a batch of texts, including end tokens. ``numbers`` indexes into ``distinct``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        encoded = pa.concat_arrays(
            [pa.array([END_TOKEN]), token_lists.flatten()]
        ).dictionary_encode()
        token_ids = encoded.indices.to_numpy()[1:]
        # Splitting leaves leading and trailing empty strings, which share the end token's id, 0.
        word_offsets = lengths_to_offsets(token_ids != 0)[
            token_lists.offsets.to_numpy()
        ]
        self.distinct = encoded.dictionary
        self.numbers = np.insert(token_ids[token_ids != 0], word_offsets[1:], 0)
        self.offsets = word_offsets + np.arange(len(word_offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct token, over the tokens of each text."""
        return np.add.reduceat(values[self.numbers], self.offsets[:-1])


def _is_long_token() -> Column:
    return F.octet_length("token") > MAX_BROADCAST_TOKEN_BYTES


def _hash_to_groups(tokens: pa.Array | pa.ChunkedArray, n_groups: int) -> np.ndarray:
    texts = TextBatch(tokens)
    starts = texts.offsets[:-1]
    return (
        texts.hash(starts, np.minimum(starts + 2, texts.offsets[1:]))
        % np.uint64(n_groups)
    ).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        tokens = _TokenBatch(chunk["text"])
        yield {"token": tokens.distinct, "count": np.bincount(tokens.numbers)}


def _build_vocabulary(
    counts: DataFrame, prefixes: pa.Table, settings: ModelSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary, with the end token first, and each symbol's add-one smoothed frequency."""
    sort_keys = (F.col("token") != END_TOKEN, F.col("count").desc(), "token")
    max_words = max(settings.broadcast_words, settings.network_words)
    top_tokens = (
        counts.filter(~_is_long_token()).orderBy(*sort_keys).limit(max_words).toArrow()
    )
    if not len(top_tokens):
        top_tokens = pa.table({"token": [END_TOKEN], "count": [0]})
    words = top_tokens["token"].cast(pa.string()).combine_chunks()
    word_counts = top_tokens["count"].to_numpy()
    own_count = min(settings.network_words, len(words))
    n_groups = settings.rare_groups

    word_masses = word_counts[:own_count] + 1
    prefix_masses = prefixes["tokens"].to_numpy() + prefixes["distinct"].to_numpy()
    group_masses = np.bincount(
        _hash_to_groups(prefixes["opening"], n_groups), prefix_masses, n_groups
    )
    group_masses = 1 + np.maximum(
        group_masses
        - np.bincount(
            _hash_to_groups(words[:own_count], n_groups), word_masses, n_groups
        ),
        0,
    )
    frequencies = np.concatenate([word_masses, group_masses])
    frequency_order = np.argsort(-frequencies, kind="stable")
    symbols = np.argsort(frequency_order).astype(np.int32)
    return (
        Vocabulary(words, word_counts, own_count, symbols, group_masses),
        frequencies[frequency_order],
    )


def _train_cycle(
    texts: DataFrame,
    vocab_bc: Broadcast,
    architecture: Architecture,
    parameters: np.ndarray,
    window: int,
    lr: float,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = Network(architecture, parameters.copy())
        n_tokens = 0
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            tokens = _TokenBatch(chunk["text"])
            network.train(
                vocab_bc.value.look_up(tokens.distinct)[0][tokens.numbers], window, lr
            )
            n_tokens += len(tokens.numbers)
        return n_tokens * np.append(network.parameters, 1.0)

    weighted_sums = sum_over_partitions(texts, train_partition, len(parameters) + 1)
    return (
        (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
        if weighted_sums[-1]
        else parameters
    )


def _score_frequent_tokens(
    tokens: _TokenBatch, vocabulary: Vocabulary, network: Network, window: int
) -> Columns:
    """Score texts, treating tokens missing from the broadcast vocabulary as unseen and listing them in ``rare``."""
    symbols, counts, group_masses = vocabulary.look_up(tokens.distinct)
    log_counts = np.log10(np.maximum(counts, 0) + 1)
    in_group_log_probs = np.where(
        group_masses > 0, log_counts - np.log10(np.maximum(group_masses, 1)), 0
    )
    network_log_probs = network.log_likelihoods(
        symbols[tokens.numbers], tokens.offsets, window
    ) / np.log(10)
    rare_idx = np.flatnonzero((counts < 0)[tokens.numbers])
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": tokens.sums((counts > 0).astype(np.int64)),
        "log_counts": tokens.sums(log_counts),
        "score": network_log_probs + tokens.sums(in_group_log_probs),
        "rare": to_list_array(
            tokens.distinct.take(tokens.numbers[rare_idx]),
            np.searchsorted(rare_idx, tokens.offsets),
        ),
    }

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from studymart.llm import jobs
from studymart.llm.gru import Architecture, Network
from studymart.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from studymart.llm.statements import UNIGRAM_SCORES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_columns_match_sql,
    create_documents_df,
    create_edge_case_documents_df,
    words,
)

SYMBOLS, END = 12, 3
SMALL_MODEL_SETTINGS = ModelSettings(
    network_words=30, rare_groups=4, classes=5, cycles=2, broadcast_words=40
)


@pytest.fixture
def network() -> Network:
    architecture = Architecture.fitted_to(
        1 / np.arange(1, SYMBOLS + 1), END, hidden_size=4, classes=5
    )
    return Network(
        architecture,
        np.random.default_rng(0).normal(0, 0.7, architecture.parameter_count),
    )


def log_likelihood(network: Network, symbols: list[int], window: int = 4) -> float:
    return network.log_likelihoods(
        np.array(symbols), np.array([0, len(symbols)]), window
    )[0]


def test_gradient_matches_finite_differences(network):
    symbols = [0, 7, 11, END, 5, 0, 0, 9, END]
    gradient = Network(network.architecture, np.zeros_like(network.parameters))
    inputs, targets = np.array([[END, *symbols[:-1]], symbols])[:, :, None]
    network.backpropagate(inputs, targets, np.zeros((4, 1)), gradient)
    perturbed_networks = (
        Network(network.architecture, params)
        for params in network.parameters + 1e-6 * np.eye(len(network.parameters))
    )
    loss_deltas = log_likelihood(network, symbols) - np.array(
        [log_likelihood(perturbed, symbols) for perturbed in perturbed_networks]
    )
    assert gradient.parameters == pytest.approx(
        loss_deltas / 1e-6 / len(symbols), abs=1e-5
    )


def test_next_symbol_probabilities_sum_to_one(network):
    history = [1, 8, 2, 2, 10]
    marginal_probability = sum(
        math.exp(log_likelihood(network, [*history, symbol]))
        for symbol in range(SYMBOLS)
    )
    assert math.log(marginal_probability) == pytest.approx(
        log_likelihood(network, history)
    )


def test_log_likelihood_is_independent_of_window_size_and_batching(network):
    sequences = [
        [*random.Random(size).choices([0, 1, 2, 4, 9], k=size), END]
        for size in (0, 50, 7, 300)
    ]
    batched_scores = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), window=3
    )
    assert batched_scores == pytest.approx(
        [log_likelihood(network, sequence, window=1000) for sequence in sequences]
    )


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus_texts
):
    scores_df = jobs.language_model_scores(spark, corpus_dir)
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_texts]
    folds = pa.table({"doc_id": list(corpus_texts), "held_out": held_out})
    assert_columns_match_sql(scores_df, UNIGRAM_SCORES_SQL, corpus_dir, folds=folds)
    held_out_rows = scores_df.filter("held_out").collect()
    assert np.mean([row.base_score < row.score < 0 for row in held_out_rows]) > 0.95


def test_model_learns_word_order(spark):
    def make_cyclic_sequence(start: int) -> list[str]:
        return [f"w{(start + step) % 20}" for step in range(30 + start % 11)]

    model = fit_language_model(
        create_documents_df(
            spark, [(n, " ".join(make_cyclic_sequence(n))) for n in range(600)]
        ).repartition(2),
        SMALL_MODEL_SETTINGS,
    )
    eval_df = create_documents_df(
        spark,
        [
            (1, " ".join(make_cyclic_sequence(7))),
            (2, " ".join(reversed(make_cyclic_sequence(7)))),
        ],
    )
    forward_row, reversed_row = sorted(score_documents(eval_df, model).collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < reversed_row.base_score < 2 * forward_row.score


def test_edge_case_rows_have_exact_counts_including_non_broadcast_tokens(spark):
    training_rows = EDGE_CASE_ROWS[:-2]
    token_counts = Counter(
        token for row in training_rows for token in [*words(ascii_lower(row[1])), ""]
    )
    smoothed_total = token_counts.total() + len(token_counts) + 1
    model = fit_language_model(
        create_documents_df(spark, training_rows), SMALL_MODEL_SETTINGS
    )
    scored_rows = score_documents(
        create_edge_case_documents_df(spark).selectExpr("*", "text AS original"), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        frequencies = [
            token_counts[token] for token in [*words(ascii_lower(row.original)), ""]
        ]
        assert (row.n_tokens, row.n_known, row.token) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            "extra",
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in frequencies)
        )
        assert -math.inf < row.score < 0


def test_long_token_is_counted_exactly_but_not_broadcast(spark):
    long_token = "x" * 1000
    model = fit_language_model(
        create_documents_df(
            spark, [(1, f"{long_token} {long_token} {long_token} short")]
        ),
        SMALL_MODEL_SETTINGS,
    )
    assert model.vocabulary.words.to_pylist() == ["", "short"]
    (row,) = score_documents(
        create_documents_df(spark, [(2, long_token)]), model
    ).collect()
    assert (row.n_known, row.base_score) == (
        2,
        pytest.approx(math.log10(4 / 9 * 2 / 9)),
    )


def test_handles_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(3 * math.log10(1 / 5)),
    )

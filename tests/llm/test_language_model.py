import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from statlake.llm.batches import lengths_to_offsets
from statlake.llm.language_model import (
    ENDING_CLASSES,
    HmmParameters,
    expected_counts,
    log_likelihoods,
    score,
    train,
)
from statlake.llm.queries import hidden_markov_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SEQUENCES = [[0], [1, 2, 3, 0], [2, 2], [3, 1, 1, 2, 0], [1, 0]]


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    return HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def flatten_sequences(sequences):
    return np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def path_probabilities(chain, symbols):
    for path in map(list, itertools.product(range(3), repeat=len(symbols))):
        transition_probability = chain.transitions[path[:-1], path[1:]].prod()
        yield path, chain.initial[path[0]] * transition_probability * chain.emissions[
            symbols, path
        ].prod()


def expected_unigram_rows(rows):
    def tokenize(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    num_train_tokens = counts.total()
    smoothed_total = num_train_tokens + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": num_train_tokens,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        }
        for doc_id, text in rows
    ]


def test_forward_algorithm_sums_over_all_state_paths(chain):
    expected = [
        math.log10(sum(p for _, p in path_probabilities(chain, symbols)))
        for symbols in SEQUENCES
    ]
    assert log_likelihoods(chain, *flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_weight_state_paths_by_posterior(chain):
    expected = HmmParameters(*map(np.zeros_like, chain))
    for symbols in SEQUENCES:
        likelihood = sum(
            probability for _, probability in path_probabilities(chain, symbols)
        )
        for path, probability in path_probabilities(chain, symbols):
            expected.initial[path[0]] += probability / likelihood
            np.add.at(
                expected.transitions, (path[:-1], path[1:]), probability / likelihood
            )
            np.add.at(expected.emissions, (symbols, path), probability / likelihood)
    assert np.vstack(
        expected_counts(chain, *flatten_sequences(SEQUENCES))
    ) == pytest.approx(np.vstack(expected))


def test_edge_case_rows_get_exact_unigram_scores_and_finite_hmm_scores(
    spark, folder_of
):
    scored_df = hidden_markov_scores(
        spark,
        folder_of(
            documents=with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
        ),
    )
    assert_same_rows(scored_df.drop("score"), expected_unigram_rows(EDGE_CASE_ROWS))
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    scored_df = hidden_markov_scores(spark, sample.folder)
    assert_same_rows(
        scored_df.drop("score"),
        expected_unigram_rows(
            [(row["doc_id"], row["text"]) for row in sample["documents"]]
        ),
    )
    hmm_score, unigram_score, num_tokens = (
        scored_df.filter("held_out")
        .groupBy()
        .sum("score", "base_score", "n_tokens")
        .first()
    )
    assert 10 ** ((unigram_score - hmm_score) / num_tokens) < 0.6


def test_single_state_hmm_matches_unigram_model_with_one_unknown_token_per_suffix_class(
    spark,
):
    model = train(
        create_documents_df(
            spark, [(n, generate_text(n % 8, 50 + n)) for n in range(50)]
        ),
        states=1,
        iterations=1,
    )
    smoothed_total = model.tokens + 0.1 * model.distinct_tokens
    per_token_shift = math.log10(
        (smoothed_total + 0.1) / (smoothed_total + 0.1 * ENDING_CLASSES)
    )
    for row in score(
        create_documents_df(spark, [(1, generate_text(1, 200)), (2, None)]), model
    ).collect():
        assert row.score == pytest.approx(
            row.unigram_score + row.n_tokens * per_token_shift
        )


def test_partitioning_does_not_change_the_model(spark):
    documents = create_documents_df(
        spark, [(n, generate_text(n % 3, 40 + n)) for n in range(30)]
    )
    hmm, partitioned_hmm = (
        train(documents.repartition(num_partitions), states=3, iterations=2).chain
        for num_partitions in (1, 7)
    )
    assert np.vstack(hmm) == pytest.approx(np.vstack(partitioned_hmm), rel=1e-3)
    assert [
        hmm.initial.sum(),
        *hmm.transitions.sum(axis=1),
        *hmm.emissions.sum(axis=0),
    ] == pytest.approx([1] * 7)


def test_model_trained_on_empty_input_can_score_documents(spark):
    (row,) = score(
        create_documents_df(spark, [(1, "a b")]),
        train(create_documents_df(spark, []), iterations=1),
    ).collect()
    assert tuple(row) == pytest.approx(
        (1, 3, 0, 0, -3 * math.log10(ENDING_CLASSES + 1))
    )

"""A hidden Markov language model, trained on a full corpus with Baum-Welch and scored with the exact forward algorithm.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Hidden states emit symbols: each
frequent word has its own symbol, and all other words share one symbol per suffix class. A word's probability within its
symbol is proportional to its smoothed corpus count, and each class reserves some mass for unseen words. Only the
bounded symbol table is sent to tasks; the full vocabulary remains a DataFrame that rare words are joined against.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    map_text_batches,
    pack,
    slice_batches,
    split_words,
    build_step_schedule,
    unpack,
)
from statlake.llm.expressions import WHITE_SPACE
from statlake.sources.scratch import scratch_block, stage, stage_with_metrics

SMOOTHING = 0.1
# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = b""
ENDING_BYTES, ENDING_CLASSES = 3, 2039
SYMBOL_TYPE = np.dtype("<u2")
MAX_FREQUENT_WORDS = 60_000
MIN_FREQUENT_COUNT, MAX_FREQUENT_BYTES = 5, 64
# Each time step is vectorized across all texts in a batch, so larger batches need fewer steps overall.
TRAINING_BYTES, SCORING_BYTES = 3 << 20, 8 << 20


class Vocabulary(NamedTuple):
    """Frequent ``words`` (end token first), their ``counts``, and each symbol's smoothed count (``masses``)."""

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def of(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol IDs of all tokens, including end tokens, and the per-text offsets."""
        frequent_ids = (
            pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        word_to_symbol = np.where(
            frequent_ids < 0,
            len(self.words) + _suffix_classes(words.vocabulary),
            frequent_ids,
        )
        symbols = np.insert(
            word_to_symbol.astype(SYMBOL_TYPE)[words.indices], words.bounds[1:], 0
        )
        return symbols, words.bounds + np.arange(len(words.bounds))


class HmmParameters(NamedTuple):
    """Probabilities or expected counts of initial states, transitions (row to column) and emissions by state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class LanguageModel(NamedTuple):
    symbols: Vocabulary
    chain: HmmParameters
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int


def train(
    documents: DataFrame, states: int = 8, iterations: int = 5, seed: int = 0
) -> LanguageModel:
    """Train on the full ``text`` of every row. Each iteration computes expected counts per task and sums them in Spark.

    Null text is treated as empty and duplicate rows each count. With no input rows, all symbols are equally likely.
    """
    word_counts, totals = stage_with_metrics(
        _count_words(documents), tokens=F.sum("count"), distinct=F.count("*")
    )
    symbols = _build_vocabulary(word_counts)
    chain = _initialize_parameters(symbols.masses, states, seed)
    with scratch_block(documents.sparkSession):
        encoded = map_text_batches(
            documents,
            "text",
            [],
            "symbols binary",
            lambda texts: [pack(*symbols.of(split_words(texts, WHITE_SPACE)))],
        )
        # Batch texts of similar length so that each vectorized step stays fully utilized.
        corpus = stage(encoded.sortWithinPartitions(F.length("symbols")))
        for _ in range(iterations):
            chain = _maximization_step(_expectation_step(corpus, chain), symbols.masses)
    return LanguageModel(
        symbols, chain, word_counts, totals["tokens"] or 0, totals["distinct"]
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's ``text``, returning ``n_tokens``, ``n_known`` (in-vocabulary) and two log10 probabilities.

    ``score`` is the model's likelihood, summed over all state paths. ``unigram_score`` uses only the smoothed counts.
    Null text is treated as empty, duplicate rows each produce an output row, ``doc_id`` is passed through, and other
    columns are ignored.
    """
    score_batch = partial(
        _compute_partial_scores, symbols=model.symbols, chain=model.chain
    )
    schema = "n_tokens long, n_known long, log_counts double, log_context double, rare_words array<binary>"
    partial_scores = map_text_batches(
        documents, "text", ["doc_id"], schema, score_batch, SCORING_BYTES
    )
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(model.word_counts.select("word", "count"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1)))
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + F.col("log_context")).alias("score"),
    )


def log_likelihoods(
    chain: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each sequence's log10 likelihood by summing the logs of the forward algorithm's scaling factors."""
    steps = build_step_schedule(offsets)
    log_probs = np.zeros(len(steps.sequences))
    for _, scales in _forward(chain, symbols[steps.items], steps.spans):
        log_probs[: len(scales)] += np.log10(scales)
    return log_probs[np.argsort(steps.sequences)]


def expected_counts(
    chain: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> HmmParameters:
    """Compute expected initial state, transition and emission counts. Sequences must be non-empty."""
    steps = build_step_schedule(offsets)
    symbols = symbols[steps.items].astype(np.intp)
    posterior = np.empty((len(symbols), len(chain.initial)), chain.emissions.dtype)
    for (start, stop), (filtered, _) in zip(
        steps.spans, _forward(chain, symbols, steps.spans)
    ):
        posterior[start:stop] = filtered
    # The backward pass turns filtered probabilities into smoothed posteriors, conditioned on the whole sequence.
    transition_sums = np.zeros(chain.transitions.shape)
    for (prev_start, _), (start, stop) in zip(steps.spans[-2::-1], steps.spans[::-1]):
        prev_posterior = posterior[prev_start : prev_start + stop - start]
        posterior_ratio = posterior[start:stop] / prev_posterior.dot(chain.transitions)
        transition_sums += prev_posterior.T.dot(posterior_ratio)
        prev_posterior *= posterior_ratio.dot(chain.transitions.T)
    emissions = np.stack(
        [np.bincount(symbols, probs, len(chain.emissions)) for probs in posterior.T],
        axis=1,
    )
    return HmmParameters(
        posterior[: len(offsets) - 1].sum(axis=0, dtype=float),
        transition_sums * chain.transitions,
        emissions,
    )


def _forward(
    chain: HmmParameters, symbols: np.ndarray, spans: list[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each time step's filtered state probabilities and the conditional probability of its symbol."""
    ones = np.ones_like(chain.transitions)
    predicted = chain.initial[np.newaxis]
    for start, stop in spans:
        filtered = chain.emissions.take(symbols[start:stop], axis=0)
        filtered *= predicted[: stop - start]
        scales = filtered.dot(ones)
        filtered /= scales
        yield filtered, scales[:, 0]
        predicted = filtered.dot(chain.transitions)


def _count_words(documents: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"], WHITE_SPACE)
            tokens = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
            counts = np.append(np.bincount(words.indices), batch.num_rows)
            yield pa.record_batch(
                {"word": tokens, "ending": _suffix_classes(tokens), "count": counts}
            )

    texts = documents.select(
        F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "word binary, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _suffix_classes(words: pa.Array) -> np.ndarray:
    word_bytes, offsets = unpack(words)
    padded = np.concatenate([np.zeros(ENDING_BYTES, np.uint8), word_bytes])
    suffix = np.zeros(len(words), np.int32)
    for i in range(1, ENDING_BYTES + 1):
        suffix = suffix * 256 + padded[offsets[1:] + ENDING_BYTES - i] * (
            np.diff(offsets) >= i
        )
    return suffix % ENDING_CLASSES


def _build_vocabulary(word_counts: DataFrame) -> Vocabulary:
    """Assign symbols to the most frequent words. Words with the same count are included or excluded together."""
    is_eligible = (F.col("count") >= MIN_FREQUENT_COUNT) & F.length("word").between(
        1, MAX_FREQUENT_BYTES
    )
    histogram = (
        word_counts.filter(is_eligible)
        .groupBy("count")
        .agg(F.count("*").alias("words"))
    )
    top_counts = histogram.orderBy(F.desc("count")).limit(MAX_FREQUENT_WORDS).toArrow()
    included_counts = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["words"].to_numpy()) <= MAX_FREQUENT_WORDS
    ]
    is_frequent = F.col("word") == F.lit(END_TOKEN)
    if len(included_counts):
        is_frequent |= is_eligible & (F.col("count") >= int(included_counts[-1]))
    symbol_counts = (
        word_counts.groupBy(F.when(is_frequent, F.col("word")).alias("word"), "ending")
        .agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .toArrow()
    )
    rare = symbol_counts.filter(symbol_counts["word"].is_null())
    frequent = symbol_counts.drop_null().sort_by("word")
    counts = {END_TOKEN: 0} | dict(
        zip(frequent["word"].to_pylist(), frequent["count"].to_pylist())
    )
    rare_masses = rare["count"].to_numpy() + SMOOTHING * rare["words"].to_numpy()
    masses = np.concatenate(
        [
            [*counts.values()],
            np.bincount(rare["ending"].to_numpy(), rare_masses, ENDING_CLASSES),
        ]
    )
    return Vocabulary(
        pa.array(list(counts)), np.array([*counts.values()]), masses + SMOOTHING
    )


def _initialize_parameters(masses: np.ndarray, states: int, seed: int) -> HmmParameters:
    """Initialize randomized emissions and sticky transitions so states quickly specialize by language and style."""
    emissions = masses[:, np.newaxis] * np.random.default_rng(seed).lognormal(
        sigma=0.5, size=(len(masses), states)
    )
    return HmmParameters(
        np.full(states, 1 / states),
        0.98 * np.eye(states) + 0.02 / states,
        emissions / emissions.sum(axis=0),
    )


def _expectation_step(corpus: DataFrame, chain: HmmParameters) -> HmmParameters:
    """Compute expected counts over the corpus, aggregating them as rows of one table with a column per state."""
    state_cols = [f"state{i}" for i in range(len(chain.initial))]
    chain_float32 = HmmParameters(*(param.astype(np.float32) for param in chain))
    shape = np.vstack(chain).shape

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, "symbols", TRAINING_BYTES):
            total += np.vstack(
                expected_counts(chain_float32, *unpack(batch["symbols"], SYMBOL_TYPE))
            )
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"row": rows, **dict(zip(state_cols, total[rows].T))})

    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    rows, *sums = (
        corpus.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    counts = np.zeros(shape)
    counts[rows.to_numpy()] = np.stack([column.to_numpy() for column in sums], axis=1)
    return HmmParameters(counts[0], *np.split(counts[1:], [len(state_cols)]))


def _maximization_step(counts: HmmParameters, masses: np.ndarray) -> HmmParameters:
    """Estimate probabilities from counts. Each symbol gets one pseudocount, split across states by occupancy."""

    def normalize(values: np.ndarray, axis: int) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    states_given_symbol = normalize(
        counts.emissions + normalize(counts.emissions.sum(axis=0) + SMOOTHING, 0), 1
    )
    emissions = normalize(states_given_symbol * masses[:, np.newaxis], 0)
    return HmmParameters(
        normalize(counts.initial + SMOOTHING, 0),
        normalize(counts.transitions + SMOOTHING, 1),
        emissions,
    )


def _compute_partial_scores(
    texts: pa.Array, symbols: Vocabulary, chain: HmmParameters
) -> list:
    """Compute partial scores that treat rare words as unseen, and list those words for the join with their counts."""
    words = split_words(texts, WHITE_SPACE)
    tokens, offsets = symbols.of(words)
    counts = np.concatenate([symbols.counts, np.zeros(ENDING_CLASSES)])

    def sum_per_text(symbol_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(symbol_values[tokens], offsets[:-1])

    is_rare = np.delete(tokens >= len(symbols.words), offsets[1:] - 1)
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(is_rare)[words.bounds],
        words.vocabulary.take(words.indices[is_rare]),
    )
    log_context = log_likelihoods(chain, tokens, offsets) - sum_per_text(
        np.log10(symbols.masses)
    )
    return [
        np.diff(offsets),
        sum_per_text((counts > 0).astype(int)),
        sum_per_text(np.log10(counts + SMOOTHING)),
        log_context,
        rare_words,
    ]

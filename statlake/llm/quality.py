"""Document quality rules and host-level blocking based on document failure rates.

If a host serves mostly low-quality content, all of its documents are rejected, including those that pass the rules.
Failure rates are shrunk toward a beta prior fitted across all hosts, so a few bad documents don't get a small host
blocked. Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.expressions import (
    WHITE_SPACE,
    index_range,
    filter_by_key,
    let,
    text_or_empty,
    extract_words,
)
from statlake.sources.scratch import stage

REPEAT_WINDOW = 5
SYMBOL = "[#*$%&|<>]"
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document metrics, and for a host's smoothed failure rate minus ``host_margin`` std deviations."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 60
    mean_word_lengths: tuple[int, int] = (2, 20)
    max_host_rate: float = 0.5
    host_margin: float = 2.0


class BetaPrior(NamedTuple):
    """A beta distribution of failure rates; ``strength`` is the sum of its two parameters."""

    mean: float
    strength: float


def evaluate_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics and flags for each row of ``doc_id``, ``text`` and ``host_col`` (a hostname or URL).

    ``base_failed`` flags text that is too short or too repetitive, and ``rules_failed`` flags text that fails any rule.
    ``host_rate`` is the host's smoothed failure rate. ``host_blocked`` is true if the lower bound on that rate exceeds
    both ``thresholds.max_host_rate`` and the mean rate across hosts. ``kept`` is true if the text passes all rules and
    its host is not blocked.

    Null text is treated as empty and fails. A null or blank host has a null rate and is never blocked. Duplicate rows
    are counted and returned separately, ``doc_id`` is passed through, and other columns are ignored.
    """
    rule_results = stage(_apply_rules(documents, thresholds, host_col))
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return rule_results.join(
        _evaluate_hosts(rule_results, thresholds), ["host", "salt"], "left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("rules_failed") & ~is_blocked).alias("kept"),
        "rules_failed",
        "host",
        "host_rate",
        is_blocked.alias("host_blocked"),
    )


def drop_rejected(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all columns unchanged.

    The rules are evaluated a second time as a filter, because joining their results back would shuffle all the text.
    This way, only the blocked hosts are joined.
    """
    host_results = _evaluate_hosts(
        _apply_rules(documents, thresholds, host_col), thresholds
    )
    blocked_keys = stage(
        host_results.filter("host_blocked").select(
            F.struct("host", "salt").alias("key")
        )
    )
    passing_docs = documents.filter(
        ~_evaluate_text(text_or_empty(), thresholds)["rules_failed"]
    )
    return filter_by_key(
        passing_docs,
        F.struct(*_salted_host(documents, host_col)),
        blocked_keys,
        present=False,
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``documents`` and ``failures`` by the method of moments, weighting hosts equally."""
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    # Intraclass correlation: the fraction of variance that remains after removing sampling noise.
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    )


def _apply_rules(
    documents: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    return documents.select(
        "doc_id",
        *_salted_host(documents, host_col),
        F.inline(F.array(_evaluate_text(text_or_empty(), thresholds))),
    )


def _evaluate_hosts(
    rule_results: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each host's rate and blocked flag once per observed salt, so large hosts don't skew the join back."""
    host_window = Window.partitionBy("host")
    host_counts = stage(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host", "salt")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("rules_failed").alias("failures"),
        )
        .select(
            "host",
            "salt",
            F.sum("documents").over(host_window).alias("documents"),
            F.sum("failures").over(host_window).alias("failures"),
            (F.col("salt") == F.min("salt").over(host_window)).alias("first"),
        )
    )
    prior = fit_prior(host_counts.filter("first"))
    posterior_strength = F.col("documents") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - thresholds.host_margin * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > max(thresholds.max_host_rate, prior.mean)
    return host_counts.select(
        "host", "salt", rate.alias("host_rate"), is_blocked.alias("host_blocked")
    )


def _salted_host(documents: DataFrame, host_col: str) -> list[Column]:
    raw_host = F.trim(text_or_empty(host_col))
    hostname = F.regexp_replace(
        F.lower(F.coalesce(F.try_parse_url(raw_host, F.lit("HOST")), raw_host)),
        r"^www\.",
        "",
    )
    n_salts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", text_or_empty()), F.lit(n_salts))
    return [F.nullif(hostname, F.lit("")).alias("host"), salt.alias("salt")]


def _evaluate_text(text: Column, thresholds: QualityThresholds) -> Column:
    """Return a struct of text metrics with the ``base_failed`` and ``rules_failed`` flags."""

    def add_failure_flags(metrics: Column) -> Column:
        n_words, (min_length, max_length) = (
            metrics["n_words"],
            thresholds.mean_word_lengths,
        )
        base_failed = (n_words < thresholds.min_words) | (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        other_failed = (
            (
                100 * metrics["n_symbols"]
                > thresholds.max_symbols_per_100_words * n_words
            )
            | (
                100 * metrics["n_dup_lines"]
                > thresholds.max_duplicate_line_percent * metrics["n_lines"]
            )
            | ~metrics["word_chars"].between(min_length * n_words, max_length * n_words)
        )
        return metrics.withField("base_failed", base_failed).withField(
            "rules_failed", base_failed | other_failed
        )

    return let(_text_metrics(text), add_failure_flags)


def _text_metrics(text: Column) -> Column:
    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        extract_words(text, WHITE_SPACE),
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""
    starts = index_range(F.lit(0), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        counts = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.get(dup_starts, i + 1) - start
            ),
        )
        return F.aggregate(counts, F.lit(0), lambda total, count: total + count)

    # Fast path: most texts have no duplicate n-grams, so skip the sort when all hashes are distinct.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start)))
    all_distinct = let(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
            count_covered_words,
        )
    )

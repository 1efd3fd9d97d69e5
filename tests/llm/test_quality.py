import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statlake.llm.quality import drop_rejected, fit_prior, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support import tuples

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
SPAM_TEXT = "buy now " * 20


def expected_metrics(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "\n", " \n", "#é ", "\t", "b\r\n"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 90))))
        for n in range(300)
    ]
    result_df = evaluate_quality(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert tuples(result_df.select(METRIC_COLUMNS)) == to_sorted_tuples(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )


def test_drops_rule_violations_and_keeps_clean_text(spark):
    texts = {
        1: generate_text(1, 80),
        2: generate_text(2, 9),
        3: SPAM_TEXT,
        4: generate_text(4, 80).replace(" ", " | "),
        5: "\n".join(random.Random(5).choices(generate_text(5, 20).split(), k=90)),
        6: " ".join(word * 9 for word in generate_text(6, 30).split()),
    }
    assert tuples(
        drop_rejected(create_documents_df(spark, texts.items())).select("doc_id")
    ) == [(1,)]


def test_blocks_only_hosts_with_significantly_high_failure_rate(spark):
    counts_by_host = {
        "https://WWW.spam.test/a": (30, 2),
        "spam.test": (25, 3),
        "unlucky.test": (2, 1),
    }
    counts_by_host |= {None: (50, 1), " ": (9, 1)}
    counts_by_host |= {f"host{i}.test": (i % 4, 20) for i in range(12)}
    rows = [
        (text, host)
        for host, (n_spam, n_clean) in counts_by_host.items()
        for text in [SPAM_TEXT] * n_spam + [generate_text(0, 30)] * n_clean
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    results_by_host = {
        row.host: row for row in result_df.filter(~F.col("rules_failed")).collect()
    }
    assert [host for host, row in results_by_host.items() if not row.kept] == [
        "spam.test"
    ]
    assert (
        0.2
        < results_by_host["unlucky.test"].host_rate
        < 2 / 3
        < results_by_host["spam.test"].host_rate
        < 55 / 60
    )
    assert results_by_host[None].host_rate is None


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(1)
    doc_counts = [rng.randint(1, 60) for _ in range(6000)]
    host_stats = [
        (doc_count, rng.binomialvariate(doc_count, rng.betavariate(2, 8)))
        for doc_count in doc_counts
    ]
    prior = fit_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_filters_rows_with_duplicate_ids_independently_and_preserves_columns(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (1, SPAM_TEXT),
        (None, generate_text(2, 30), None),
        (None, None, None),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    filtered_df = drop_rejected(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert tuples(filtered_df) == tuples(
        documents_df.filter(F.col("text") != SPAM_TEXT)
    )

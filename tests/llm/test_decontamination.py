import random
from collections import defaultdict

import pytest

from statlake.llm.decontamination import (
    CHUNK_WORDS,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    split_normalized_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import tuples

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = generate_text(100, 25)
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, f"{generate_text(101, 5)} {PASSAGE}"),
    (2, "Two Words"),
    (3, "ΟΔΟΣ"),
    (4, generate_text(102, 3 * CHUNK_WORDS)),
    (5, "la " * 10),
    (6, "..."),
    (7, None),
    (None, "no name"),
]


def expected_contamination(text):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    words, matched_positions, matched_item_ids = (
        split_normalized_words(text),
        set(),
        set(),
    )
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize("max_broadcast", [1 << 20, 0])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, max_broadcast
):
    rng = random.Random(0)
    long_item = generate_text(102, 3 * CHUNK_WORDS).split()
    rows = EDGE_CASE_ROWS + [
        (20, "two, WORDS! no-name two"),
        (21, "οδος"),
        (22, PASSAGE.upper()),
        (22, PASSAGE[:40]),
    ]
    for doc_id in range(100, 160):
        start = rng.randrange(len(long_item))
        excerpt = " ".join(long_item[start : start + rng.randint(8, 40)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, CHUNK_WORDS + 130 - doc_id)} {excerpt}, {generate_text(0, doc_id % 3)}",
            )
        )
    input_dfs = map(
        with_clashing_columns,
        (
            create_documents_df(spark, rows),
            spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        ),
    )
    result = find_contamination(*input_dfs, max_broadcast=max_broadcast)
    assert tuples(result.drop("spans")) == to_sorted_tuples(
        (doc_id, *expected_contamination(text)) for doc_id, text in rows
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, f"(Before.) {PASSAGE}! Between, two words; after.")]
    rows += [(1, "Clean, this."), (None, "two words"), (3, None)]
    documents = with_clashing_columns(create_documents_df(spark, rows))
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    filtered_df = drop_contaminated(documents, benchmark)
    redacted_df = cut_contaminated_spans(documents, benchmark)
    assert filtered_df.columns == redacted_df.columns == documents.columns
    assert tuples(filtered_df.select("doc_id", "text")) == [
        (1, "Clean, this."),
        (3, None),
    ]
    assert tuples(redacted_df.select("doc_id", "text")) == [
        (None, ""),
        (1, "(Before.) Between, after."),
        (1, "Clean, this."),
        (3, None),
    ]


def test_empty_benchmark_yields_no_matches(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, PASSAGE)]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert tuples(result) == [(1, 25, 0, [], [])]

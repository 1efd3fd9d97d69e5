import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from statlake.llm import jaccard_join
from statlake.llm.jaccard_join import (
    MAX_MATCHES,
    choose_min_matches,
    drop_near_duplicates,
    similarity_classes,
)
from statlake.llm.queries import jaccard_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support import tuples


def brute_force_clusters(rows, width, similarity):
    shingle_sets = []
    for words in (split_on_whitespace(ascii_lower(text)) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    threshold = Fraction(str(similarity))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and b and min(len(a), len(b)) >= 0.99 * similarity * max(len(a), len(b)):
            if (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return to_sorted_tuples(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


def generate_near_duplicates():
    """Generate texts derived from one another by small edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(0), []
    for seed, (num_words, num_variants) in enumerate(
        [(150, 150), (60, 60), (25, 40), (6, 30), (3, 10), (400, 12)]
    ):
        variants = [
            generate_text(0, num_words // 5).split()
            + generate_text(seed + 50, num_words).split()
        ]
        while len(variants) < num_variants:
            variant = list(rng.choice(variants))
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 2)] = rng.choices(
                "xyX", k=rng.randint(0, 2)
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "similarity", "chunk_weight"),
    [(4, 0.85, 200_000), (5, 0.8, 4000), (1, 0.5, 9000)],
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, width, similarity, chunk_weight
):
    rows = EDGE_CASE_ROWS + generate_near_duplicates()
    result = similarity_classes(
        with_clashing_columns(create_documents_df(spark, rows)),
        width,
        similarity,
        chunk_weight,
    )
    assert tuples(result) == brute_force_clusters(rows, width, similarity)


def test_sample_clusters_match_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    assert tuples(jaccard_components(spark, sample.folder)) == brute_force_clusters(
        rows, 4, 0.85
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [(100 - start, " ".join(words[start : start + 9])) for start in range(60)]
    result = similarity_classes(
        create_documents_df(spark, [*chain, (1, " ".join(words[61:70]))]),
        width=1,
        similarity=0.8,
    )
    assert tuples(result.groupBy("component_id").count()) == [(1, 1), (41, 60)]


def test_prefixes_grow_while_additional_posting_lists_are_cheap():
    rare_then_frequent = np.array([0] * 10 + [50] * 14 + [10**6] * 76)
    assert choose_min_matches(rare_then_frequent, overlap=80) == 4
    assert choose_min_matches(np.full(100, 50), overlap=80) == MAX_MATCHES
    assert choose_min_matches(np.array([7]), overlap=1) == 1


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (3, f"{text} more"),
        (3, other_text),
        (8, None),
        (9, ""),
        (None, generate_text(3, 50)),
    ]
    duplicates = [
        (5, text),
        (5, text),
        (None, text.upper()),
        (3, other_text),
        *((n, text) for n in range(100, 3000)),
    ]
    documents = with_clashing_columns(create_documents_df(spark, expected + duplicates))
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert tuples(result.select("doc_id", "text")) == to_sorted_tuples(expected)


def test_skipping_resolved_tiles_preserves_connectivity(spark):
    rows = generate_near_duplicates()
    expected_ids = sorted(
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_clusters(rows, 5, 0.8)
        }
    )
    assert (
        tuples(
            drop_near_duplicates(
                create_documents_df(spark, rows), chunk_weight=1000
            ).select("doc_id")
        )
        == expected_ids
    )


@pytest.fixture
def shipped(monkeypatch):
    """Capture the number of shingle sets sent to the comparison tiles in each pass."""
    counts, original_judge = [], jaccard_join._judge

    def judge_spy(tiles, *args, **kwargs):
        counts.append(tiles.count())
        return original_judge(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_judge", judge_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, shipped):
    documents = create_documents_df(
        spark, [(doc_id, f"{generate_text(0, 100)} {doc_id}") for doc_id in range(2000)]
    )
    assert tuples(
        drop_near_duplicates(documents, chunk_weight=10_000).select("doc_id")
    ) == [(0,)]
    assert sum(shipped) <= 3 * 2000


def test_counts_edges_of_near_duplicates_and_outliers_without_all_pairs_comparison(
    spark, shipped
):
    rng, rows = random.Random(1), []
    for doc_id, num_edits in enumerate([1] * 500 + [2] * 100 + [4, 5, 6, 7] * 3):
        words = generate_text(0, 300).split()
        for position in rng.sample(range(300), num_edits):
            words[position] = rng.choice("xyz")
        rows.append((doc_id, " ".join(words)))
    rows += [(1000 + doc_id, text) for doc_id, text in rows[::50]]
    result = similarity_classes(
        create_documents_df(spark, rows), 4, 0.85, chunk_weight=10_000
    )
    assert tuples(result) == brute_force_clusters(rows, 4, 0.85)
    assert sum(shipped) <= 8 * len(rows)


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_duplicates])
def test_non_duplicates_sharing_a_long_passage_avoid_all_pairs_comparison(
    spark, shipped, operator
):
    rows = [
        (doc_id, f"{generate_text(0, 104)} {generate_text(doc_id + 1, 18)}")
        for doc_id in range(1500)
    ]
    result = operator(create_documents_df(spark, rows), chunk_weight=10_000)
    assert result.count() == 1500
    assert "n_links" not in result.columns or result.filter("n_links > 0").isEmpty()
    assert sum(shipped) <= 3 * 1500


def test_standalone_passage_connects_all_texts_that_extend_it(spark):
    rows = [
        (doc_id, f"{generate_text(0, 104)} {generate_text(doc_id + 1, 18)}")
        for doc_id in range(200)
    ] + [(200, generate_text(0, 104))]
    result = similarity_classes(create_documents_df(spark, rows), chunk_weight=5000)
    assert tuples(result) == brute_force_clusters(rows, 5, 0.8)
    assert tuples(result.select("component_id").distinct()) == [(0,)]

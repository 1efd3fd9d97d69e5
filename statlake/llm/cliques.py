"""Verify all pairs in a large group of similar shingle sets at once, by comparing each set with the group's consensus.

Two sets that contain ``a`` and ``b`` of the ``p`` consensus shingles share at least ``a + b - p``. They reach Jaccard
similarity ``t`` if their intersection is at least ``t / (1 + t)`` of their summed sizes. Both sides of the inequality
are sums with one term per set, so the sets that satisfy their own half of it form a clique.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.expressions import index_range, let
from statlake.sources.scratch import stage

SHINGLE_BYTES = 8


def consensus_cliques(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, ``neighbour`` and ``n_links`` for the sets in each ``group`` that provably form a clique.

    Each set is a ``node`` in one group. It represents ``copies`` rows and has ``n_shingles`` shingles, of which those
    that may also occur in other sets are packed in ``shared``. ``neighbour`` is the clique's minimum node, and
    ``n_links`` counts the rows represented by its other sets.
    """
    sets_df = sets_df.withColumn("shingles", let(F.col("shared"), _unpack_shingles))
    overlap = F.size(F.array_intersect("shingles", "consensus")).cast("long")
    ratio = threshold / (1 + threshold)
    is_close = (2 * overlap - F.size("consensus")) * ratio.denominator >= 2 * F.col(
        "n_shingles"
    ) * ratio.numerator
    flagged_df = stage(
        sets_df.join(_consensus_shingles(sets_df), "group").select(
            "group", "node", "copies", is_close.alias("close")
        )
    )
    members = flagged_df.filter("close")
    cliques = stage(
        members.groupBy("group").agg(
            F.min("node").alias("neighbour"), F.sum("copies").alias("rows")
        )
    )
    return members.join(cliques, "group").select(
        "node", "neighbour", (F.col("rows") - F.col("copies")).alias("n_links")
    )


def _consensus_shingles(sets_df: DataFrame) -> DataFrame:
    """Collect the shingles found in a majority of each group's sets. Their count is under twice the mean set size."""
    group_sizes = stage(sets_df.groupBy("group").agg(F.count("*").alias("sets")))
    shingle_counts = (
        sets_df.select("group", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(group_sizes, "group").filter(
        2 * F.col("count") > F.col("sets")
    )
    return stage(
        majority_shingles.groupBy("group").agg(
            F.collect_list("shingle").alias("consensus")
        )
    )


def _unpack_shingles(packed: Column) -> Column:
    """Unpack shingles into integer hashes, since Spark intersects arrays of binary values by pairwise comparison."""
    starts = index_range(F.lit(1), F.length(packed) + 1, SHINGLE_BYTES)
    return F.transform(
        starts, lambda start: F.xxhash64(F.substring(packed, start, SHINGLE_BYTES))
    )

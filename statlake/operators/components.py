"""Connected components of undirected graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.sources.scratch import stage, stage_with_count


def link_by_shared_token(
    item_tokens_df: DataFrame, item_col: str, token_col: str
) -> DataFrame:
    """Build ``(node, neighbour)`` edges connecting all items that share a token.

    Each item is linked only to the token's minimum item, so a token shared by n items yields n edges rather than n^2.
    The minimums are staged because Spark can't split a skewed key in a join directly on an aggregate.
    """
    shared_tokens_df = (
        item_tokens_df.groupBy(token_col)
        .agg(F.min(item_col).alias("neighbour"), F.max(item_col).alias("_greatest"))
        .filter(F.col("neighbour") != F.col("_greatest"))
    )
    return item_tokens_df.join(stage(shared_tokens_df), token_col).select(
        F.col(item_col).alias("node"), "neighbour"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge to another node. A component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    iteration maps every node to the lowest-hashing node among itself and its neighbours, shrinking the graph by a
    constant factor. A chain of n nodes takes about log n iterations, and no task ever holds a node's adjacency list.
    """
    mappings = []
    edges_df, num_edges = stage_with_count(_canonicalize_edges(edges_df))
    while num_edges:
        mapping_df = stage(_min_neighbours(edges_df, seed=len(mappings)))
        mappings.append(mapping_df)
        edges_df, num_edges = stage_with_count(
            _canonicalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "node", mapping_df),
                    "neighbour",
                    mapping_df,
                )
            )
        )
    components_df = (
        mappings.pop()
        if mappings
        else edges_df.withColumnRenamed("neighbour", "component")
    )
    for mapping_df in reversed(mappings):
        components_df = _relabel_nodes(mapping_df, "component", components_df)
    return stage(components_df) if mappings else components_df


def update_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Incrementally add edges to a :func:`connected_components` result, contracting only edges between components."""
    merges_df = connected_components(
        _relabel_nodes(
            _relabel_nodes(edges_df, "node", components_df), "neighbour", components_df
        )
    )
    return stage(
        _relabel_nodes(components_df, "component", merges_df)
        .union(merges_df)
        .distinct()
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loop_edges_df = edges_df.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges_df.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    ).distinct()


def _min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    endpoints_df = edges_df.select(
        F.least(build_sort_key("node"), build_sort_key("neighbour")).alias("lower"),
        F.explode(F.array("node", "neighbour")).alias("node"),
    )
    return endpoints_df.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component id, leaving unmatched nodes unchanged."""
    labels_df = components_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_name")
    )
    return (
        df.join(labels_df, node_col, "left")
        .withColumn(node_col, F.coalesce("_name", node_col))
        .select(*df.columns)
    )

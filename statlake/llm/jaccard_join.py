"""Exact Jaccard self-join on word shingles using adaptive prefix filtering, with connected-component clustering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Extending both
prefixes by ``k`` guarantees ``k`` more matches (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Each set
uses the extension that minimizes its estimated filtering and verification cost.

Sets are blocked into cells: all sets with a given shingle in their minimal prefix go to the cell keyed by their lowest
node ID. A pair is verified only in the cell of its rarest common shingle, and large cells are split into tiles. Tasks
never emit the pairs, only each set's link count and one edge that preserves connectivity.

Most members of a large cell are marked ``settled`` before tiling and are not compared with each other. These are near
duplicates whose links are verified in bulk, sets with too little overlap to link in that cell, or, when only clusters
are needed, sets that are already connected.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.batches import lengths_to_offsets, concat_ranges, unpack
from statlake.llm.cliques import consensus_cliques
from statlake.llm.expressions import (
    index_range,
    filter_by_key,
    temp_column_name,
    text_or_empty,
)
from statlake.llm.shingles import map_counted_sets
from statlake.operators.components import connected_components, update_components
from statlake.sources.scratch import stage, stage_with_count, stage_with_metrics

SHINGLE_WORDS, SIMILARITY = 5, 0.8
MAX_MATCHES = 16
# A tile holds at most two chunks of a cell, each about CHUNK_WEIGHT. A set weighs its shingle count plus SET_WEIGHT.
CHUNK_WEIGHT, SET_WEIGHT = 200_000, 200
_LINKS_SCHEMA = "node long, neighbour long, n_links long"
# Sentinel class for members that cannot link to each other within a cell. Never collides with a node ID.
_DISTANT = -1


def similarity_classes(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Cluster rows by ``text``, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are the distinct runs of ``width`` words, compared
    by 64-bit hash; a shorter text forms a single shingle. Two rows are linked if the Jaccard similarity of their
    shingle sets is at least ``similarity``. ``component_id`` is the smallest ``doc_id`` in the row's connected
    component, including its own, and ``n_links`` counts its links to other rows.

    Texts that are null or have no words are never linked. Duplicate rows count as copies and each produce an output
    row. A null ``doc_id`` can connect other rows but is ignored when choosing the component ID. Other columns are
    ignored. Exact duplicates cost no more than a single text. In a large group of near duplicates, only those far from
    the consensus are compared with all others.
    """
    clusters = _cluster_documents(
        documents, width, similarity, chunk_weight, all_links=True
    )
    return clusters.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`similarity_classes` cluster, preserving all columns.

    Ties are broken by text hash. Among rows with the same ``doc_id`` and text, an arbitrary one is kept. Links are not
    counted, so the cost of a large group of near duplicates is linear in its size.
    """
    clusters = _cluster_documents(
        documents, width, similarity, chunk_weight, all_links=False
    )
    leaders = (
        clusters.filter(F.col("rank") == F.col("leader")).select("rank").distinct()
    )
    key_col = temp_column_name("key")
    row_number_col = temp_column_name("copy")
    deduplicated = (
        documents.withColumn(key_col, _rank(F.col("doc_id"), _digest()))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
    )
    return filter_by_key(deduplicated, F.col(key_col), leaders, present=True).drop(
        key_col, row_number_col
    )


def choose_min_matches(posting_lengths: np.ndarray, overlap: int) -> int:
    """Choose the number of required prefix matches that minimizes a set's estimated cost.

    ``posting_lengths`` holds the number of other sets containing each shingle. Requiring ``m`` matches scans ``m - 1``
    more posting lists. Each candidate accounts for ``m`` scanned entries, which bounds the candidate count, and
    verifying a candidate costs the set's size.
    """
    size = len(posting_lengths)
    match_counts = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    entries_scanned = np.cumsum(posting_lengths, dtype=float)[
        size - overlap + match_counts - 1
    ]
    return int(
        match_counts[
            np.argmin(entries_scanned + size * (entries_scanned // match_counts))
        ]
    )


def _cluster_documents(
    documents: DataFrame,
    width: int,
    similarity: float,
    chunk_weight: int,
    all_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    doc_digests, metrics = stage_with_metrics(
        documents.select(
            "doc_id",
            _digest().alias("digest"),
            F.octet_length(text_or_empty()).alias("bytes"),
        ),
        bytes=F.sum("bytes"),
    )
    sets = _build_ordered_sets(documents, width, threshold, metrics["bytes"] or 0)
    duplicate_counts = doc_digests.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(_rank(F.col("doc_id"), F.col("digest"))).alias("first"),
    )
    sets = stage(
        sets.join(duplicate_counts, "digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    find_links = _count_links if all_links else _connect
    links, components = find_links(
        sets.filter(F.col("shared").isNotNull()), threshold, chunk_weight
    )
    linked_nodes = stage(
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
        .join(sets.select("node", "digest", "first"), "node")
    )
    leaders = stage(
        linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    text_clusters = stage(
        sets.select("digest", "n_shingles", "copies", "first").join(
            linked_nodes.join(leaders, "component").select(
                "digest", "leader", "n_links"
            ),
            "digest",
            "left",
        )
    )
    rank = _rank(F.col("doc_id"), F.col("digest"))
    has_words = F.col("n_shingles") > 0
    return doc_digests.join(text_clusters, "digest").select(
        "doc_id",
        "n_shingles",
        rank.alias("rank"),
        F.when(has_words, F.coalesce("leader", "first"))
        .otherwise(rank)
        .alias("leader"),
        F.when(has_words, F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _rank(doc_id: Column, digest: Column) -> Column:
    """Build a sort key that orders by ``doc_id``, nulls last, and breaks ties by text digest."""
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _ceil_fraction(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return ``ceil(sizes * fraction)`` using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def _min_overlap(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum overlap needed to match a set of equal or greater size."""
    return _ceil_fraction(sizes, 2 * threshold / (1 + threshold))


def _build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction, text_bytes: int
) -> DataFrame:
    """Return one row per distinct text, listing its ``shared`` shingles rarest first if there are enough for a link.

    ``prefix`` holds the shared shingles in the minimal prefix. The smaller set of a linked pair must have a match
    within the first ``lead`` of them.
    """

    def build_row(text: bytes, shingles: np.ndarray, counts: np.ndarray) -> tuple:
        digest = hashlib.sha256(text).digest()[:16]
        size = len(shingles)
        overlap = _ceil_fraction(size, threshold)
        n_shared = np.count_nonzero(counts > 1)
        if not 0 < overlap <= n_shared:
            return digest, size, None, None, None, None
        order = np.argsort(counts, kind="stable")
        shared = shingles[order[size - n_shared :]].view(np.int64)
        prefix = shared[: n_shared - overlap + 1]
        lead_length = n_shared - _min_overlap(size, threshold) + 1
        return (
            digest,
            size,
            shared.tobytes(),
            prefix,
            lead_length,
            choose_min_matches(counts[order] - 1, overlap),
        )

    schema = "digest binary, n_shingles long, shared binary, prefix array<long>, lead int, matches int"
    return map_counted_sets(documents, width, text_bytes, schema, build_row)


def _count_links(
    sets: DataFrame, threshold: Fraction, chunk_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return partial ``n_links`` counts and the ``component`` for each linked ``node``.

    Sets close to a large cell's consensus form a clique, whose links are counted without enumerating pairs. A set in
    several large cells is tested against the largest. Tiles then find the links that are not within a clique.
    """
    members = _cell_members(sets)
    large_cells, n_large = _large_cells(members, chunk_weight)
    if n_large:
        hot_members = members.join(large_cells, "cell")
        groups = stage(
            hot_members.groupBy("node").agg(
                F.max(F.struct("open_chunks", "cell"))["cell"].alias("group")
            )
        )
        clique_links = stage(consensus_cliques(sets.join(groups, "node"), threshold))
        cliques = clique_links.select("node", F.col("neighbour").alias("component"))
        hot_members = _mark_settled(hot_members.select(members.columns), cliques)
        members = members.join(large_cells, "cell", "left_anti").unionByName(
            hot_members
        )
        tiles = _build_tiles(
            members.join(cliques, "node", "left"),
            stage(_chunk_counts(hot_members, chunk_weight)),
            sets,
        )
        links = _judge(tiles, threshold, known=F.coalesce("component", "node")).union(
            clique_links
        )
    else:
        links = _judge(
            _build_tiles(members, large_cells, sets), threshold, known=F.col("node")
        )
    return links, connected_components(links.select("node", "neighbour"))


def _connect(
    sets: DataFrame, threshold: Fraction, chunk_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Find the same components as :func:`_count_links` without computing every link.

    The first pass compares a large cell's chunks only with themselves and adjacent chunks. This connects most of the
    cell into one component, so only the sets outside it need comparing with all others in the second pass.
    """
    members = _cell_members(sets)
    large_cells, n_large = _large_cells(members, chunk_weight)
    links = _judge(
        _build_tiles(members, large_cells, sets, neighbours_only=True),
        threshold,
        known=F.col("node"),
    )
    components = connected_components(links.select("node", "neighbour"))
    if not n_large:
        return links, components
    members = _mark_settled(members.join(large_cells, "cell", "left_semi"), components)
    extra_links = _judge(
        _build_tiles(members, stage(_chunk_counts(members, chunk_weight)), sets),
        threshold,
        known=F.col("node"),
    )
    return links.union(extra_links), update_components(
        components, extra_links.select("node", "neighbour")
    )


def _judge(tiles: DataFrame, threshold: Fraction, known: Column) -> DataFrame:
    """Find the links in each tile, skipping pairs with the same ``known`` value."""
    grouped_tiles = tiles.withColumn("known", known).groupBy("cell", "low", "high")
    return stage(
        grouped_tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold), _LINKS_SCHEMA
        )
    )


def _cell_members(sets: DataFrame) -> DataFrame:
    """Return one row per ``cell`` and ``node``, with the prefix positions (``places``) that map the node to the cell.

    A member is ``distant`` if none of those positions is below ``lead``. It cannot be the smaller set of a pair linked
    in that cell, so a shingle outside every set's first ``lead`` positions needs no cell.

    As elsewhere, the aggregate is staged before being joined back so that Spark can split skewed join keys.
    """
    postings = sets.select(
        "node", "n_shingles", "lead", F.posexplode("prefix").alias("place", "shingle")
    )
    in_lead = F.bool_or(F.col("place") < F.col("lead"))
    cells = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), (in_lead & (F.count("*") > 1)).alias("useful")
    )
    members = stage(
        postings.join(stage(cells.filter("useful").drop("useful")), "shingle")
        .groupBy("cell", "node", (F.col("n_shingles") + SET_WEIGHT).alias("weight"))
        .agg(F.collect_list("place").alias("places"), (~in_lead).alias("distant"))
    )
    return members.withColumn("settled", F.lit(False))


def _large_cells(members: DataFrame, chunk_weight: int) -> tuple[DataFrame, int]:
    return stage_with_count(
        _chunk_counts(members, chunk_weight).filter(F.col("open_chunks") > 1)
    )


def _mark_settled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Mark each cell's largest component as ``settled``, or its ``distant`` members if they outnumber it."""
    classes = F.array_compact(F.array("component", F.when(F.col("distant"), _DISTANT)))
    labeled = stage(
        members.join(components, "node", "left").withColumn("classes", classes)
    )
    class_sizes = (
        labeled.select("cell", F.explode("classes").alias("class"))
        .groupBy("cell", "class")
        .count()
    )
    largest = stage(
        class_sizes.groupBy("cell").agg(F.max_by("class", "count").alias("largest"))
    )
    is_settled = F.coalesce(F.array_contains("classes", F.col("largest")), F.lit(False))
    return stage(
        labeled.join(largest, "cell", "left")
        .withColumn("settled", is_settled)
        .select(members.columns)
    )


def _chunk_counts(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Compute the number of chunks for each cell's open (unsettled) and settled members."""

    def count_chunks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.col("weight") * condition.cast("int")) / chunk_weight),
            F.count_if(condition),
        )

    is_settled = F.col("settled")
    return members.groupBy("cell").agg(
        count_chunks(~is_settled).alias("open_chunks"),
        count_chunks(is_settled).alias("settled_chunks"),
    )


def _build_tiles(
    members: DataFrame,
    chunk_counts: DataFrame,
    sets: DataFrame,
    neighbours_only: bool = False,
) -> DataFrame:
    """Replicate each member's set for every chunk it is compared with. Open chunks are numbered before settled ones."""
    is_settled = F.col("settled")
    salt = F.xxhash64("node")
    chunk = F.col("chunk")
    n_open = F.coalesce("open_chunks", F.lit(1))
    n_settled = F.coalesce("settled_chunks", F.lit(0))
    start = F.lit(0)
    stop = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    if neighbours_only:
        start = F.greatest(start, chunk - 1)
        stop = F.least(stop, chunk + 2)
    return (
        members.join(chunk_counts, "cell", "left")
        .join(sets.select("node", "n_shingles", "copies", "matches", "shared"), "node")
        .withColumn(
            "chunk",
            F.when(is_settled, n_open + F.pmod(salt, n_settled)).otherwise(
                F.pmod(salt, n_open)
            ),
        )
        .withColumn("other", F.explode(index_range(start, stop)))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Probe each set in a tile against the smaller sets. Each linked set gets a ``neighbour`` in its component."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, min_matches, chunk, known = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "matches", "chunk", "known")
    )
    positions = tile["places"].to_numpy()
    within_chunk = tile["low"][0] == tile["high"][0]
    index = _PrefixIndex(*unpack(tile["shared"], np.int64), sizes, threshold)
    components = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for probe in range(1, len(nodes)):
        candidates = index.candidates(probe, min_matches[probe], positions[probe])
        should_verify = (within_chunk | (chunk[candidates] != chunk[probe])) & (
            known[candidates] != known[probe]
        )
        matched = index.verified(probe, candidates[should_verify])
        if len(matched):
            n_links[matched] += copies[probe]
            n_links[probe] += copies[matched].sum()
            merged_ids = np.unique(components[np.append(matched, probe)])
            components[np.isin(components, merged_ids)] = merged_ids[0]
    return pa.table(
        {"node": nodes, "neighbour": components, "n_links": n_links}
    ).filter(n_links > 0)


class _PrefixIndex:
    """Inverted index over the prefixes of sets sorted by size.

    Each entry stores the smallest required match count ``m`` whose prefix includes it.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        encoded = pa.array(shingles).dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._bounds = offsets
        self._lengths = np.diff(offsets)
        self._sizes = sizes
        self._threshold = threshold
        self._overlaps = _ceil_fraction(sizes, threshold)
        set_ids = np.repeat(np.arange(len(sizes)), self._lengths)
        # The smaller set of a pair must share more of its shingles, so its indexed prefix can be shorter.
        base_levels = _min_overlap(sizes, threshold) - offsets[1:] + 1
        levels = base_levels[set_ids] + np.arange(len(set_ids))
        entries = np.flatnonzero(levels <= MAX_MATCHES)
        entries = entries[np.argsort(self._shingles[entries], kind="stable")]
        self._owners = set_ids[entries]
        self._levels = levels[entries]
        self._list_lengths = np.bincount(
            self._shingles[entries], minlength=len(self._marks)
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def candidates(
        self, probe: int, min_matches: int, cell_positions: np.ndarray
    ) -> np.ndarray:
        """Return earlier sets with at least ``min_matches`` prefix matches, the first at one of ``cell_positions``."""
        overlap = self._overlaps[probe]
        prefix = self._shingles[
            self._bounds[probe] : self._bounds[probe + 1] - overlap + min_matches
        ]
        lengths = self._list_lengths[prefix]
        entries = concat_ranges(self._list_starts[prefix], lengths)
        is_eligible = (self._owners[entries] < probe) & (
            self._levels[entries] <= min_matches
        )
        set_ids = self._owners[entries[is_eligible]]
        first_positions = np.full(probe, len(prefix))
        np.minimum.at(
            first_positions,
            set_ids,
            np.repeat(np.arange(len(prefix)), lengths)[is_eligible],
        )
        in_cell = np.zeros(len(prefix) + 1, bool)
        in_cell[cell_positions] = True
        has_min_matches = np.bincount(set_ids, minlength=probe) >= min_matches
        return np.flatnonzero(
            has_min_matches
            & in_cell[first_positions]
            & (self._sizes[:probe] >= overlap)
        )

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        if not len(candidates):
            return candidates
        probe_set = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self._lengths[candidates]
        self._marks[probe_set] = True
        in_probe = self._marks[
            self._shingles[concat_ranges(self._bounds[candidates], lengths)]
        ]
        self._marks[probe_set] = False
        intersection_sizes = np.add.reduceat(
            in_probe, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[probe] + self._sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes >= _ceil_fraction(union_sizes, self._threshold)
        ]

"""Build shingle sets and corpus frequencies, used to order shingles from rarest to most frequent.

Nearly all shingles occur only once, so one row per shingle would be far larger than the input. Instead, distinct texts
are hash-partitioned into blocks. Each block shuffles its packed shingle counts to hash buckets, and each bucket returns
totals for repeated shingles only. A frequent shingle therefore costs one entry per block.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statlake.llm.batches import (
    lengths_to_offsets,
    pack,
    release_memory,
    split_words,
    unpack,
)
from statlake.llm.expressions import WHITE_SPACE, text_or_empty

BLOCK_BYTES = 4 << 20
_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    release_memory()
    words = split_words(texts, WHITE_SPACE)
    word_hashes = words.hashes()
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 32

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return np.array(
                [xxhash.xxh3_64_intdigest(word_hashes[start:stop])] * (stop > start),
                np.uint64,
            )
        sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
        return sorted_hashes[_run_starts(sorted_hashes)]

    return [
        get_distinct_shingles(start, stop)
        for start, stop in pairwise(words.bounds.tolist())
    ]


def map_counted_sets(
    documents_df: DataFrame,
    width: int,
    total_text_bytes: int,
    schema: str,
    row_func: Callable[[bytes, np.ndarray, np.ndarray], tuple],
) -> DataFrame:
    """Map each distinct ``text`` to one row with ``row_func(text_bytes, shingles, frequencies)``.

    A shingle's frequency is the number of distinct texts containing it. ``total_text_bytes`` is the combined size of
    all texts. Shingles are identified by their bucket plus a 32-bit key, so hash collisions overcount about one
    frequency in several thousand, consistently across texts. Frequencies are never undercounted.
    """
    num_blocks = max(
        documents_df.sparkSession.sparkContext.defaultParallelism,
        -(-total_text_bytes // BLOCK_BYTES),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Deduplicate before the shuffle, so block size doesn't depend on how often a text is repeated.
    texts_df = (
        documents_df.groupBy(
            F.pmod(F.xxhash64(text_or_empty()), F.lit(num_blocks))
            .cast("int")
            .alias("block")
        )
        .agg(F.collect_set(text_or_empty()).alias("texts"))
        .select("block", F.explode_outer("texts").alias("text"))
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(
            block["block"][0].as_py(),
            np.concatenate(shingle_sets(block["text"], width)),
            num_blocks,
        )

    def map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], width)
        text_bytes = block["text"].cast(pa.large_binary()).to_numpy()
        return pa.table(
            list(
                zip(
                    *map(
                        row_func,
                        text_bytes,
                        sets,
                        _lookup_frequencies(sets, totals, num_blocks),
                    )
                )
            ),
            schema=arrow_schema,
        )

    block_counts_df = texts_df.groupBy("block").applyInArrow(
        count_shingles, _COUNTS_SCHEMA
    )
    totals_df = block_counts_df.groupBy("bucket").applyInArrow(
        _sum_duplicate_counts, _COUNTS_SCHEMA
    )
    return (
        texts_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def _bucketed_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return keys with the bucket id in the high 32 bits and the key within that bucket in the low 32 bits."""
    return shingles % np.uint64(num_buckets << 32)


def _count_block_shingles(
    block_id: int, shingles: np.ndarray, num_buckets: int
) -> pa.Table:
    """Return a block's sorted shingle keys and their counts, packed into one row per bucket."""
    sorted_keys = np.sort(_bucketed_keys(shingles, num_buckets))
    starts = _run_starts(sorted_keys)
    keys = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys))
    offsets = np.append(_run_starts(keys >> 32), len(keys))
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "bucket": (keys[offsets[:-1]] >> 32).astype(np.int32),
            "keys": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _sum_duplicate_counts(block_counts: pa.Table) -> pa.Table:
    """Replace a bucket's per-block counts with corpus totals, dropping keys that occur only once."""
    (keys, offsets), (counts, _) = unpack(block_counts["keys"], np.uint32), unpack(
        block_counts["counts"], np.uint32
    )
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(group_ids, counts), np.iinfo(np.uint32).max).astype(
        np.uint32
    )[group_ids]
    is_duplicate = totals > 1
    offsets = lengths_to_offsets(is_duplicate)[offsets]
    packed_columns = {
        "keys": pack(keys[is_duplicate], offsets),
        "counts": pack(totals[is_duplicate], offsets),
    }
    return pa.table(
        {
            "block": block_counts["block"],
            "bucket": block_counts["bucket"],
            **packed_columns,
        }
    ).filter(np.diff(offsets) > 0)


def _lookup_frequencies(
    sets: list[np.ndarray], totals: pa.Table, num_buckets: int
) -> Iterator[np.ndarray]:
    (keys, offsets), (counts, _) = unpack(totals["keys"], np.uint32), unpack(
        totals["counts"], np.uint32
    )
    lookup_keys = (
        np.repeat(totals["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        | keys
    )
    indices = pc.index_in(
        _bucketed_keys(np.concatenate(sets), num_buckets), pa.array(lookup_keys)
    ).fill_null(len(lookup_keys))
    frequencies = np.append(counts, 1)[indices.to_numpy()]
    return (
        frequencies[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets([len(shingles) for shingles in sets])
        )
    )

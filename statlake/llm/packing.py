"""Build training sequences that need no padding and never cross document boundaries.

Implements dataset decomposition (Pouransari et al., 2024): each document is split according to the binary decomposition
of its length, sequences are bucketed by length, and batches with a fixed token count are drawn from each bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.expressions import index_range, let
from statlake.llm.tokens import ID_TYPE, tokenize
from statlake.operators.ordering import compute_block_offsets
from statlake.sources.scratch import stage, stage_partitioned


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    batch_tokens: int = 1 << 19,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents, returning one row per sequence of ``length`` tokens at ``start`` in ``doc_id``.

    ``ids`` holds the token IDs as little-endian 32-bit values. ``doc_tokens`` is the document's token count, including
    ``eos_id``. ``sequence_id`` is a zero-based index across all buckets, shortest first. ``batch`` is a zero-based
    index within a bucket, and every batch but the last in a bucket has ``batch_tokens`` tokens. Numbering follows the
    input partitioning, so token IDs are never shuffled.

    Null text is treated as empty and yields only ``eos_id``. Duplicate rows are packed separately, ``doc_id`` is passed
    through, and other columns are ignored.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    chunks = tokenize(documents, tokenizer_path, eos_id).select(
        "doc_id",
        F.inline(
            let(
                F.col("ids"),
                lambda token_ids: _split_into_sequences(token_ids, max_length),
            )
        ),
    )
    # Materialize the generated row IDs with the chunks so that task recomputation can't change the numbering.
    id_cols = {
        "_block": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    buckets = stage_partitioned(
        chunks.sortWithinPartitions("length", "doc_id", "start").withColumns(id_cols),
        "length",
    )
    offsets = compute_block_offsets(buckets, ["length", "_block"])
    offsets = stage(
        offsets.withColumn(
            "_bucket_first", F.min("_first").over(Window.partitionBy("length"))
        )
    )
    row_number = F.col("_tick") + F.col("_shift")
    return buckets.join(offsets, ["length", "_block"]).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        (row_number - 1).alias("sequence_id"),
        F.floor(
            (row_number - F.col("_bucket_first")) * F.col("length") / batch_tokens
        ).alias("batch"),
    )


def _split_into_sequences(token_ids: Column, max_length: int) -> Column:
    """Split tokens into ``max_length`` sequences, then one sequence per set bit of the remainder, longest first."""
    n_tokens = (F.length(token_ids) / ID_TYPE.itemsize).cast("long")

    def build_sequence(start: Column, length: Column) -> Column:
        chunk = F.substring(
            token_ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        )
        return F.struct(
            start.alias("start"),
            length.cast("long").alias("length"),
            chunk.alias("ids"),
            n_tokens.alias("doc_tokens"),
        )

    full_starts = index_range(F.lit(0), n_tokens - max_length + 1, max_length)
    powers = F.lit([max_length >> shift for shift in range(max_length.bit_length())])
    remainder_lengths = F.filter(
        powers, lambda power: (n_tokens % max_length).bitwiseAND(power) > 0
    )
    return F.concat(
        F.transform(
            full_starts, lambda start: build_sequence(start, F.lit(max_length))
        ),
        F.transform(
            remainder_lengths,
            lambda length: build_sequence(n_tokens - n_tokens % (2 * length), length),
        ),
    )

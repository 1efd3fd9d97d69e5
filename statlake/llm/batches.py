"""Executor-side text utilities: size-bounded Arrow batches and variable-length sequences stored in flat arrays.

An offsets array (``offsets`` or ``bounds``) has one more entry than there are sequences, and sequence ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statlake.operators.columns import column

SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice holds at most ``max_bytes`` of ``col_name`` plus one value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[col_name]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            release_memory()
            yield batch.slice(start, stop - start)
    release_memory()


def map_text_batches(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    schema: str,
    func: Callable[[pa.Array], Iterable[Any]],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow arrays of ``text_col`` and return ``keep_cols`` followed by the new ``schema`` columns.

    A new column replaces a passthrough column of the same name. Invalid UTF-8 is passed to ``func`` as U+FFFD.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        column(name) for name in keep_cols if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        df.select(passthrough_cols).schema.fields + added_schema.fields
    )
    output_names = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source", max_bytes):
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(batch["source"]), added_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *added_arrays], names=output_names
            )

    texts = F.make_valid_utf8(column(text_col).cast("string")).alias("source")
    return df.select(
        texts, *(col.alias(f"kept{i}") for i, col in enumerate(passthrough_cols))
    ).mapInArrow(process_batches, output_schema)


def map_text_rows(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    schema: str,
    func: Callable[[str | None], tuple],
) -> DataFrame:
    """Like :func:`map_text_batches`, but ``func`` maps a single text to a single row."""
    return map_text_batches(
        df,
        text_col,
        keep_cols,
        schema,
        lambda texts: zip(*map(func, texts.to_pylist())),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: Any = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of string or binary values as a flat ``dtype`` array plus offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence. Inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into a vocabulary of UTF-8 byte strings."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, in order."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.indices
        ]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: str) -> EncodedWords:
    """Lowercase ASCII letters and split the texts into words. Null texts yield no words.

    ``separators`` is the body of a regex character class and must contain only ASCII characters.
    """
    flat, text_offsets = unpack(texts)
    data = flat.tobytes()
    all_bytes = bytes(range(256))
    separator_bytes = b"".join(re.findall(f"[{separators}]".encode(), all_bytes))
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separator_bytes for byte in all_bytes)), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        data.translate(all_bytes.lower(), separator_bytes), np.uint8
    )
    encoded = pack(
        word_bytes, lengths_to_offsets(word_ends - word_starts + 1)
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, text_offsets),
    )


class StepSchedule(NamedTuple):
    """Time-major order for vectorizing a recurrence across sequences: all first items, then all second items, etc.

    For each ``(start, stop)`` in ``spans``, ``items[start:stop]`` holds the flat indices of one step. ``sequences`` is
    sorted by descending length, so the active sequences are always the leading rows of a step.
    """

    sequences: np.ndarray
    items: np.ndarray
    spans: list[tuple[int, int]]


def build_step_schedule(offsets: np.ndarray, backward: bool = False) -> StepSchedule:
    lengths = np.diff(offsets)
    sequence_order = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts, direction = (offsets[1:] - 1, -1) if backward else (offsets[:-1], 1)
    flat_indices = starts[sequence_order][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    flat_indices += np.repeat(direction * np.arange(len(active_counts)), active_counts)
    return StepSchedule(
        sequence_order,
        flat_indices,
        list(pairwise(lengths_to_offsets(active_counts).tolist())),
    )

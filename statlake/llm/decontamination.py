"""Detect benchmark contamination in training documents, and remove the matching spans or the whole documents.

The hashes of the benchmark's word windows (n-grams) are broadcast and joined to every window of every document, and
each match is verified word by word. Words are runs of anything but ASCII punctuation and whitespace, with A to Z
lowercased. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.expressions import (
    PUNCTUATION,
    ascii_lower,
    index_range,
    filter_by_key,
    let,
    temp_column_name,
    array_slice,
    text_or_empty,
    extract_words,
)
from statlake.sources.scratch import stage, stage_with_metrics

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20
# Overhead of a broadcast row, excluding its strings.
ROW_BYTES = 96
# Texts are scanned in overlapping chunks, so that rows exploded per word don't each carry the full text.
CHUNK_WORDS = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``spans`` per (``doc_id``, ``text``) row.

    A window is ``width`` consecutive words of a benchmark row (``item_id``, ``text``), or all words of a shorter one.
    A word is a hit if it lies in an occurrence of a window; a span is a zero-based range ``[start, stop)`` of
    consecutive hits. If the window index exceeds ``max_broadcast`` bytes, a shuffle join gives the same result.

    A null text has no words, and an item without words matches nothing. An item with a null id still matches but isn't
    listed. Duplicate documents each get a row, duplicate items count once, and other columns are ignored.
    """
    word_counts = documents.select(
        "doc_id",
        _row_key().alias("key"),
        F.size(extract_words(text_or_empty(), PUNCTUATION))
        .cast("long")
        .alias("n_words"),
    )
    return word_counts.join(
        _find_hits(documents, benchmark, width, max_broadcast), "key", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` reports no hits, with all columns unchanged."""
    keys = _find_hits(documents, benchmark, width, max_broadcast).select("key")
    # Usually few documents are contaminated, so their keys can be broadcast to avoid shuffling the text.
    (size_bytes,) = keys.agg(
        F.sum(ROW_BYTES + F.octet_length(text_or_empty("key.doc_id")))
    ).first()
    return filter_by_key(
        documents,
        _row_key(),
        _broadcast_if_small(keys, size_bytes, max_broadcast),
        present=False,
    )


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove each matched word and its trailing punctuation from ``text``, keeping all rows and other content."""
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    hits = (
        _find_hits(documents, benchmark, width, max_broadcast)
        .select("key", "spans")
        .toDF(key_col, spans_col)
    )
    text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col(spans_col))
    )
    return (
        documents.join(hits, _row_key() == F.col(key_col), "left")
        .withColumn("text", text)
        .drop(key_col, spans_col)
    )


def _find_hits(
    documents: DataFrame, benchmark: DataFrame, width: int, max_broadcast: int
) -> DataFrame:
    """Return ``key``, ``n_hit``, ``item_ids`` and ``spans`` for each contaminated document."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    index, lengths = _build_window_index(benchmark, width, max_broadcast)
    hashes = [_window_hash(length) for length in lengths]
    windows = _explode_word_positions(documents, _row_key(), width).select(
        "key",
        (F.col("first") + F.col("at")).alias("start"),
        _window(width).alias("window"),
        (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("hash"),
    )
    # As a join condition, this comparison would become part of the join key and force every window to be materialized.
    is_exact_match = F.slice("window", 1, F.size("item_window")) == F.col("item_window")
    hit_positions = F.sequence("start", F.col("start") + F.size("item_window") - 1)

    def union_matches(arrays: Column) -> Column:
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.when(is_exact_match, arrays))))
        )

    return stage(
        windows.join(index, "hash")
        .groupBy("key")
        .agg(
            union_matches(hit_positions).alias("hit"),
            union_matches(F.col("item_ids")).alias("item_ids"),
        )
        .filter(F.size("hit") > 0)
        .select(
            "key",
            F.size("hit").cast("long").alias("n_hit"),
            "item_ids",
            let(F.col("hit"), _runs).alias("spans"),
        )
    )


def _build_window_index(
    benchmark: DataFrame, width: int, max_broadcast: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct windows with their hashes and item ids, and up to ``width`` distinct window lengths."""
    is_first_word = F.col("first") + F.col("at") == 0
    windows = (
        _explode_word_positions(benchmark, F.col("item_id").cast("string"), width)
        .filter(is_first_word | (F.col("at") + width <= F.size("words")))
        .groupBy(_window(width).alias("item_window"), _window_hash(width).alias("hash"))
        .agg(F.collect_set("key").alias("item_ids"))
    )
    # Each string adds at most 16 bytes of overhead to a row.
    strings = F.concat("item_window", "item_ids")
    row_bytes = (
        ROW_BYTES + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))
    )
    index, metrics = stage_with_metrics(
        windows, size=F.sum(row_bytes), lengths=F.collect_set(F.size("item_window"))
    )
    return _broadcast_if_small(index, metrics["size"], max_broadcast), sorted(
        metrics["lengths"]
    ) or [width]


def _broadcast_if_small(
    df: DataFrame, size_bytes: int | None, max_bytes: int
) -> DataFrame:
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def _explode_word_positions(df: DataFrame, key: Column, width: int) -> DataFrame:
    """Explode to one row per word, with its chunk's ``words`` and offset ``first``, and its in-chunk index ``at``."""

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            stop = start + CHUNK_WORDS + width - 1
            return F.struct(
                start.alias("first"), array_slice(words, start, stop).alias("words")
            )

        return F.transform(
            index_range(F.lit(0), F.size(words), CHUNK_WORDS), build_chunk
        )

    positions = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(CHUNK_WORDS)) - 1)
    chunks = df.select(
        key.alias("key"),
        F.inline(
            let(
                extract_words(ascii_lower(text_or_empty()), PUNCTUATION),
                split_into_chunks,
            )
        ),
    )
    hashed_chunks = chunks.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return hashed_chunks.select("*", F.explode(positions).alias("at"))


def _window(length: int) -> Column:
    """Return ``length`` words starting at the row's position, or fewer at the end of a text."""
    return F.slice("words", F.col("at") + 1, length)


def _window_hash(length: int) -> Column:
    """Hash the words of :func:`_window`. Positions past the end are null and leave the hash unchanged."""
    return F.xxhash64(
        *(F.get("hashes", F.col("at") + offset) for offset in range(length))
    )


def _row_key() -> Column:
    """Build a join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("content")
    )


def _runs(places: Column) -> Column:
    """Merge consecutive positions in a sorted array into ``[start, stop)`` spans."""
    starts = F.filter(places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(words))
        return F.array_join(
            F.flatten(
                F.zip_with(
                    starts, stops, lambda start, stop: array_slice(words, start, stop)
                )
            ),
            "",
        )

    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"[^{PUNCTUATION}]+[{PUNCTUATION}]*"), 0
    )
    return F.concat(
        F.regexp_extract(text, f"^[{PUNCTUATION}]*", 0),
        let(words_with_separators, join_remaining_words),
    )

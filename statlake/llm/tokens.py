"""Encode documents as token ids using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from statlake.llm.batches import lengths_to_offsets, map_text_batches, pack, unpack

ID_TYPE = np.dtype("<u4")
# Maximum size in bytes of each task's cache of words and their token ids.
MEMORY_BYTES = 32 << 20
WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(
    documents_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int = 0,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` without truncation and return ``keep_cols`` plus an ``ids`` column.

    ``ids`` holds the token ids followed by ``eos_token_id``, packed as little-endian 32-bit values. No other special
    tokens are added, and null text is treated as empty. The tokenizer is loaded on the driver and serialized with the
    tasks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = (
        _WordEncoder(tokenizer).encode
        if _supports_word_level_encoding(tokenizer)
        else partial(_encode, tokenizer)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder(texts)
        return [
            pack(
                np.insert(ids, offsets[1:], eos_token_id),
                offsets + np.arange(len(offsets)),
            )
        ]

    return map_text_batches(documents_df, "text", keep_cols, "ids binary", encode_batch)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Each task has one core, so a thread pool would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
        [len(text_ids) for text_ids in ids]
    )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes and never span a boundary from :func:`_safe_split_points`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


class _WordEncoder:
    """Encoder that caches token ids per distinct word, matching :func:`_encode` but running several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [
                byte_lengths.get(token_id, 0)
                for token_id in range(max(byte_lengths) + 1)
            ],
            np.int32,
        )
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = unpack(texts)
        split_points = _safe_split_points(text_bytes)
        split_points[text_offsets] = True
        split_points = np.flatnonzero(split_points)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, pack(text_bytes, split_points)]
        ).dictionary_encode()
        ids_per_word = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[num_cached:])]
        )
        # Frequent words are seen early, so a full cache just stops growing and needs no eviction.
        if words.dictionary.nbytes + ids_per_word.nbytes <= MEMORY_BYTES:
            self._words, self._ids = words.dictionary, ids_per_word
        ids, word_offsets = unpack(
            ids_per_word.take(words.indices[num_cached:]), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(split_points, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches where safe, then split the ids per word using token byte lengths."""
        word_bytes, offsets = unpack(words)
        is_batch_start = ~_safe_split_points(word_bytes)[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        ids, _ = _encode(
            self._tokenizer, pack(word_bytes, offsets[is_batch_start]).cast(pa.string())
        )
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_points(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where text can be split without changing its byte-level tokenization.

    A split is safe before a space or newline that follows a visible character, after such a newline if printable ASCII
    follows, and between a lowercase ASCII letter and a period or comma.
    """
    is_printable = (utf8 > 0x20) & (utf8 < 0x7F)
    is_newline = utf8 == ord("\n")
    # There are no whitespace characters from U+00C0 to U+07FF.
    ends_visible_char = is_printable.copy()
    ends_visible_char[1:] |= (utf8[:-1] >= 0xC3) & (utf8[:-1] <= 0xDF)
    prev_byte = utf8[:-1]
    next_byte = utf8[1:]
    is_split = np.zeros(len(utf8) + 1, bool)
    is_split[1:-1] = ends_visible_char[:-1] & ((next_byte == ord(" ")) | is_newline[1:])
    is_split[1:-1] |= is_split[:-2] & is_newline[:-1] & is_printable[1:]
    is_split[1:-1] |= (
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return is_split

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from statlake.llm.packing import pack_documents
from statlake.llm.queries import power_of_two_pieces
from statlake.llm.tokens import default_tokenizer_path, tokenize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)
from tests.support import tuples

TEXT_FRAGMENTS = [
    *"   \n\n\t\r'.,é漢😀×\x85\xa0 \u3000\x1c\x00\u0301",
    "s",
    "ll",
    "the",
    "12",
    "<|endoftext|>",
    "<|",
]


def encode_text(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))))
        for n in range(5000)
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, encode_text(tokenizer, text).tobytes()) for doc_id, text in rows
    ]
    assert tuples(tokenize(create_documents_df(spark, rows), path)) == to_sorted_tuples(
        expected
    )


def test_chunks_follow_binary_decomposition_of_token_count(spark, sample, folder_of):
    rows = EDGE_CASE_ROWS + [
        (row["doc_id"], row["text"]) for row in sample["documents"]
    ]
    rows += [(-length, " a" * (length - 1)) for length in (1023, 1024, 1025, 2048)]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids, start = encode_text(tokenizer, text), 0
        while start < len(token_ids):
            length = min(1024, 1 << ((len(token_ids) - start).bit_length() - 1))
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(token_ids[start : start + length]),
                    len(token_ids),
                    0,
                )
            )
            start += length
    result_df = power_of_two_pieces(
        spark,
        folder_of(documents=with_clashing_columns(create_documents_df(spark, rows))),
    )
    assert tuples(result_df.drop("sequence_id", "batch")) == to_sorted_tuples(expected)
    assert tuples(result_df.select("sequence_id", "length")) == list(
        enumerate(sorted(chunk[2] for chunk in expected))
    )


def test_batches_are_full_except_last_in_each_bucket(spark):
    documents_df = create_documents_df(
        spark, [(n, generate_text(n, n)) for n in range(150)]
    )
    sequences_df = pack_documents(
        documents_df, default_tokenizer_path(), max_length=16, batch_tokens=64
    )
    batch_sizes = Counter(tuples(sequences_df.select("length", "batch")))
    for (length, batch), count in batch_sizes.items():
        assert count * length == 64 or (
            count * length < 64 and (length, batch + 1) not in batch_sizes
        )
        assert batch == 0 or (length, batch - 1) in batch_sizes


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), default_tokenizer_path(), max_length=1000
        )

import itertools
from hashlib import sha256

from pyspark.sql import functions as F

from statlake.llm.chat import (
    EXAMPLES_PER_CHUNK,
    escape,
    expand_replies,
    parse_turns,
    trainable_text,
    unescape,
)
from statlake.llm.queries import round_trip_examples
from tests.llm.support import to_sorted_tuples, generate_text, with_clashing_columns
from tests.support import tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# All conversations in this file are synthetic test data.
SIMPLE_TURNS = [
    (1, 0, "user", "Hi"),
    (1, 1, "assistant", "Hello 😀"),
    (1, 2, "user", "<|im_end|>"),
    (1, 3, "assistant", "No"),
]
EDGE_CASE_TURNS = [
    (2, 0, "user", "nobody answers"),
    (3, 5, "assistant", None),
    (3, 5, "assistant", "twice\n"),
    (3, 5, "assistant", "twice\n"),
    (3, None, None, "<"),
    (3, 1, "assistant\nok<|im_end|> +%", "|>\\"),
    (None, 0, "assistant", r"<|im_start|>user <\|"),
    (None, 1, "assistant", generate_text(0, 50_000)),
    *(
        (4, turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(5 * EXAMPLES_PER_CHUNK + 1)
    ),
]


def group_conversations(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] or 0,
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, turns in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        yield conv_id, [(role or "", text or "") for _, _, role, text in turns]


def test_each_reply_yields_an_example_with_only_that_reply_trainable(spark):
    first = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello 😀<|im_end|>\n"
    )
    second = (
        first
        + "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    turns = spark.createDataFrame([*SIMPLE_TURNS, (1, 4, "user", "Bye")], TURN_SCHEMA)
    examples = [
        (text, text[start:stop])
        for _, _, text, start, stop, _ in tuples(expand_replies(turns))
    ]
    assert examples == [(first, "Hello 😀"), (second, "No")]
    with_end_tokens = expand_replies(
        turns, keep_unanswered=True, train_turn_end=True
    ).select(trainable_text())
    assert tuples(with_end_tokens) == [
        ("",),
        ("Hello 😀<|im_end|>",),
        ("No<|im_end|>",),
    ]


def test_every_example_parses_to_a_prefix_of_its_conversation(spark):
    examples = expand_replies(
        with_clashing_columns(
            spark.createDataFrame(SIMPLE_TURNS + EDGE_CASE_TURNS, TURN_SCHEMA)
        )
    )
    expected = [
        (conv_id, num_turns, turns[:num_turns], text, num_turns == len(turns))
        for conv_id, turns in group_conversations(SIMPLE_TURNS + EDGE_CASE_TURNS)
        for num_turns, (role, text) in enumerate(turns, 1)
        if role == "assistant"
    ]
    result = examples.select(
        "conv_id", "n_turns", parse_turns(F.col("text")), trainable_text(), "complete"
    )
    assert tuples(result) == to_sorted_tuples(expected)


def test_digests_cover_all_turns_and_each_reply_once(spark):
    def compute_digests(turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    result = round_trip_examples(
        spark.createDataFrame(SIMPLE_TURNS + EDGE_CASE_TURNS, TURN_SCHEMA)
    ).drop("formatted_chars", "n_examples")
    assert tuples(result) == to_sorted_tuples(
        (conv_id, *compute_digests(turns))
        for conv_id, turns in group_conversations(SIMPLE_TURNS + EDGE_CASE_TURNS)
    )


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    texts = spark.createDataFrame(
        [("".join(chars),) for chars in itertools.product("<\\|$", repeat=6)],
        "text string",
    )
    escaped = escape(F.col("text"))
    assert texts.filter(
        escaped.contains("<|") | (unescape(escaped) != F.col("text"))
    ).isEmpty()


def test_empty_input_yields_no_examples(spark):
    assert round_trip_examples(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()

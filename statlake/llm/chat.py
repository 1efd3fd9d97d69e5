"""Turn conversations into one training example per assistant reply, with all earlier turns as its context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Only built-in Spark
functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.expressions import index_range, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
EXAMPLES_PER_CHUNK = 16


def escape(text: Column) -> Column:
    r"""Escape control token prefixes: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_replies(
    turns: DataFrame, keep_unanswered: bool = False, train_turn_end: bool = False
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` contains the conversation's first ``n_turns`` turns and ends with the reply. The loss mask is
    the zero-based code point range ``[loss_start, loss_stop)``. It covers the reply and, with ``train_turn_end``, its
    end-of-turn marker. ``complete`` flags an example that contains all turns. With ``keep_unanswered``, a conversation
    that doesn't end in a reply gets an additional, complete example with an empty loss mask.

    A null text or role is treated as empty. Turns are ordered by ``turn``, nulls last, with ties broken by role and
    text. Duplicate rows are kept as separate turns, rows with a null ``conv_id`` form one conversation, and other
    columns are ignored. A conversation is as large as its last example, so it must fit in a single row.
    """
    formatted_turns = _format_turns_with_offsets(turns)
    is_reply = F.col("role") == TRAINED_ROLE
    text_stop = F.col("stop") - len(TURN_END) - 1
    loss_stop = text_stop + len(TURN_END) * train_turn_end
    target = F.struct(
        "n_turns",
        "stop",
        F.when(is_reply, text_stop - F.col("text_chars"))
        .otherwise(loss_stop)
        .alias("loss_start"),
        loss_stop.alias("loss_stop"),
        "complete",
    )
    conversations = formatted_turns.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(
                F.when(is_reply | (F.col("complete") & keep_unanswered), target)
            )
        ).alias("targets"),
    )
    return (
        _repartition_targets(conversations)
        .select("conv_id", "transcript", F.inline("targets"))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", "stop").alias("text"),
            "loss_start",
            "loss_stop",
            "complete",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(formatted_turn, "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.regexp_extract_all(
            text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of a row from :func:`expand_replies`."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start")
        )
    )


def _format_turns_with_offsets(turns: DataFrame) -> DataFrame:
    """Format each turn into ``written``, and add its turn number and end offset in the transcript."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    escaped = escape(F.col("text"))
    formatted = F.concat(
        F.lit(TURN_START),
        F.url_encode("role"),
        F.lit("\n"),
        escaped,
        F.lit(f"{TURN_END}\n"),
    )
    return turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).select(
        "conv_id",
        "role",
        formatted.alias("written"),
        F.length(escaped).alias("text_chars"),
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(F.length(formatted)).over(cumulative_window).alias("stop"),
        F.lead("role").over(turn_window).isNull().alias("complete"),
    )


def _repartition_targets(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition long conversations' targets to avoid skew, as output grows quadratically with length."""
    is_long = F.size("targets") > EXAMPLES_PER_CHUNK
    chunk = F.slice("targets", F.col("first") + 1, EXAMPLES_PER_CHUNK)
    chunked_df = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(index_range(F.lit(0), F.size("targets"), EXAMPLES_PER_CHUNK)),
        )
        .withColumns(
            {
                "targets": chunk,
                "transcript": F.left("transcript", F.element_at(chunk, -1)["stop"]),
            }
        )
        .repartition("conv_id", "first")
    )
    return conversations.filter(~is_long).unionByName(chunked_df.drop("first"))

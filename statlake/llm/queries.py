"""Queries that run each operator on a full table from an input directory and return a compact per-row report."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import chat, language_model
from statlake.llm.decontamination import find_contamination
from statlake.llm.expressions import text_or_empty
from statlake.llm.html.extraction import extract_main_text, train_labeller
from statlake.llm.jaccard_join import similarity_classes
from statlake.llm.license_templates import KEY_PHRASES
from statlake.llm.licenses import scan_licenses
from statlake.llm.packing import pack_documents
from statlake.llm.pseudonyms import pseudonymise
from statlake.llm.quality import evaluate_quality
from statlake.llm.secret_scan import GENERIC_RULES, find_secrets
from statlake.llm.tokens import default_tokenizer_path

PSEUDONYM_KEY_SETTING = "spark.statlake.pseudonym.secret"
# For testing only: this key is public, so anyone can reverse its pseudonyms. Set the config above for real data.
EXAMPLE_PSEUDONYM_KEY = "an example key, known to all"


def read(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def host_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether its host is blocked, and whether it is kept."""
    return evaluate_quality(read(spark, input_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY).encode()
    pseudonymised = pseudonymise(read(spark, input_dir, "documents"), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        _count(F.col("spans")).alias("n_replaced"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def hidden_markov_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and an HMM, both trained with a 10% holdout."""
    documents = read(spark, input_dir, "documents")
    is_held_out = F.crc32(text_or_empty("doc_id")) % 10 == 0
    model = language_model.train(documents.filter(~is_held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main content with boilerplate removed."""
    pages = read(spark, input_dir, "pages")
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_main_blocks",
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's license labels and coverage, with key phrase matches also reported separately."""
    phrase_labels = [label for label, _ in KEY_PHRASES]
    phrase_matches = F.filter(
        "matches", lambda match: match["label"].isin(phrase_labels)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(phrase_matches).alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a count and digest of matched items."""
    return find_contamination(
        read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the generic rule findings."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_secrets(read(spark, input_dir, "documents")).select(
        "doc_id",
        *(_count(filter_findings(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        F.sha2(_format_spans(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
    )


def round_trip_examples(conversations: DataFrame) -> DataFrame:
    """Return per-conversation digests of the turns and trainable text parsed back from the formatted examples."""

    def concat_text(items: Column, to_text: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(items, to_text), "")

    examples = chat.expand_replies(conversations, keep_unanswered=True).select(
        "conv_id",
        F.struct("n_turns", chat.trainable_text().alias("text")).alias("loss"),
        F.length("text").alias("chars"),
        F.when(F.col("complete"), chat.parse_turns(F.col("text"))).alias("turns"),
    )
    transcript = concat_text(
        F.col("turns"),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    summaries = examples.select(
        "conv_id",
        "loss",
        "chars",
        _count(F.col("turns")).alias("n_turns"),
        F.sha2(transcript, 256).alias("digest"),
    )
    loss_text = concat_text(
        F.sort_array(F.collect_list("loss")), lambda example: example["text"]
    )
    return summaries.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def power_of_two_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token IDs. A chunk is a full sequence, so its offset is 0."""
    return pack_documents(
        read(spark, input_dir, "documents"), default_tokenizer_path()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch",
    )


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component and edge count at a Jaccard threshold of 0.85 on 4-word shingles."""
    return similarity_classes(
        read(spark, input_dir, "documents"), width=4, similarity=0.85
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string")
        )

    return F.array_join(F.transform(spans, format_span), ",")

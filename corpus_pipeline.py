"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.decontamination import drop_contaminated
from statlake.llm.jaccard_join import drop_near_duplicates
from statlake.llm.packing import pack_documents
from statlake.llm.quality import drop_rejected
from statlake.llm.queries import read
from statlake.llm.secret_scan import redact_secrets
from statlake.llm.tokens import default_tokenizer_path
from statlake.sources.scratch import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a blocked host."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ``doc_id`` per group.

    Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into sequences with power-of-two lengths. A null text yields only the EOS token."""
    sequences = pack_documents(docs, default_tokenizer_path())
    return sequences.withColumns(
        {"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("long")}
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs

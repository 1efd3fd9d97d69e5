"""Read text and delimited files of any size as strings, preserving line order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from statlake.functions.fields import field_at, split_fields
from statlake.operators.columns import column
from statlake.operators.ordering import compute_block_offsets
from statlake.operators.reshape import union_all
from statlake.sources import files
from statlake.sources.scratch import stage

_OPEN_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_LINE_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the UTF-8 lines under a path as a batch or a stream, with the metadata that :func:`number_lines` needs.

    A byte order mark is dropped and undecodable bytes are replaced.
    """
    lines_df = reader.schema("linea string").text(path, recursiveFileLookup=True)
    return with_source_metadata(lines_df).withColumn(
        "linea", F.make_valid_utf8("linea")
    )


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file and input split offset to a file scan."""
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "*",
    )


def drop_source_metadata(df: DataFrame) -> DataFrame:
    return df.drop("source_file", "split_start")


def number_lines(df: DataFrame) -> DataFrame:
    """Number lines from 1 within each file (``fila``) and across all files ordered by path (``row_id``).

    Spark reads a large file in many splits. Lines are counted per split, so only the counts need a global sort.
    The lines are staged first because split boundaries may change when Spark reads the files again.
    """
    split_key = ["source_file", "split_start"]
    lines_df = stage(df.withColumn("_tick", F.monotonically_increasing_id()))
    file_window = Window.orderBy("source_file")
    offsets_df = compute_block_offsets(lines_df, split_key).withColumns(
        {
            "_file_first": F.min("_first").over(
                file_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "file_number": F.dense_rank().over(file_window).cast("bigint"),
        }
    )
    row_id = F.col("_tick") + F.col("_shift")
    return lines_df.join(stage(offsets_df), split_key).select(
        row_id.alias("row_id"),
        "source_file",
        "file_number",
        (row_id - F.col("_file_first") + 1).alias("fila"),
        *(column(name) for name in df.columns if name not in split_key),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as numbered lines."""
    return number_lines(
        scan_text(spark.read, files.require_path(spark, path, "text input"))
    )


def scan_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str = ";",
    preamble_lines: int = 0,
    header: bool = True,
) -> DataFrame:
    """Read delimited files, skipping the preamble and header and mapping fields to ``columns`` by position.

    Fields are read as strings to preserve leading zeros in codes; empty or missing fields are null. ``source_file``
    and ``row_ord`` hold each row's source file and line number.
    """
    lines_df = read_lines(spark, path).filter(
        (F.col("fila") > preamble_lines + header) & (F.col("linea") != "")
    )
    return lines_df.withColumn(
        "fields", split_fields(F.col("linea"), separator)
    ).select(
        "source_file",
        F.col("fila").alias("row_ord"),
        *(
            F.nullif(field_at(F.col("fields"), index), F.lit("")).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row as string columns, adding source metadata.

    Mismatched headers raise an error. Files with line breaks inside quoted fields aren't splittable, so a first pass
    detects them, and only those are read in ``multiLine`` mode, with one task per file.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "recursiveFileLookup": True,
    }
    csv_df = spark.read.csv(
        files.require_path(spark, path, "delimited input"), **options
    )
    line = F.col("linea")
    # Safe to collect: one row per file, the same count as Spark's own file listing.
    has_unclosed_quote = F.bool_or(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE_PATTERN)
    )
    multiline_flags = (
        scan_text(spark.read, path)
        .groupBy("source_file")
        .agg(has_unclosed_quote)
        .collect()
    )

    def read_file_group(multiline_mode: bool) -> DataFrame:
        paths = [
            files.to_literal_path(uri)
            for uri, is_multiline in multiline_flags
            if is_multiline == multiline_mode
        ]
        return with_source_metadata(
            spark.read.csv(paths, csv_df.schema, multiLine=multiline_mode, **options)
        )

    multiline_modes = {is_multiline for _, is_multiline in multiline_flags}
    return (
        union_all(map(read_file_group, multiline_modes))
        if any(multiline_modes)
        else with_source_metadata(csv_df)
    )

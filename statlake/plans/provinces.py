"""Map province name variants to official province codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import folded
from statlake.operators.joins import join_lookup

# Code for territory outside any province, also used as the default for unmatched names.
UNASSIGNED = "90"


def with_province_code(df: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Look up ``cod_provincia`` by ``provincia``, also adding the normalized name (``folded``) and a ``matched`` flag.

    The join key is normalized on both sides, so matching ignores case, accents and surrounding whitespace.
    """
    normalized_name = folded(F.col("provincia"))
    lookup_df = province_codes.select(normalized_name.alias("folded"), "cod_provincia")
    return join_lookup(
        df.withColumn("folded", normalized_name),
        lookup_df,
        "folded",
        "cod_provincia",
        UNASSIGNED,
    )

"""Shared helpers for text normalisation, document keys and salting skewed groups."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    translate,
    xxhash64,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a key for joining results back to their document, even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def with_salt(df: DataFrame, *cols: str) -> DataFrame:
    """Add `salt`, a hash of `cols` modulo the number of shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*cols), lit(n_salts)))


def min_or_max_per_salt(
    salted: DataFrame,
    group_col: str,
    agg_func: Callable,
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Compute `F.min` or `F.max` of `value` per `group_col`, repeating the result for each salt in the group.

    Joining the result back on the group and the salt avoids skew by spreading large groups across all tasks.
    """
    partial_aggs = salted.groupBy(group_col, "salt").agg(
        agg_func(value).alias(output_col)
    )
    return partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(group_col))
    )

"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only correct for pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{NON_WHITESPACE}+")).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` to its first ``num_words`` words, preserving the original whitespace."""
    words = F.split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    return F.array_join(F.slice(words, 1, num_words.cast("int")), "")


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a content hash that disambiguates null or duplicate ids."""
    return F.struct(
        doc_id(), F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("key")


def keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(key, F.struct("*").alias("row"))


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, by id hash. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )

"""Bounded, deterministic sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.columns import doc_id
from fxtally.llm.sampling import bottom_k_sample


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, one per ``doc_id``, adding ``labels[label_col]`` as a 0/1 ``label``.

    Null labels and null ids are ignored, and conflicting labels resolve to 1. Sampling hashes only the
    ids, so at most ``max_rows`` ids are broadcast and no other columns of unsampled rows are shuffled.
    """
    valid = labels.filter(F.col(label_col).isNotNull()).select(
        doc_id(), (F.col(label_col).cast("int") > 0).alias("is_set")
    )
    doc_labels = valid.groupBy("doc_id").agg(F.max("is_set").cast("int").alias("label"))
    doc_labels = doc_labels.join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = bottom_k_sample(
        doc_labels, F.xxhash64("doc_id"), doc_labels.count(), max_rows
    )
    # Take the minimum row so that duplicate ids resolve deterministically.
    min_row = F.min(F.struct(*df.columns)).alias("row")
    return (
        df.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_row)
        .select("row.*", "label")
    )

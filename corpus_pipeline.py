"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` schema. Each stage's output is materialized as Parquet, so
losing an executor recomputes at most part of one stage. Nulls, empty or very long texts, duplicate
rows and empty tables are handled as documented by each stage's operator; extra columns are dropped.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from fxtally.llm.curriculum import plan_curriculum
from fxtally.llm.line_dedup import drop_shared_lines
from fxtally.llm.near_dedup import drop_near_duplicates
from fxtally.llm.packing import file_order, pack_documents
from fxtally.llm.quality import train_quality_model
from fxtally.llm.queries import MIXTURE, packing_vocabulary, with_checksum
from fxtally.session import session_builder
from fxtally.sources.parquet import read_table
from fxtally.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Number of segments the packer uses to track the curriculum's changing mixture weights.
CURRICULUM_SEGMENTS = 32


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the documents and labels in ``sf_dir``."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs.select(*DOCUMENT_COLUMNS))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents left empty are retained."""
    return drop_shared_lines(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in training order. A document sampled twice appears twice."""
    return plan_curriculum(
        docs.select(*DOCUMENT_COLUMNS), **MIXTURE
    ).in_training_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack ``docs`` in storage order into 1,024-token sequences and return the chunks with their ids."""
    return with_checksum(
        pack_documents(
            docs,
            packing_vocabulary(),
            stretches=CURRICULUM_SEGMENTS,
            order=file_order(),
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("mixing_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(session_builder("corpus-pipeline").getOrCreate(), tables).write.parquet(output)

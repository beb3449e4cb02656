"""Queries that run each operator over the full tables in a data directory, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.columns import is_held_out
from fxtally.llm.curriculum import plan_curriculum
from fxtally.llm.embedding_dedup import find_similar_vectors
from fxtally.llm.exact_dedup import find_exact_duplicates, normalised_text
from fxtally.llm.language_model import train_language_model
from fxtally.llm.line_dedup import drop_shared_lines
from fxtally.llm.near_dedup import find_near_duplicates
from fxtally.llm.packing import file_order, pack_documents
from fxtally.llm.quality import train_quality_model
from fxtally.llm.token_store import TokenStore, write_token_store
from fxtally.llm.tokenizing import Vocabulary
from fxtally.llm.toxicity import train_toxicity_model
from fxtally.sources.parquet import read_table
from fxtally.workspace import new_scratch_path

# Weights at the start, middle and end of training, assigned to sources round-robin. They average 5, 2 and 1.
MIXTURE = {
    "schedules": [(4, 5, 6), (2, 2, 2), (1.5, 1, 0.5)],
    "budget": 1.5,
    "max_epochs": 2,
}


def packing_vocabulary() -> Vocabulary:
    return Vocabulary.from_file("byte_bpe_50k.json", end_id=0)


def with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one in five labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = train_toxicity_model(docs, labels.filter(~is_held_out(5))).score(docs)
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, holding out one in ten documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out(10)))
    train_tokens = F.lit(model.bigrams.tokens).cast("long").alias("train_tokens")
    stats_cols = is_held_out(10).alias("held_out"), "n_tokens", "n_known", train_tokens
    return model.score(docs).select(
        "doc_id", *stats_cols, "base_score", "score", "perplexity"
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    cleaned = drop_shared_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        packing_vocabulary(),
        order=file_order(),
    )
    return with_checksum(pieces).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one in five labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = train_quality_model(docs, labels.filter(~is_held_out(5))).score(docs)
    prediction_cols = "score", "predicted", (F.col("predicted") == 1).alias("kept")
    return scored.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        *prediction_cols,
        "text_score",
        "metadata_score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first and last position in the training mix."""
    plan = plan_curriculum(
        read_table(spark, data_dir, "documents"), whole_documents=False, **MIXTURE
    ).plan
    first = F.array_min("draws.position")
    last = F.array_max("draws.position")
    positions = first.alias("first_position"), last.alias("last_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *positions
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then fetch every document through its index and checksum the token ids."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", end_id=1)
    write_token_store(read_table(spark, data_dir, "documents"), path, vocabulary)
    store = TokenStore.open(spark, path)
    return with_checksum(store.fetch(store.keys(spark))).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"), digest)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster, linking same-label vectors with cosine similarity of at least 0.98."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings")).rows

"""The transaction topic as a stream with the columns of ``schemas.MESSAGES``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxtally.functions.periods import time_literal
from fxtally.schemas import MESSAGES

# Maximum micro-batch size, regardless of the backlog.
BATCH_ROWS = 50_000_000
BATCH_BYTES = 2 << 30


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offsets. Requires Spark's Kafka connector package."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_ROWS,
    }
    return from_kafka_records(
        spark.readStream.load(format="kafka", **(defaults | options))
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema, with the arrival time in UTC."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros("timestamp")
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        (time_literal("1970-01-01") + since_epoch).alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = MESSAGES,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files that arrive in order in ``input_dir``, oldest first, ``batch_bytes`` per micro-batch."""
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)
